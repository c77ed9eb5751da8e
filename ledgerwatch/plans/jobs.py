"""End-to-end jobs: the data-quality run and the full compliance run.

Full run, in order:

1. load the three sources (declared schemas, bound by name);
2. validate the raw sources (ten checks);
3. quarantine the ledger once and checkpoint the tagged rows to the shared
   checkpoint folder, so every later step reads them instead of recomputing
   the joins, and a lost executor costs a re-read, not a re-plan (after the
   gate the fact table is checkpointed the same way);
4. validate again on the register, the clean ledger and the FX feed; a failed
   critical check stops the run here, before anything is written;
5. compile the fact table, summary, scores, structuring flags and exposure;
6. write the four warehouse tables as one set, and with the run the validation
   report, quarantined rows, quarantine log, jurisdiction exposure and
   reconciliation controls; a failed control stops the run here;
7. write the four CSV exports and the KPI JSON, then publish the run.

Every run writes into a new run folder, so a rerun replaces what readers see
without appending to or deleting an earlier run's files.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.operators import checks, quarantine, reports
from ledgerwatch.plans.exports import write_exports
from ledgerwatch.plans.model import Params, ReportingModel
from ledgerwatch.plans.warehouse import Warehouse
from ledgerwatch.sources.tables import POSITION_COL, Sources, drop_position, load_sources

log = logging.getLogger(__name__)


@dataclass
class RunResult:
    run_id: str
    headline: DataFrame
    warnings: list[str]
    warehouse: Warehouse
    exports: dict[str, DataFrame]


class CheckpointedModel(ReportingModel):
    """A model whose tagged ledger (and optionally fact table) are checkpointed tables."""

    def __init__(self, sources: Sources, tagged: DataFrame, params: Params | None = None):
        super().__init__(sources, params)
        self.__dict__["tagged"] = tagged

    @property
    def raw_report(self) -> DataFrame:
        """The ten checks over the raw ledger, reusing the markers on the tagged rows."""
        p = self.params
        rows = self.tagged.drop("reason", POSITION_COL)
        return checks.validation_report(self.register, rows, self.fx, min_amount=p.min_amount,
                                        allowed_ratings=p.allowed_ratings,
                                        max_null_rate=p.max_null_rate, fx_small=self.fx_small)

    @property
    def clean_report(self) -> DataFrame:
        """The ten checks over the clean rows, reusing their markers."""
        p = self.params
        rows = self.tagged.filter(F.col("reason").isNull()).drop("reason", POSITION_COL)
        return checks.validation_report(self.register, rows, self.fx, min_amount=p.min_amount,
                                        allowed_ratings=p.allowed_ratings,
                                        max_null_rate=p.max_null_rate, fx_small=self.fx_small)

    def checkpoint_fact(self) -> None:
        """Materialise the fact table once; the layout sampling, the structuring
        flags and the flagged export then all read it instead of re-joining."""
        self.__dict__["fact"] = self.fact.checkpoint(eager=True)


def quarantine_checkpointed(model: ReportingModel) -> CheckpointedModel:
    """Materialise the tagged ledger (with its reference markers) once in the checkpoint folder."""
    p = model.params
    tagged = quarantine.tag_reasons(model.sources.ledger, model.register, model.fx,
                                    min_amount=p.min_amount, fx_small=model.fx_small,
                                    keep_markers=True, with_accounts=True).checkpoint(eager=True)
    return CheckpointedModel(model.sources, tagged, model.params)


def _sources(spark: SparkSession, data: str | Sources) -> Sources:
    return load_sources(spark, data) if isinstance(data, str) else data


def data_quality_run(spark: SparkSession, data: str | Sources, out_dir: str,
                     params: Params | None = None) -> DataFrame:
    """Validate the raw sources, split the ledger, and write all three results.

    Writes ``validation_report``, ``clean_transactions`` and
    ``quarantined_rows`` (Parquet) under ``out_dir``; returns the quarantine
    log computed from the written quarantined rows.
    """
    model = quarantine_checkpointed(ReportingModel(_sources(spark, data), params))
    model.raw_report.write.mode("errorifexists").parquet(f"{out_dir}/validation_report")
    model.clean.write.mode("errorifexists").parquet(f"{out_dir}/clean_transactions")
    model.quarantined.write.mode("errorifexists").parquet(f"{out_dir}/quarantined_rows")
    written = spark.read.parquet(f"{out_dir}/quarantined_rows")
    return quarantine.quarantine_log(written)


class ControlsFailed(RuntimeError):
    """The written tables don't add up to the source ledger; the run isn't published."""


def compliance_run(spark: SparkSession, data: str | Sources, out_root: str,
                   params: Params | None = None) -> RunResult:
    """Run the whole job over a data folder, or over sources loaded before, such as CSV exports.

    Raises ``checks.ValidationFailed`` at the gate and ``ControlsFailed`` if totals disagree.

    ``out_root`` holds the warehouse (``warehouse/``) and each run's reports
    and exports (``runs/<run_id>/``).
    """
    run_id = uuid.uuid4().hex
    base = ReportingModel(_sources(spark, data), params)
    model = quarantine_checkpointed(base)
    raw_report = model.raw_report

    warnings = checks.gate(model.clean_report)
    for name in warnings:
        log.warning("validation warning: %s", name)

    model.checkpoint_fact()
    run_dir = f"{out_root}/runs/{run_id}"
    raw_report.write.mode("errorifexists").parquet(f"{run_dir}/validation_report")
    model.quarantined.write.mode("errorifexists").parquet(f"{run_dir}/quarantined_rows")
    model.quarantine_log.write.mode("errorifexists").parquet(f"{run_dir}/quarantine_log")

    wh = Warehouse(spark, f"{out_root}/warehouse")
    wh.write_tables({
        "dim_accounts": model.register,
        "fact_transactions": model.fact,
        "account_summary": model.summary,
        "structuring_flags": model.flags,
    }, run_id=run_id)

    fact = wh.table("fact_transactions", run_id).drop("event_month")
    summary = wh.table("account_summary", run_id)
    flags = wh.table("structuring_flags", run_id)
    log_written = spark.read.parquet(f"{run_dir}/quarantine_log")

    model.exposure.write.mode("errorifexists").parquet(f"{run_dir}/jurisdiction_exposure")
    exposure = spark.read.parquet(f"{run_dir}/jurisdiction_exposure")
    controls = reports.reconciliation_controls(drop_position(model.sources.ledger), model.clean,
                                               model.quarantined, fact, summary, exposure)
    controls.write.mode("errorifexists").parquet(f"{run_dir}/reconciliation_controls")
    failed = spark.read.parquet(f"{run_dir}/reconciliation_controls").where("NOT passed").collect()
    if failed:
        raise ControlsFailed(str(failed))

    kpis = reports.executive_kpis(model.register, fact, log_written, summary, flags)
    exports = write_exports(spark, f"{run_dir}/exports", {
        "account_summary": summary,
        "flagged_transactions": model.flagged_transactions,
        "jurisdiction_exposure": exposure,
        "structuring_flags": flags,
    }, kpis)
    wh.commit(run_id)

    headline = reports.headline_counts(wh.table("dim_accounts", run_id), fact, log_written,
                                       summary, flags)
    return RunResult(run_id, headline, warnings, wh, exports)
