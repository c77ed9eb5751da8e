"""The query catalogue: one function of ``(spark, data_dir)`` per report.

``data_dir`` is a folder holding ``account_register.parquet``,
``ledger_entries.parquet`` and ``fx_rates.parquet``.  Each function returns a
lazy DataFrame over the whole tables with the standard thresholds; the
operator modules take the thresholds as arguments for other settings.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.timeutil import MICROS_PER_DAY, epoch_micros
from ledgerwatch.operators import (
    checks,
    clients,
    enrich,
    history,
    numbering,
    quarantine,
    reports,
    restatement,
    structuring,
)
from ledgerwatch.operators.joins import stored
from ledgerwatch.plans import jobs
from ledgerwatch.plans.exposure_store import ExposureStore
from ledgerwatch.plans.model import ReportingModel
from ledgerwatch.session import new_run_dir
from ledgerwatch.sources import synthetic
from ledgerwatch.sources.load_or_generate import load_or_generate
from ledgerwatch.sources.schemas import (
    FX_SCHEMA,
    GENERATED_LEDGER_SCHEMA,
    HEADLINE_SCHEMA,
    LEDGER_SCHEMA,
    REGISTER_SCHEMA,
)
from ledgerwatch.sources.tables import Sources, load_sources, read_fx, read_ledger, read_register, source_paths

log = logging.getLogger(__name__)


def _model(spark: SparkSession, data_dir: str) -> ReportingModel:
    return ReportingModel.from_dir(spark, data_dir)


# ------------------------------------------------------------ loading

def ledger_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger with its declared schema, bound by name, every row kept."""
    return read_ledger(spark, source_paths(data_dir)["ledger_entries"])


def register_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account register with its declared schema, bound by name."""
    return read_register(spark, source_paths(data_dir)["account_register"])


# --------------------------------------------------------- validation

def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten default checks over the raw sources."""
    return _model(spark, data_dir).raw_report


def validation_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the raw sources may proceed, with the failed checks listed."""
    return checks.verdict(_model(spark, data_dir).raw_report)


def validation_summary_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """PASS / FAIL status per check and the overall verdict."""
    return checks.summary_text(_model(spark, data_dir).raw_report)


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return checks.required_columns_rows(
        spark, {"accounts": m.register, "transactions": m.ledger, "fx_rates": m.fx})


def check_key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    reg = checks.evaluate(m.register, [checks.unique_check(4, "accounts.account_id uniqueness",
                                                           "account_id")])
    led = checks.evaluate(m.ledger, [checks.unique_check(5, "transactions.transaction_id uniqueness",
                                                         "transaction_id")])
    return reg.unionByName(led)


def check_fx_currency_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.fx_currency_uniqueness(_model(spark, data_dir).fx)


def _ledger_check(spark: SparkSession, data_dir: str, check_no: int) -> DataFrame:
    m = _model(spark, data_dir)
    chosen = [c for c in checks.ledger_checks() if c.check_no == check_no]
    return checks.evaluate(checks.with_reference_markers(m.ledger, m.register, m.fx, m.fx_small), chosen)


def check_account_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ledger_check(spark, data_dir, 6)


def check_currency_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ledger_check(spark, data_dir, 7)


def check_amount_range(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return checks.evaluate(m.ledger, [checks.range_check()])


def check_risk_rating_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return checks.evaluate(m.register, [checks.domain_check(
        9, "accounts.risk_rating domain", "risk_rating", checks.DEFAULT_RATINGS)])


def check_kyc_null_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return checks.evaluate(m.register, [checks.null_rate_check(
        10, "accounts.kyc_status null rate", "kyc_status")], extra_cols=("null_rate",))


def revalidation_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten checks over the register, the clean ledger and the FX feed."""
    return _model(spark, data_dir).clean_report


# --------------------------------------------------------- quarantine

def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).clean


def quarantined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined rows with their reason, written and read back."""
    return stored(_model(spark, data_dir).quarantined, "quarantined_rows")


def quarantine_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).quarantine_log


def orphan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return quarantine.orphan_rows(m.ledger, m.register)


def unknown_currency_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return quarantine.unknown_currency_rows(m.ledger, m.fx, m.fx_small)


def missing_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps in the core system's transaction numbers."""
    return numbering.missing_numbers(ledger_load(spark, data_dir))


# -------------------------------------------------------------- facts

def fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).fact


# ------------------------------------------------------- risk scoring

def account_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).summary


def priority_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).scores


def high_priority_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _model(spark, data_dir).summary
    return s.filter(s["compliance_priority"] == "HIGH")


# -------------------------------------------------------- structuring

def rolling_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return structuring.rolling_activity(_model(spark, data_dir).fact)


def structuring_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return structuring.structuring_hits(_model(spark, data_dir).fact)


def structuring_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).flags


def structuring_flags_total_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    return structuring.structuring_flags(_model(spark, data_dir).fact, min_total_usd=10000.0)


def structuring_by_jurisdiction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts and structuring-flagged accounts per jurisdiction and risk rating."""
    m = _model(spark, data_dir)
    return reports.structuring_by_group(m.summary, m.flags)


def structuring_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return structuring.threshold_sweep(_model(spark, data_dir).fact)


def client_structuring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients who spread a burst over accounts, none of which shows it; the payments of each window are stored."""
    return clients.client_flags(stored(clients.spread_payments(_model(spark, data_dir).fact), "client_structuring"))


# ------------------------------------------------------------ changes

def priority_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each account's compliance priority changed, month by month."""
    return history.priority_history(_model(spark, data_dir).fact)


def month_close_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's figures at its close beside those of the whole ledger, by jurisdiction."""
    m = jobs.quarantine_checkpointed(_model(spark, data_dir))
    return restatement.restated_months(m.tagged, m.register, m.fx, large_threshold=m.params.large_threshold,
                                       high_risk=m.params.high_risk, fx_small=m.fx_small)


# ------------------------------------------------------------ reports

def jurisdiction_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).exposure


def jurisdiction_exposure_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.exposure_from_fact(_model(spark, data_dir).fact, approximate=True)


def exposure_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing three-month exposure at each month's end, answered from a stored daily table."""
    store = ExposureStore(spark, new_run_dir(spark, "daily_exposure"))
    store.add(_model(spark, data_dir).fact)
    return store.trailing_months(3)


def headline_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.quarantine_checkpointed(_model(spark, data_dir)).headline


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return reports.review_queue(m.summary, m.flags)


def reconciliation_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    m = jobs.quarantine_checkpointed(_model(spark, data_dir))
    return stored(reports.reconciliation_controls(m.ledger, m.clean, m.quarantined, m.fact, m.summary, m.exposure),
                  "reconciliation_controls")


def fx_rates_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The FX feed with its declared schema."""
    return read_fx(spark, source_paths(data_dir)["fx_rates"])


# ------------------------------------------------- sinks, warehouse, jobs
# These reports write into a new folder under the session's shared working
# folder (``spark.checkpoint.dir``) and return what they read back.


def data_quality_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, split and write the ledger; returns the quarantine log."""
    return jobs.data_quality_run(spark, data_dir, new_run_dir(spark, "data_quality"))


def compliance_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full job; one headline row, or no rows when the gate halts the run."""

    try:
        return jobs.compliance_run(spark, data_dir, new_run_dir(spark, "compliance")).headline
    except checks.ValidationFailed as failed:
        log.error("compliance run halted: %s", failed)
        return spark.createDataFrame([], HEADLINE_SCHEMA)


def published_summary(spark: SparkSession, data: str | Sources) -> DataFrame:
    """Runs the full job and returns the account summary it publishes; no rows when the gate halts it."""
    try:
        run = jobs.compliance_run(spark, data, new_run_dir(spark, "compliance"))
    except checks.ValidationFailed as failed:
        log.error("compliance run halted: %s", failed)
        return ReportingModel(load_sources(spark, data) if isinstance(data, str) else data).summary.limit(0)
    return run.warehouse.table("account_summary", run.run_id)


# ------------------------------------------------------ synthetic sources

def sources_load_or_generate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each source where it exists, else build, store and read it back."""

    paths = source_paths(data_dir)
    register, reg_new = load_or_generate(
        spark, paths["account_register"], REGISTER_SCHEMA,
        lambda: synthetic.generate_accounts(spark, 500, 42))
    def built_ledger() -> DataFrame:
        """A generated ledger with every declared column, so that each run reads the same schema."""
        rows = synthetic.generate_transactions(spark, register, 20000, 42)
        return rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                             for f in LEDGER_SCHEMA.fields])

    ledger, led_new = load_or_generate(spark, paths["ledger_entries"], LEDGER_SCHEMA, built_ledger)
    fx, fx_new = load_or_generate(
        spark, paths["fx_rates"], FX_SCHEMA, lambda: synthetic.reference_fx_rates(spark, 42))
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("source"), "row_count", F.lit(new).alias("generated"))
             for name, df, new in (("account_register", register, reg_new),
                                   ("ledger_entries", ledger, led_new), ("fx_rates", fx, fx_new))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def generated_accounts(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A synthetic register as large as the given one (its rows are not read)."""
    n = register_load(spark, data_dir).count()
    return synthetic.generate_accounts(spark, n, seed)


def generated_transactions(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A synthetic ledger over the given register's accounts, sized like the given ledger."""
    n = ledger_load(spark, data_dir).count()
    return synthetic.generate_transactions(spark, register_load(spark, data_dir), n, seed)


def defect_injection(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """The standard ledger defects planted into the given ledger's payment columns; the register gets its own and is stored beside."""
    stored(defect_injection_register(spark, data_dir, seed), "defective_register")
    cols = [f.name for f in GENERATED_LEDGER_SCHEMA.fields]
    return synthetic.inject_defects(ledger_load(spark, data_dir).select(*cols), seed)


def defect_injection_register(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """The given register with exactly 1% (at least one) KYC values set null."""
    return synthetic.inject_register_defects(register_load(spark, data_dir), seed)


# ---------------------------------------------------- incremental facts


# ------------------------------------------------------ feed monitoring

def quarantine_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined rows per delivery day and reason, to watch feed quality over time."""
    q = _model(spark, data_dir).quarantined
    return (q.groupBy(F.to_date("received_at").alias("delivery_date"), "reason")
            .agg(F.count(F.lit(1)).alias("rows"))
            .orderBy("delivery_date", "reason"))


def delivery_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows by delivery delay (received_at minus timestamp), in day bands.

    Shows how late payments arrive, which bounds how long streaming state must
    stay open for late rows.
    """
    clean = _model(spark, data_dir).clean
    delay_days = F.floor((epoch_micros(F.col("received_at")) - epoch_micros(F.col("timestamp")))
                         / F.lit(MICROS_PER_DAY))
    band = (F.when(F.col("timestamp").isNull(), F.lit("no event time"))
            .when(delay_days < 1, F.lit("same day"))
            .when(delay_days < 7, F.lit("1-6 days"))
            .when(delay_days < 30, F.lit("7-29 days"))
            .otherwise(F.lit("30+ days")))
    return (clean.groupBy(band.alias("delay_band"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.max(delay_days).cast("bigint").alias("max_delay_days")))
