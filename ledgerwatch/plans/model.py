"""The reporting model of one run, built lazily from the three sources.

``ReportingModel`` wires the operators together: quarantine, fact table,
account summary and scores, structuring flags and reports.  Every attribute
is a lazy DataFrame computed once per model, so reports that share a step
share its plan (and Spark reuses identical exchanges inside one query).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.operators import checks, enrich, quarantine, reports, risk, structuring
from ledgerwatch.operators.joins import small_enough
from ledgerwatch.sources.tables import Sources, drop_position, load_sources


@dataclass(frozen=True)
class Params:
    """Thresholds of a run; the defaults are the standard compliance settings."""
    min_amount: float = 0.01
    allowed_ratings: tuple[str, ...] = ("LOW", "MEDIUM", "HIGH")
    max_null_rate: float = 0.02
    large_threshold: float = 10000.0
    high_risk: tuple[str, ...] = enrich.HIGH_RISK_JURISDICTIONS
    window_days: int = 1
    min_count: int = 3
    rate_cutoff: float = 0.15


class ReportingModel:
    def __init__(self, sources: Sources, params: Params | None = None):
        self.sources = sources
        self.params = params or Params()

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str, params: Params | None = None):
        return cls(load_sources(spark, data_dir), params)

    # ---------------------------------------------------------- sources
    @property
    def register(self) -> DataFrame:
        return self.sources.register

    @property
    def fx(self) -> DataFrame:
        return self.sources.fx

    @cached_property
    def fx_small(self) -> bool:
        """Whether the FX feed may be broadcast (checked once per model)."""
        return small_enough(self.fx)

    @cached_property
    def ledger(self) -> DataFrame:
        """The ledger as delivered (ten declared columns)."""
        return drop_position(self.sources.ledger)

    # ------------------------------------------------------- validation
    @cached_property
    def raw_report(self) -> DataFrame:
        p = self.params
        return checks.validation_report(self.register, self.ledger, self.fx, min_amount=p.min_amount,
                                        allowed_ratings=p.allowed_ratings,
                                        max_null_rate=p.max_null_rate, fx_small=self.fx_small)

    @cached_property
    def clean_report(self) -> DataFrame:
        """The ten checks over the clean rows, reusing their markers."""
        p = self.params
        rows = drop_position(self.tagged.where("reason IS NULL")).drop("reason", quarantine.ACCOUNT_ROWS)
        return checks.validation_report(self.register, rows, self.fx, min_amount=p.min_amount,
                                        allowed_ratings=p.allowed_ratings,
                                        max_null_rate=p.max_null_rate, fx_small=self.fx_small)

    # ------------------------------------------------------- quarantine
    @cached_property
    def tagged(self) -> DataFrame:
        return quarantine.tag_reasons(self.sources.ledger, self.register, self.fx,
                                      min_amount=self.params.min_amount, fx_small=self.fx_small,
                                      keep_markers=True, with_accounts=True)

    @cached_property
    def clean(self) -> DataFrame:
        return quarantine.clean_rows(self.tagged)

    @cached_property
    def quarantined(self) -> DataFrame:
        return quarantine.quarantined_rows(self.tagged)

    @cached_property
    def quarantine_log(self) -> DataFrame:
        return quarantine.quarantine_log(self.tagged)

    # ------------------------------------------------------------- facts
    @cached_property
    def fact(self) -> DataFrame:
        p = self.params
        return enrich.compile_fact(self.tagged.where("reason IS NULL"), self.register, self.fx,
                                   large_threshold=p.large_threshold, high_risk=p.high_risk,
                                   fx_small=self.fx_small)

    @cached_property
    def summary(self) -> DataFrame:
        p = self.params
        return risk.account_summary(self.clean, self.register, self.fx, rate_cutoff=p.rate_cutoff,
                                    large_threshold=p.large_threshold, high_risk=p.high_risk,
                                    fx_small=self.fx_small)

    @cached_property
    def scores(self) -> DataFrame:
        return risk.priority_scores(self.summary, self.params.rate_cutoff)

    @cached_property
    def flags(self) -> DataFrame:
        p = self.params
        return structuring.structuring_flags(self.fact, threshold=p.large_threshold,
                                             window_days=p.window_days, min_count=p.min_count)

    @cached_property
    def exposure(self) -> DataFrame:
        return reports.jurisdiction_exposure(self.clean, self.register, self.fx, self.fx_small,
                                             large_threshold=self.params.large_threshold)

    @cached_property
    def headline(self) -> DataFrame:
        return reports.headline_counts(self.register, self.fact, self.quarantine_log,
                                       self.summary, self.flags)

    @cached_property
    def kpis(self) -> DataFrame:
        return reports.executive_kpis(self.register, self.fact, self.quarantine_log,
                                      self.summary, self.flags)

    @cached_property
    def flagged_transactions(self) -> DataFrame:
        return enrich.flagged_rows(self.fact)
