"""Dashboard reports over the compiled data.

* jurisdiction exposure: distinct accounts, USD volume and large transactions
  per account jurisdiction (no high-risk filter applies);
* headline counts and the executive KPIs of a run;
* the analyst review queue;
* reconciliation controls proving that a run's totals agree.

Scale notes.  Exposure is computed from per-account totals joined to the
register, so the ledger is never joined to the register row by row; the
distinct-account count is then a count over per-account rows.  The one-row
reports are built from a union of small aggregates folded by one global
aggregate, never by joining or collecting tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.money import cents_of, cents_to_usd
from ledgerwatch.operators.enrich import AMOUNT_CENTS, LARGE_TRANSACTION_USD, with_usd

EXPOSURE_COLUMNS = ["jurisdiction", "account_count", "total_volume_usd", "large_transaction_count"]


def _exposure_order(df: DataFrame) -> DataFrame:
    return df.orderBy(F.desc_nulls_last("total_volume_usd"), F.asc_nulls_last("jurisdiction"))


def jurisdiction_exposure(clean: DataFrame, register: DataFrame, fx: DataFrame,
                          fx_small: bool | None = None, *,
                          large_threshold: float = LARGE_TRANSACTION_USD) -> DataFrame:
    """Exposure per account jurisdiction from clean rows, the register and FX.

    Equals grouping the fact table by jurisdiction: each register row of an
    account receives all of that account's clean transactions.
    """
    usd = with_usd(clean.select("account_id", "amount", "currency", "counterparty_country"),
                   fx, keep_cents=True, fx_small=fx_small, large_threshold=large_threshold)
    per_account = usd.groupBy("account_id").agg(
        F.sum(AMOUNT_CENTS).alias("cents"),
        F.count_if(F.col("is_large_transaction")).alias("large"))
    places = register.select(F.col("account_id").alias("_reg_id"), "jurisdiction")
    joined = per_account.join(places, per_account["account_id"].eqNullSafe(places["_reg_id"]), "inner")
    exposure = joined.groupBy("jurisdiction").agg(
        F.count_distinct("account_id").alias("account_count"),
        cents_to_usd(F.sum("cents")).alias("total_volume_usd"),
        F.sum("large").cast("bigint").alias("large_transaction_count"))
    return _exposure_order(exposure).select(*EXPOSURE_COLUMNS)


def exposure_from_fact(fact: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Exposure computed straight from a (stored) fact table.

    With ``approximate`` the distinct-account count is a HyperLogLog++ sketch
    (relative standard deviation ``rsd``), which needs no per-account shuffle
    and keeps memory fixed per jurisdiction on very large fact tables.
    """
    distinct = (F.approx_count_distinct("account_id", rsd) if approximate
                else F.count_distinct("account_id"))
    exposure = fact.groupBy("jurisdiction").agg(
        distinct.alias("account_count"),
        cents_to_usd(F.sum(cents_of(F.col("amount_usd")))).alias("total_volume_usd"),
        F.count_if(F.col("is_large_transaction")).alias("large_transaction_count"))
    return _exposure_order(exposure).select(*EXPOSURE_COLUMNS)


def _metric(df: DataFrame, name: str, value: Column) -> DataFrame:
    return df.agg(value.cast("bigint").alias("value")).select(F.lit(name).alias("metric"), "value")


def _fold(metrics: list[DataFrame], names: list[str]) -> DataFrame:
    union = metrics[0]
    for m in metrics[1:]:
        union = union.unionByName(m)
    return union.agg(*[F.coalesce(F.max(F.when(F.col("metric") == n, F.col("value"))), F.lit(0))
                       .cast("bigint").alias(n) for n in names])


HEADLINE_COLUMNS = ["accounts_reported", "transactions_compiled", "rows_quarantined",
                    "high_priority_accounts", "structuring_flags"]


def headline_metrics(register: DataFrame, fact: DataFrame, log: DataFrame,
                     summary: DataFrame, flags: DataFrame) -> list[DataFrame]:
    return [
        _metric(register, "accounts_reported", F.count(F.lit(1))),
        _metric(fact, "transactions_compiled", F.count(F.lit(1))),
        _metric(log, "rows_quarantined", F.coalesce(F.sum("count"), F.lit(0))),
        _metric(summary, "high_priority_accounts", F.count_if(F.col("compliance_priority") == "HIGH")),
        _metric(flags, "structuring_flags", F.count(F.lit(1))),
    ]


def headline_counts(register: DataFrame, fact: DataFrame, log: DataFrame,
                    summary: DataFrame, flags: DataFrame) -> DataFrame:
    """The five headline numbers of a run, as one row."""
    return _fold(headline_metrics(register, fact, log, summary, flags), HEADLINE_COLUMNS)


def executive_kpis(register: DataFrame, fact: DataFrame, log: DataFrame,
                   summary: DataFrame, flags: DataFrame) -> DataFrame:
    """Headline counts plus the exact total USD volume of the fact table."""
    metrics = headline_metrics(register, fact, log, summary, flags)
    metrics.append(_metric(fact, "total_volume_cents",
                           F.coalesce(F.sum(cents_of(F.col("amount_usd"))), F.lit(0))))
    row = _fold(metrics, HEADLINE_COLUMNS + ["total_volume_cents"])
    return row.select(*HEADLINE_COLUMNS,
                      cents_to_usd(F.col("total_volume_cents")).alias("total_volume_usd"))


def review_queue(summary: DataFrame, flags: DataFrame, rate_cutoff: float = 0.15) -> DataFrame:
    """Accounts banded HIGH or flagged for structuring, reasons side by side.

    One row per account; should the register repeat an account, its highest
    score is shown.
    """
    from ledgerwatch.operators.risk import compliance_score, priority_band
    scored = summary.select("account_id", compliance_score(rate_cutoff).cast("int").alias("score"),
                            "total_volume_usd")
    best = scored.groupBy("account_id").agg(F.max("score").alias("compliance_score"),
                                            F.max("total_volume_usd").alias("total_volume_usd"))
    f = flags.select(F.col("account_id").alias("_f_id"), "window_end", "transactions_in_window",
                     F.lit(True).alias("_flagged"))
    joined = best.join(f, best["account_id"] == f["_f_id"], "left")
    flagged = F.coalesce(F.col("_flagged"), F.lit(False))
    band = priority_band(F.col("compliance_score"))
    return (joined.filter((band == "HIGH") | flagged)
            .select("account_id", band.alias("compliance_priority"),
                    F.col("compliance_score").cast("int").alias("compliance_score"),
                    "total_volume_usd", flagged.alias("structuring_flagged"),
                    "window_end", F.col("transactions_in_window").cast("bigint")))


def structuring_by_group(summary: DataFrame, flags: DataFrame,
                         groups: tuple[str, ...] = ("jurisdiction", "risk_rating")) -> DataFrame:
    """Accounts and structuring-flagged accounts per group of account attributes.

    One row per group of summary rows (null forms its own group), with the
    number of accounts, the number of them flagged, and the flagged share.
    """
    flagged = flags.select(F.col("account_id").alias("_f_id"), F.lit(1).alias("_flag")).distinct()
    joined = summary.join(flagged, summary["account_id"] == flagged["_f_id"], "left")
    counts = joined.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count("_flag").alias("flagged_accounts"))
    return (counts.withColumn("flagged_share", F.col("flagged_accounts") / F.col("accounts"))
            .orderBy(F.desc("flagged_accounts"), *[F.asc_nulls_last(g) for g in groups]))


def reconciliation_controls(ledger: DataFrame, clean: DataFrame, quarantined: DataFrame,
                            fact: DataFrame, summary: DataFrame, exposure: DataFrame) -> DataFrame:
    """One row per control with both sides (as doubles) and whether they agree.

    Amount controls compare whole cents.
    """
    m = [
        _metric(ledger, "ledger_rows", F.count(F.lit(1))),
        _metric(clean, "clean_rows", F.count(F.lit(1))),
        _metric(quarantined, "quarantined_rows", F.count(F.lit(1))),
        _metric(fact, "fact_rows", F.count(F.lit(1))),
        _metric(fact, "fact_cents", F.coalesce(F.sum(cents_of(F.col("amount_usd"))), F.lit(0))),
        _metric(fact, "fact_large", F.count_if(F.col("is_large_transaction"))),
        _metric(summary, "summary_count", F.coalesce(F.sum("transaction_count"), F.lit(0))),
        _metric(summary, "summary_cents", F.coalesce(F.sum(cents_of(F.col("total_volume_usd"))), F.lit(0))),
        _metric(exposure, "exposure_cents", F.coalesce(F.sum(cents_of(F.col("total_volume_usd"))), F.lit(0))),
        _metric(exposure, "exposure_large", F.coalesce(F.sum("large_transaction_count"), F.lit(0))),
    ]
    names = ["ledger_rows", "clean_rows", "quarantined_rows", "fact_rows", "fact_cents", "fact_large",
             "summary_count", "summary_cents", "exposure_cents", "exposure_large"]
    row = _fold(m, names)

    def control(name: str, left: Column, right: Column, cents: bool = False) -> Column:
        scale = 100.0 if cents else 1.0
        return F.struct(F.lit(name).alias("control"),
                        (left.cast("double") / F.lit(scale)).alias("left_value"),
                        (right.cast("double") / F.lit(scale)).alias("right_value"),
                        (left == right).alias("passed"))

    c = F.col
    controls = F.array(
        control("ledger_split", c("ledger_rows"), c("clean_rows") + c("quarantined_rows")),
        control("fact_rows", c("fact_rows"), c("clean_rows")),
        control("summary_count", c("summary_count"), c("fact_rows")),
        control("summary_volume", c("summary_cents"), c("fact_cents"), cents=True),
        control("exposure_volume", c("exposure_cents"), c("fact_cents"), cents=True),
        control("exposure_large", c("exposure_large"), c("fact_large")),
    )
    return row.select(F.inline(controls))
