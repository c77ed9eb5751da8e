"""How accounts' priorities changed: from month to month, and from one delivery to a later one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.operators import quarantine
from ledgerwatch.operators.risk import BANDS, RATE_CUTOFF, compliance_score, priority_band
from ledgerwatch.sources.schemas import LEDGER_COLUMNS
from ledgerwatch.sources.tables import POSITION_COL


def priority_history(fact: DataFrame, rate_cutoff: float = RATE_CUTOFF) -> DataFrame:
    """An account's priority in its first month with payments, and in each later month that changed it.

    The score of a month counts all payments up to its end, with the register's present rating and
    KYC status.  Payments without a timestamp or an account don't take part.  Facts are added up
    per account and month first, so the running totals work on a few small rows per account.  An
    account that the register repeats has a history for each rating and KYC status there.
    """
    account = ["account_id", "risk_rating", "kyc_status"]
    monthly = fact.where("account_id IS NOT NULL AND timestamp IS NOT NULL").groupBy(
        *account, F.trunc(F.col("timestamp").cast("date"), "month").alias("month")).agg(
        F.count("transaction_id").alias("transaction_count"), F.count_if("is_large_transaction").alias("large_transaction_count"),
        F.count_if("is_high_risk_counterparty").alias("high_risk_counterparty_count"))
    in_order = Window.partitionBy(*account).orderBy("month")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = monthly.select(*account, "month", *[F.sum(c).over(so_far).alias(c) for c in monthly.columns[4:]])
    scored = totals.withColumn("compliance_score", compliance_score(rate_cutoff).cast("int")).withColumn(
        "compliance_priority", priority_band(F.col("compliance_score")))
    before = scored.withColumn("previous_priority", F.lag("compliance_priority").over(in_order))
    return before.where("previous_priority IS NULL OR previous_priority != compliance_priority").select(
        "account_id", "month", "transaction_count", "compliance_score", "compliance_priority", "previous_priority")


def clean_at_both(tagged: DataFrame, moment: str) -> DataFrame:
    """Rows that are clean now, or were so when only deliveries before ``moment`` had come: with booleans ``before`` and ``after``.

    ``tagged`` is the whole ledger with its reasons.  Early rows that are clean now were so before
    as well.  A duplicate was clean before only if the row that stays today hadn't come yet.  So
    just those few are judged again, by an aggregate that combines copies within each task.
    """
    early = F.coalesce(F.col("received_at") < F.lit(moment).cast("timestamp_ntz"), F.lit(False))
    now = tagged.where("reason IS NULL")
    late = now.where(~early).select("transaction_id")
    order = F.struct("ingest_seq", *([POSITION_COL] if POSITION_COL in tagged.columns else []))
    waiting = tagged.where((F.col("reason") == quarantine.DUPLICATE) & early).join(late, "transaction_id", "left_semi")
    stood_in = waiting.groupBy("transaction_id").agg(F.min_by(F.struct(*LEDGER_COLUMNS), order).alias("row")).select("row.*")
    return now.select(*LEDGER_COLUMNS, early.alias("before"), F.lit(True).alias("after")).union(
        stood_in.select(*LEDGER_COLUMNS, F.lit(True), F.lit(False)))


def compare_runs(before: tuple[DataFrame, DataFrame], after: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Accounts whose priority or structuring flag differs between two runs, each given as (summary, flags).

    An account that the register repeats has one row, with its highest priority.
    """
    severity = F.array_position(F.array(*map(F.lit, BANDS)), F.col("compliance_priority"))

    def state(run: tuple[DataFrame, DataFrame], name: str) -> DataFrame:
        summary, flags = run
        known = summary.groupBy("account_id").agg(F.max_by("compliance_priority", severity).alias(f"priority_{name}"),
                                                  F.max("total_volume_usd").alias(f"volume_{name}_usd"))
        return known.join(flags.select("account_id", F.lit(True).alias(f"flagged_{name}")), "account_id", "full")

    flagged = [F.coalesce(f"flagged_{name}", F.lit(False)).alias(f"flagged_{name}") for name in ("before", "after")]
    both = state(before, "before").join(state(after, "after"), "account_id", "full").select(
        "account_id", "priority_before", "priority_after", *flagged, "volume_before_usd", "volume_after_usd")
    return both.where(~F.col("priority_before").eqNullSafe(F.col("priority_after")) | (F.col("flagged_before") != F.col("flagged_after")))
