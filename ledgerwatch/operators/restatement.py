"""Closed months restated: what a month's report showed at its close, beside what the ledger shows now.

A month closes when the next one begins, and its report counts only what had been delivered by
then.  Late deliveries change it in two ways: they add payments, and they can bring the row that
stays of a repeated transaction ID, so that another row had stood in for it at the close.

All closes are judged in one pass.  A row that is clean now was clean at every close after its
delivery.  For the few IDs with duplicates, the first row of each month of delivery is enough to
tell which one stayed at which close; these are at most as many small rows as there are months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.money import cents_to_usd
from ledgerwatch.operators.enrich import AMOUNT_CENTS, with_account_context, with_usd
from ledgerwatch.operators.quarantine import ACCOUNT_ROWS, DUPLICATE
from ledgerwatch.sources.schemas import LEDGER_COLUMNS
from ledgerwatch.sources.tables import POSITION_COL


def _month(moment: str) -> Column:
    return F.trunc(F.col(moment).cast("date"), "month")


def _stand_ins(tagged: DataFrame, columns: list[str]) -> DataFrame:
    """Duplicates that were clean at the close of their own month, because the row that stays came later."""
    order = F.struct("ingest_seq", *([POSITION_COL] if POSITION_COL in tagged.columns else []))
    rows = tagged.where("received_at IS NOT NULL").withColumn("delivered", _month("received_at")).withColumn("order", order)
    duplicates = rows.where(F.col("reason") == DUPLICATE).groupBy("transaction_id", "delivered").agg(
        F.min("order").alias("order"), F.min_by(F.struct(*columns), "order").alias("row"))
    lasting = rows.where("reason IS NULL").join(duplicates.select("transaction_id").distinct(), "transaction_id", "left_semi").select(
        "transaction_id", "delivered", "order", F.lit(None).cast(duplicates.schema["row"].dataType).alias("row"))
    by_delivery = Window.partitionBy("transaction_id").orderBy("delivered", "order")
    earlier = F.min("order").over(by_delivery.rowsBetween(Window.unboundedPreceding, -1))
    stayed = duplicates.union(lasting).withColumn("earlier", earlier).where("earlier IS NULL OR order < earlier")
    until = stayed.withColumn("until", F.lead("delivered").over(by_delivery)).where("row IS NOT NULL")
    return until.withColumn("month", _month("row.timestamp")).where("month >= delivered AND (until IS NULL OR month < until)").select("row.*")


def restated_months(tagged: DataFrame, register: DataFrame, fx: DataFrame, **settings) -> DataFrame:
    """One row per month and jurisdiction with fact rows at the month's close or now.

    ``tagged`` is the whole ledger with its reasons; ``settings`` go to ``with_usd``.  Rows without
    a timestamp belong to no month.  Accounts are counted from one partial row per account.
    """
    columns = [*LEDGER_COLUMNS, *[c for c in tagged.columns if c == ACCOUNT_ROWS]]
    on_time = F.coalesce(_month("received_at") <= _month("timestamp"), F.lit(False))
    now = tagged.where("reason IS NULL AND timestamp IS NOT NULL").select(*columns, on_time.alias("reported"), F.lit(True).alias("restated"))
    rows = now.union(_stand_ins(tagged, columns).select(*columns, F.lit(True), F.lit(False)))
    fact = with_usd(with_account_context(rows, register), fx, keep_cents=True, **settings)
    views = ("reported", "restated")
    accounts = fact.groupBy(_month("timestamp").alias("month"), "jurisdiction", "account_id").agg(*[part for v in views for part in (
        F.count_if(v).alias(f"{v}_count"), F.sum(F.when(F.col(v), F.col(AMOUNT_CENTS))).alias(f"{v}_cents"),
        F.count_if(F.col(v) & F.col("is_large_transaction")).alias(f"{v}_large_count"))])
    measures = {
        "count": lambda v: F.sum(f"{v}_count"),
        "volume_usd": lambda v: cents_to_usd(F.coalesce(F.sum(f"{v}_cents"), F.lit(0))),
        "large_count": lambda v: F.sum(f"{v}_large_count"),
        "account_count": lambda v: F.count_if((F.col(f"{v}_count") > 0) & F.col("account_id").isNotNull()),
    }
    return accounts.groupBy("month", "jurisdiction").agg(*[of(v).alias(f"{v}_{name}") for name, of in measures.items() for v in views])
