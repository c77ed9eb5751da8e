"""Jurisdiction exposure for any range of days, from a stored table with one row per day and jurisdiction.

Amounts and counts are exact.  Distinct accounts come from sketches that can be united over days,
so an account active on many days counts once, within about one percent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.money import cents_of, cents_to_usd

#: Binary logarithm of a sketch's size; 14 keeps the usual error under one percent.
SKETCH_SIZE = 14


class ExposureStore:
    """The daily table in the folder ``path``.  Days are added once and never rewritten."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def add(self, fact: DataFrame) -> None:
        """Adds the exposure of delivered fact rows by the date of ``received_at``.  Each day must come whole, and once."""
        daily = fact.withColumn("cents", cents_of(F.col("amount_usd"))).groupBy(F.to_date("received_at").alias("day"), "jurisdiction").agg(
            F.sum("cents").alias("cents"), F.count_if("is_large_transaction").alias("large"),
            F.hll_sketch_agg("account_id", SKETCH_SIZE).alias("accounts"))
        daily.write.mode("append").parquet(self.path)

    def daily(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def exposure(self, first_day: str, last_day: str) -> DataFrame:
        """Exposure per jurisdiction over the deliveries of a range of days, both ends included."""
        return united(self.daily().where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))), "jurisdiction")

    def trailing_months(self, months: int = 3) -> DataFrame:
        """Exposure per jurisdiction for each month from the first to the last delivery, over it and the months before, ``months`` in all."""
        daily = self.daily()
        own = F.trunc("day", "month")
        last = daily.agg(F.max(own).alias("last"))
        spread = daily.crossJoin(F.broadcast(last)).withColumn(  # a single row
            "month", F.explode(F.sequence(own, F.least(F.add_months(own, months - 1), F.col("last")), F.expr("INTERVAL 1 MONTH"))))
        return united(spread, "month", "jurisdiction")


def united(daily: DataFrame, *groups: str | Column) -> DataFrame:
    """Daily rows added up by ``groups``."""
    return daily.groupBy(*groups).agg(
        F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("account_count"),
        cents_to_usd(F.sum("cents")).alias("total_volume_usd"), F.sum("large").alias("large_transaction_count"))
