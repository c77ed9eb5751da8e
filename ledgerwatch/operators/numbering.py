"""Gaps in the core system's transaction numbers, which show payments that were never delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Consecutive numbers that one task looks at together.
BLOCK = 1_000_000


def missing_numbers(ledger: DataFrame, block: int = BLOCK) -> DataFrame:
    """One row per gap: its bounds, its size and the time span in which to look for the payments.

    Numbers are compared within blocks.  Only the first number of each block, one small row,
    takes part in the comparison between blocks.  IDs in another form than ``TXN-`` and 1 to 18
    digits don't count.
    """
    number = F.regexp_extract("transaction_id", r"\ATXN-([0-9]{1,18})\z", 1)
    seen = ledger.select(F.when(number != "", number.cast("bigint")).alias("number"), "timestamp").where("number IS NOT NULL").groupBy("number").agg(
        F.min("timestamp").alias("earliest"), F.max("timestamp").alias("latest")).withColumn("block", F.floor(F.col("number") / block))
    in_block = Window.partitionBy("block").orderBy("number")
    after = F.struct("number", F.col("latest").alias("until"))
    rows = seen.withColumn("next", F.lead(after).over(in_block))
    firsts = seen.groupBy("block").agg(F.min(after).alias("first"))
    beyond = firsts.select("block", F.lead("first").over(Window.orderBy("block")).alias("beyond"))  # one row per block
    found = rows.join(beyond, "block").withColumn("next", F.coalesce("next", "beyond")).where("next.number > number + 1")
    return found.select((F.col("number") + 1).alias("first_missing"), (F.col("next.number") - 1).alias("last_missing"),
                        (F.col("next.number") - F.col("number") - 1).alias("missing_count"), F.col("earliest").alias("search_from"), F.col("next.until").alias("search_to"))
