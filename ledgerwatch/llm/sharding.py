"""Dealing documents to shards of near equal size, with equal texts kept together.

Longest-processing-time scheduling takes groups by falling size and gives each to the
least loaded shard, which a heap finds.  Only groups above a small share of all bytes are
scheduled one by one; their number is bounded by that share.  All smaller groups are first
gathered by hash into a fixed number of bundles, which are scheduled like groups.  The
schedule thus has a bounded number of entries for any corpus.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bytes that a document costs besides its text.
ROW_BYTES = 16


def longest_first(sizes: list[int], shards: int) -> list[int]:
    """The shard of each group: by falling size, each to the shard with the fewest bytes so far."""
    heap, given = [(0, shard) for shard in range(shards)], [0] * len(sizes)
    for k in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        load, shard = heap[0]
        given[k] = shard
        heapq.heapreplace(heap, (load + sizes[k], shard))
    return given


def assign_shards(documents: DataFrame, shards: int = 40, bundles_per_shard: int = 250, rows_per_slot_range: int = 20_000) -> DataFrame:
    """``doc_id, size, text_crc32, law, shard, slot`` and ``grown_shard`` for each document.

    Shards hold near equal bytes (law ``bytes``); ``grown_shard`` is null under this law.
    ``slot`` counts from 0 without gaps in each shard.  A group of equal texts is never
    split, so one that is larger than an even share makes its shard as large as itself.
    The schedule has at most ``2 * shards * bundles_per_shard`` entries.

    A null text counts as an empty one.  Rows that repeat each get their own slot, and a null
    ``doc_id`` stays null.  An empty table gives no rows.  Other columns don't take part.
    """
    spark, bundles = documents.sparkSession, shards * bundles_per_shard
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select("doc_id", (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
                            F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("of"))
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    bundle = F.pmod("of", F.lit(bundles))
    groups = rows.groupBy("of").agg(F.sum("size").alias("bytes"))
    large = F.col("bytes") * bundles > total  # fewer than ``bundles`` groups can be
    entries = groups.groupBy(F.when(large, F.col("of")).alias("group"), F.when(~large, bundle).alias("bundle")).agg(F.sum("bytes").alias("bytes")).collect()
    entries.sort(key=lambda e: (-e.bytes, e.group is None, e.group or 0, e.bundle or 0))
    given = longest_first([e.bytes for e in entries], shards)
    table = lambda name: spark.createDataFrame(
        [(e[name], shard) for e, shard in zip(entries, given) if e[name] is not None], f"{name} long, {name}_shard int")
    dealt = (rows.join(F.broadcast(table("group")), F.col("of") == F.col("group"), "left")
             .join(F.broadcast(table("bundle")), bundle == F.col("bundle"), "left")
             .select("doc_id", "size", "text_crc32", F.coalesce("group_shard", "bundle_shard").alias("shard")))

    # Slots without gathering a shard in one task: numbers within ranges of a shard, plus the rows of earlier ranges.
    ranges = max(1, -(-count // (shards * rows_per_slot_range)))
    dealt = dealt.withColumn("range", F.pmod(F.xxhash64("doc_id", "size", "text_crc32"), F.lit(ranges)).cast("int"))
    first = dealt.groupBy("shard", "range").count().select(
        "shard", "range", (F.sum("count").over(Window.partitionBy("shard").orderBy("range")) - F.col("count")).alias("first"))
    inside = F.row_number().over(Window.partitionBy("shard", "range").orderBy("doc_id", "size", "text_crc32")) - 1
    return dealt.withColumn("inside", inside).join(first, ["shard", "range"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("first") + F.col("inside")).cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
