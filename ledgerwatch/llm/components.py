"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.session import new_run_dir, work_dir


def saved(frame: DataFrame) -> DataFrame:
    """``frame`` computed once, in the shared checkpoint folder; losing an executor loses none of it."""
    work_dir(frame.sparkSession)
    return frame.checkpoint()


def stored(frame: DataFrame) -> DataFrame:
    """``frame`` written once to the shared folder and read from there, so that Spark knows its size when it plans joins."""
    path = new_run_dir(frame.sparkSession, "steps")
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links(a, b)``; a component is named by its smallest node.

    Alternates two steps until nothing changes: each node ties its larger neighbours, then itself
    and its smaller ones, to the smallest node it knows.  A node with very many neighbours costs
    one partial minimum in each task, and joins on it can be split.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = saved(small.select("e.*").where("a != b").distinct())
        new = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            roots = edges.select("b").distinct()
            return edges.union(roots.select("b", "b")).toDF("node", "component")
        state = new
