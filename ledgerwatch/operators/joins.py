"""Join helpers: size-checked broadcast and key-membership markers."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.session import new_run_dir
from ledgerwatch.sources.tables import POSITION_COL

# Largest number of rows a side may have to be broadcast by these helpers.
# Dimension keys beyond it are joined by shuffle instead.
MAX_BROADCAST_ROWS = 1_000_000

# Rows that one task of a join of a large table gets, and the size from which a table is large.
ROWS_PER_TASK = 500_000
LARGE_TABLE_ROWS = 20 * ROWS_PER_TASK

# Most row positions that are broadcast.  Each holds its file's path, so they take far more memory than their stored size says.
MAX_BROADCAST_POSITIONS = 250_000


def bounded_count(df: DataFrame, limit: int) -> int:
    """Row count of ``df`` if it is at most ``limit``, else ``limit + 1``.

    The ``limit`` lets Spark stop reading once the bound is exceeded.
    """
    return df.limit(limit + 1).count()


def small_enough(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows (one bounded count)."""
    return bounded_count(df, max_rows) <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint ``df`` for broadcast only after proving it has at most ``max_rows`` rows.

    Larger inputs are returned unchanged and joined by shuffle (adaptive
    execution may still broadcast them if they turn out small at run time).
    """
    return F.broadcast(df) if small_enough(df, max_rows) else df


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new folder and read back, so that it is computed once and Spark knows its size when it plans joins."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


class KeySpread(NamedTuple):
    """How to deal a large table's rows by key: over how many tasks, and the keys that need several slices (``n_slices``)."""

    tasks: int
    heavy: DataFrame


def key_spread(rows: DataFrame, column: str) -> KeySpread | None:
    """How to deal ``rows`` by ``column``; None if they are few.  Counts the rows, and stores the heavy keys."""
    total = rows.count()
    if total <= LARGE_TABLE_ROWS:
        return None
    slices = F.ceil(F.col("count") / (ROWS_PER_TASK // 4)).alias("n_slices")
    counted = rows.groupBy(F.col(column).alias("heavy_key")).count().select("heavy_key", slices).where("n_slices > 1")
    return KeySpread(-(-total // ROWS_PER_TASK), stored(counted, "heavy_keys"))


def join_by_key(rows: DataFrame, column: str, table: DataFrame, key: str, spread: KeySpread | None) -> DataFrame:
    """``rows`` left-joined with ``table`` on equal keys, where null equals null.

    With ``spread``, a key's rows are cut into slices, each joined with a copy of the key's
    ``table`` rows, so a task's share stays the same however large the table or one key grows.
    """
    if spread is None:
        return rows.join(table, rows[column].eqNullSafe(table[key]), "left").drop(key)

    def slices(df: DataFrame, name: str) -> DataFrame:
        return df.join(F.broadcast(spread.heavy), F.col(name).eqNullSafe(F.col("heavy_key")), "left").drop("heavy_key") \
            .withColumn("n_slices", F.coalesce("n_slices", F.lit(1)))

    place = F.struct(F.col(column).alias("key"), F.pmod(F.xxhash64(*rows.columns), F.col("n_slices")).alias("slice"))
    copies = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_slices") - 1)).alias("slice")
    left = slices(rows, column).withColumn("_place", place).drop("n_slices")
    right = slices(table, key).select("*", copies).withColumn("_place", F.struct(F.col(key).alias("key"), "slice")).drop(key, "slice", "n_slices")
    return left.repartition(spread.tasks, "_place").join(right.repartition(spread.tasks, "_place"), "_place", "left").drop("_place")


def join_positions(rows: DataFrame, marked: DataFrame, spread: KeySpread | None) -> DataFrame:
    """``rows`` left-joined with ``marked``, a stored table of some of their positions.

    If ``marked`` isn't small, a large table (one with ``spread``) is dealt by position over its own number of tasks.
    """
    if spread is None:
        return rows.join(marked, POSITION_COL, "left")
    if small_enough(marked, MAX_BROADCAST_POSITIONS):
        return rows.join(F.broadcast(marked), POSITION_COL, "left")
    dealt = [df.repartition(spread.tasks, POSITION_COL) for df in (rows, marked)]
    return dealt[0].join(dealt[1].hint("merge"), POSITION_COL, "left")


def rows_by_key(table: DataFrame, key: str, columns: list[str], name: str) -> DataFrame:
    """One row per ``key`` of ``table`` with an array ``name`` of its rows: each distinct ``row`` and how often it
    occurs (``n``).  ``expand_rows`` turns the array back into rows."""
    counted = table.groupBy(key, *columns).agg(F.count(F.lit(1)).alias("n"))
    return counted.groupBy(key).agg(F.collect_list(F.struct(F.struct(*columns).alias("row"), "n")).alias(name))


def expand_rows(df: DataFrame, name: str) -> DataFrame:
    """A row of ``df`` for each table row in its array ``name``, with that row's columns; nulls if there is none."""
    copies = F.flatten(F.transform(name, lambda r: F.array_repeat(r["row"], r["n"].cast("int"))))
    return df.select(*[c for c in df.columns if c != name], F.inline_outer(copies))


def mark_known(df: DataFrame, column: str, keys: DataFrame, key_column: str,
               marker: str, broadcast_keys: bool = False) -> DataFrame:
    """Add boolean ``marker``: does ``df[column]`` equal some ``keys[key_column]``?

    Comparison is exact and null-safe: a null matches only a null key.  The
    key side is de-duplicated first, so the row count of ``df`` never changes.
    ``broadcast_keys`` hints the de-duplicated keys for broadcast; pass it only
    when the key table's size has been checked.
    """
    ref = f"_ref_{marker}"
    distinct_keys = (keys.select(F.col(key_column).alias(ref)).distinct()
                     .withColumn(marker, F.lit(True)))
    if broadcast_keys:
        distinct_keys = F.broadcast(distinct_keys)
    joined = df.join(distinct_keys, df[column].eqNullSafe(distinct_keys[ref]), "left")
    return joined.drop(ref).withColumn(marker, F.coalesce(F.col(marker), F.lit(False)))
