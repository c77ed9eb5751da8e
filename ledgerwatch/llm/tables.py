"""Reading the text tables and passing their rows to Arrow functions."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` in ``data_dir``, through Spark's own reader."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def free_name(columns: list[str], wanted: str) -> str:
    """``wanted``, or the first ``wanted_N`` that no column has (names compare without case)."""
    taken, name, n = {c.lower() for c in columns}, wanted, 0
    while name.lower() in taken:
        n += 1
        name = f"{wanted}_{n}"
    return name


def utf8_values(column: pa.Array) -> list[bytes | None]:
    """A string column as UTF-8 bytes, nulls kept."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return column.cast(kind).to_pylist()


def slices(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that Python objects of few rows exist at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
