"""Read a source where it exists; otherwise build it, store it and read it back.

Reading the stored copy back, instead of returning the generated DataFrame,
means every run sees the same types and values whether or not it built the
source.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerwatch.sources.csvio import read_csv, write_csv
from ledgerwatch.sources.tables import bind_by_name


def _read(spark: SparkSession, path: str, schema: T.StructType, fmt: str) -> DataFrame:
    if fmt == "csv":
        return read_csv(spark, path, schema)
    return bind_by_name(spark.read.parquet(path), schema)


def _missing(err: AnalysisException) -> bool:
    condition = getattr(err, "getCondition", None) or getattr(err, "getErrorClass", None)
    code = condition() if condition else None
    return code == "PATH_NOT_FOUND" or "Path does not exist" in str(err)


def load_or_generate(spark: SparkSession, path: str, schema: T.StructType,
                     generate: Callable[[], DataFrame], fmt: str = "parquet") -> tuple[DataFrame, bool]:
    """Return ``(table, generated)`` for the source at ``path``.

    ``generate`` is called only when nothing is stored at ``path``; its result
    is written there (Parquet or CSV with a header) and read back.
    """
    try:
        df = _read(spark, path, schema, fmt)
        df.schema  # resolve the path now
        return df, False
    except AnalysisException as err:
        if not _missing(err):
            raise
    built = generate()
    if fmt == "csv":
        write_csv(built, path)
    else:
        built.write.mode("errorifexists").parquet(path)
    return _read(spark, path, schema, fmt), True
