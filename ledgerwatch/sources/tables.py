"""Load the three sources with their declared schemas, binding by name.

A file's own column order never matters: each declared column is looked up by
its exact name and cast to its declared type.  An optional column that is
absent comes back as nulls; a required one that is absent is left out, so that
the schema check can report it.  Every stored row is kept, repeats included.
NaN amounts and rates become null, since a NaN would otherwise compare as
larger than any threshold.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwatch.sources.schemas import FX_SCHEMA, LEDGER_SCHEMA, REGISTER_SCHEMA, REQUIRED

# Name of the hidden column holding each ledger row's physical position
# (file, row index).  It breaks ties between identical re-delivered copies.
POSITION_COL = "_delivery_pos"

_REQUIRED_BY_SCHEMA = {
    id(REGISTER_SCHEMA): set(REQUIRED["accounts"]),
    id(LEDGER_SCHEMA): set(REQUIRED["transactions"]),
    id(FX_SCHEMA): set(REQUIRED["fx_rates"]),
}


class Sources(NamedTuple):
    register: DataFrame
    ledger: DataFrame
    fx: DataFrame


def bind_by_name(df: DataFrame, schema: T.StructType, required: set[str] | None = None,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Select the declared columns of ``schema`` from ``df`` by name and type.

    Absent optional columns become typed nulls; absent ``required`` columns
    are omitted.  Columns named in ``keep`` are passed through unchanged.
    """
    required = required if required is not None else _REQUIRED_BY_SCHEMA.get(id(schema), set())
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            col = F.col(f"`{field.name}`").cast(field.dataType)
            if isinstance(field.dataType, T.DoubleType):
                col = F.nanvl(col, F.lit(None).cast("double"))
            cols.append(col.alias(field.name))
        elif field.name not in required:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    cols.extend(F.col(name) for name in keep if name in present)
    return df.select(*cols)


def read_register(spark: SparkSession, path: str) -> DataFrame:
    """The account register at ``path`` (Parquet) with its declared schema."""
    return bind_by_name(spark.read.parquet(path), REGISTER_SCHEMA)


def read_fx(spark: SparkSession, path: str) -> DataFrame:
    """The FX rate feed at ``path`` (Parquet) with its declared schema."""
    return bind_by_name(spark.read.parquet(path), FX_SCHEMA)


def read_ledger(spark: SparkSession, path: str, with_position: bool = False) -> DataFrame:
    """The ledger at ``path`` (Parquet) with its declared schema.

    With ``with_position`` the hidden ``_delivery_pos`` column
    (file path, row index) is added; quarantine uses it to keep exactly one
    of several identical copies without gathering them into one task.
    """
    raw = spark.read.parquet(path)
    if with_position:
        raw = raw.withColumn(POSITION_COL, F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.row_index").alias("row")))
        return bind_by_name(raw, LEDGER_SCHEMA, keep=(POSITION_COL,))
    return bind_by_name(raw, LEDGER_SCHEMA)


def source_paths(data_dir: str) -> dict[str, str]:
    """Locations of the three sources inside a data folder."""
    base = data_dir.rstrip("/")
    return {
        "account_register": f"{base}/account_register.parquet",
        "ledger_entries": f"{base}/ledger_entries.parquet",
        "fx_rates": f"{base}/fx_rates.parquet",
    }


def load_sources(spark: SparkSession, data_dir: str, with_position: bool = True) -> Sources:
    """Read register, ledger and FX feed from a data folder."""
    paths = source_paths(data_dir)
    return Sources(
        register=read_register(spark, paths["account_register"]),
        ledger=read_ledger(spark, paths["ledger_entries"], with_position=with_position),
        fx=read_fx(spark, paths["fx_rates"]),
    )


def drop_position(df: DataFrame) -> DataFrame:
    """Remove the hidden position column if present."""
    return df.drop(POSITION_COL) if POSITION_COL in df.columns else df
