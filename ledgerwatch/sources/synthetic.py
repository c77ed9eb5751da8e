"""Synthetic sources for runs without real exports, and defect injection.

Every random draw is a hash of (seed, purpose, row index), so the same seed
gives the same rows at any partitioning.  Exact-size random picks (for example
"exactly 1% of the accounts get a null KYC status") take one random row from
each of k stretches of the table, without sorting or collecting anything.  A
handful of rows is drawn from all row indexes by a seeded generator.

The values the generators draw from (categories, weights, ID formats, the
log-normal amount parameters and the nine reference FX rates) are those of
the standard synthetic compliance workload.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.money import round_cents
from ledgerwatch.sources.schemas import FX_SCHEMA, GENERATED_LEDGER_SCHEMA, REGISTER_SCHEMA

# Account categories, drawn uniformly.
ACCOUNT_TYPES = ["RETAIL", "COMMERCIAL", "INSTITUTIONAL", "CORRESPONDENT"]
# Jurisdictions and their weights: ten common ones at 12, five high-risk ones at 1.
JURISDICTIONS = [("US", 12), ("GB", 12), ("DE", 12), ("FR", 12), ("SG", 12), ("JP", 12),
                 ("CA", 12), ("AU", 12), ("BR", 12), ("IN", 12),
                 ("KP", 1), ("IR", 1), ("SY", 1), ("MM", 1), ("AF", 1)]
# Risk ratings and their probabilities.
RISK_RATINGS = [("LOW", 0.60), ("MEDIUM", 0.32), ("HIGH", 0.08)]
# KYC states and their probabilities.
KYC_STATUSES = [("VERIFIED", 0.90), ("PENDING_REVIEW", 0.07), ("EXPIRED", 0.03)]
# Ledger currencies and their weights.
CURRENCIES = [("USD", 40), ("EUR", 15), ("GBP", 10), ("JPY", 5), ("SGD", 8), ("CAD", 6),
              ("AUD", 6), ("BRL", 5), ("INR", 5)]
# Transaction types, drawn uniformly.
TRANSACTION_TYPES = ["WIRE", "ACH", "CARD", "CASH_EQUIVALENT", "SECURITIES_SETTLEMENT"]
# Reference USD value of one unit of each ledger currency, as of 2025-01-01.
REFERENCE_RATES = [("USD", 1.0), ("EUR", 1.08), ("GBP", 1.27), ("JPY", 0.0067), ("SGD", 0.74),
                   ("CAD", 0.73), ("AUD", 0.66), ("BRL", 0.20), ("INR", 0.012)]

ONBOARDING_START = "2019-01-01"
ONBOARDING_DAYS = 2190
LEDGER_START = "2024-01-01 00:00:00"
LEDGER_DAYS = 365
AMOUNT_MU, AMOUNT_SIGMA = 7.5, 1.6
ORPHAN_ACCOUNT = "ACC-999999"

_TWO_53 = float(1 << 53)


def uniform(seed: int, purpose: str, index: Column) -> Column:
    """A uniform draw in [0, 1) from (seed, purpose, index)."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), index)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(_TWO_53)


def weighted_choice(u: Column, choices: list[tuple[str, float]]) -> Column:
    """Map a uniform draw to a category by cumulative weight."""
    total = float(sum(w for _, w in choices))
    expr = None
    acc = 0.0
    for value, weight in choices[:-1]:
        acc += weight / total
        expr = (F.when(u < F.lit(acc), F.lit(value)) if expr is None
                else expr.when(u < F.lit(acc), F.lit(value)))
    last = F.lit(choices[-1][0])
    return last if expr is None else expr.otherwise(last)


def uniform_choice(u: Column, values: list[str]) -> Column:
    idx = F.least(F.floor(u * len(values)), F.lit(len(values) - 1)).cast("int")
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx + 1)


def random_rows(n: int, k: int, seed: int, purpose: str) -> list[int]:
    """At most ``k`` different row indexes below ``n``, for a handful of rows."""
    return random.Random(f"{seed} {purpose}").sample(range(n), min(k, n))


def one_in_each_stretch(index: Column, n: int, k: int, seed: int, purpose: str) -> Column:
    """True for exactly ``k`` of the indexes 0..n-1: a random one in each of ``k`` stretches of nearly equal length."""
    width = n // k
    stretch = F.least(F.floor(index / F.lit(width)), F.lit(k - 1)).cast("bigint")
    length = F.when(stretch == k - 1, F.lit(n - (k - 1) * width)).otherwise(F.lit(width))
    return index == stretch * width + F.floor(uniform(seed, purpose, stretch) * length)


def with_row_index(df: DataFrame, name: str = "_row_index") -> DataFrame:
    """Number the rows 0..n-1 in partition order without moving them.

    Per-partition row counts (one small aggregate) give each partition its
    offset; the offsets are broadcast (one row per partition).  The input's
    partitioning must be deterministic, as a file scan's is.
    """
    tagged = df.withColumn("_pid", F.spark_partition_id()) \
        .withColumn("_mid", F.monotonically_increasing_id())
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per input partition, so this global window is small.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = F.broadcast(counts.select(
        "_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off")))
    out = tagged.join(offsets, "_pid").withColumn(
        name, (F.col("_off") + F.col("_mid") - (F.col("_pid").cast("bigint") * F.lit(1 << 33))))
    return out.drop("_pid", "_mid", "_off")


# ------------------------------------------------------------ generators

def generate_accounts(spark: SparkSession, n: int = 500, seed: int = 42) -> DataFrame:
    """A synthetic account register of exactly ``n`` rows."""
    i = F.col("id")
    nulls = max(1, n // 100) if n > 0 else 0
    kyc = weighted_choice(uniform(seed, "kyc", i), KYC_STATUSES)
    if nulls:
        kyc = F.when(one_in_each_stretch(i, n, nulls, seed, "kyc_null"), F.lit(None)).otherwise(kyc)
    df = spark.range(n).select(
        F.concat(F.lit("ACC-"), (F.lit(100000) + i).cast("string")).alias("account_id"),
        F.format_string("Client %05d", i).alias("client_name"),
        uniform_choice(uniform(seed, "account_type", i), ACCOUNT_TYPES).alias("account_type"),
        weighted_choice(uniform(seed, "jurisdiction", i), JURISDICTIONS).alias("jurisdiction"),
        weighted_choice(uniform(seed, "risk_rating", i), RISK_RATINGS).alias("risk_rating"),
        F.date_add(F.lit(ONBOARDING_START).cast("date"),
                   F.floor(uniform(seed, "onboarding", i) * ONBOARDING_DAYS).cast("int"))
        .alias("onboarding_date"),
        kyc.alias("kyc_status"),
    )
    return df.select(*[F.col(f.name).cast(f.dataType) for f in REGISTER_SCHEMA.fields])


def generate_clean_transactions(spark: SparkSession, accounts: DataFrame, n: int = 20000,
                                seed: int = 42) -> DataFrame:
    """A synthetic ledger of ``n`` rows over the distinct accounts, before defects."""
    keys = with_row_index(accounts.select("account_id").filter(F.col("account_id").isNotNull())
                          .distinct().orderBy("account_id"), "_acct_index")
    m = keys.count()
    if m == 0:
        raise ValueError("the register has no account_id to draw from")
    i = F.col("id")
    z = (F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - uniform(seed, "amount_u1", i)))
         * F.cos(F.lit(2 * math.pi) * uniform(seed, "amount_u2", i)))
    seconds = (F.floor(uniform(seed, "day", i) * LEDGER_DAYS) * 86400
               + F.floor(uniform(seed, "second", i) * 86400)).cast("bigint")
    txns = spark.range(n).select(
        i.alias("_i"),
        F.concat(F.lit("TXN-"), (F.lit(1000000) + i).cast("string")).alias("transaction_id"),
        F.floor(uniform(seed, "account", i) * m).cast("bigint").alias("_acct_index"),
        F.timestamp_add("SECOND", seconds, F.lit(LEDGER_START).cast("timestamp_ntz")).alias("timestamp"),
        round_cents(F.exp(F.lit(AMOUNT_MU) + F.lit(AMOUNT_SIGMA) * z)).alias("amount"),
        weighted_choice(uniform(seed, "currency", i), CURRENCIES).alias("currency"),
        uniform_choice(uniform(seed, "transaction_type", i), TRANSACTION_TYPES).alias("transaction_type"),
        weighted_choice(uniform(seed, "counterparty", i), JURISDICTIONS).alias("counterparty_country"),
    )
    joined = txns.join(keys, "_acct_index")
    return joined.select("_i", *[F.col(f.name).cast(f.dataType) for f in GENERATED_LEDGER_SCHEMA.fields])


def inject_defects(ledger: DataFrame, seed: int = 42, index_col: str | None = None) -> DataFrame:
    """Plant the standard ledger defects; row count and other values unchanged.

    Three independent picks, which may overlap: 4 rows take the
    transaction_id of a fifth (4 surplus IDs), 5 rows get amount 0.0 and
    3 rows get account_id ``ACC-999999``.  ``index_col`` names a 0..n-1 row
    index if the ledger has one; otherwise one is assigned.
    """
    cols = [c for c in ledger.columns if c != index_col]
    indexed = ledger if index_col else with_row_index(ledger, "_i")
    idx = F.col(index_col or "_i")
    n = indexed.count()
    if n == 0:
        return indexed.select(*cols)
    donor, *copies = random_rows(n, 5, seed, "duplicate_id")
    donor_id = indexed.filter(idx == F.lit(donor)).select("transaction_id").first()[0]
    out = indexed.withColumn("transaction_id",
                             F.when(idx.isin(copies), F.lit(donor_id))
                             .otherwise(F.col("transaction_id")))
    out = out.withColumn("amount", F.when(idx.isin(random_rows(n, 5, seed, "zero_amount")), F.lit(0.0))
                         .otherwise(F.col("amount")))
    out = out.withColumn("account_id", F.when(idx.isin(random_rows(n, 3, seed, "orphan")),
                                              F.lit(ORPHAN_ACCOUNT)).otherwise(F.col("account_id")))
    return out.select(*cols)


def inject_register_defects(register: DataFrame, seed: int = 42) -> DataFrame:
    """Set kyc_status null on exactly max(1, floor(1% of rows)) seeded rows."""
    indexed = with_row_index(register, "_i")
    n = indexed.count()
    if n == 0:
        return register
    k = max(1, n // 100)
    pick = one_in_each_stretch(F.col("_i"), n, k, seed, "kyc_null")
    return indexed.withColumn("kyc_status", F.when(pick, F.lit(None).cast("string"))
                              .otherwise(F.col("kyc_status"))).select(*register.columns)


def generate_transactions(spark: SparkSession, accounts: DataFrame, n: int = 20000,
                          seed: int = 42) -> DataFrame:
    """A synthetic ledger over the register's accounts, with the standard defects."""
    clean = generate_clean_transactions(spark, accounts, n, seed)
    return inject_defects(clean, seed, index_col="_i")


def reference_fx_rates(spark: SparkSession, seed: int | None = None) -> DataFrame:
    """The fixed reference FX table (nine currencies); ``seed`` has no effect."""
    rows = [(c, r) for c, r in REFERENCE_RATES]
    df = spark.createDataFrame(rows, "currency string, usd_rate double")
    return df.withColumn("as_of_date", F.lit("2025-01-01").cast("date")) \
        .select(*[F.col(f.name).cast(f.dataType) for f in FX_SCHEMA.fields])
