"""Enrichment: USD amounts, compliance flags and the fact table.

The fact table is every clean transaction extended with its account's risk
context from the register and its USD rate from the FX feed (left joins on
exact, null-safe keys; a repeated key repeats the row, no match gives nulls),
the USD amount rounded to cents, and three never-null flags.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.money import cents_to_usd, usd_cents
from ledgerwatch.functions.predicates import in_list
from ledgerwatch.operators.joins import expand_rows, small_enough
from ledgerwatch.operators.quarantine import ACCOUNT_ROWS
from ledgerwatch.sources.schemas import ACCOUNT_CONTEXT, FACT_COLUMNS, LEDGER_COLUMNS

# Country codes treated as high-risk jurisdictions.
HIGH_RISK_JURISDICTIONS = ("KP", "IR", "SY", "MM", "AF")

# USD amount from which a single transaction counts as large (inclusive).
LARGE_TRANSACTION_USD = 10000.0

AMOUNT_CENTS = "_amount_cents"


def with_usd(rows: DataFrame, fx: DataFrame, *,
             large_threshold: float = LARGE_TRANSACTION_USD,
             high_risk: Sequence[str] = HIGH_RISK_JURISDICTIONS,
             keep_cents: bool = False, fx_small: bool | None = None) -> DataFrame:
    """Join the FX rate and add ``usd_rate``, ``amount_usd`` and the two row flags.

    The FX feed is a small dimension: it is broadcast when ``fx_small`` (checked
    here with one bounded count when not given), so the rows keep their
    partitioning; a large feed is joined by shuffle instead.
    With ``keep_cents`` the exact cents are kept in ``_amount_cents`` for
    summing.
    """
    if fx_small is None:
        fx_small = small_enough(fx)
    rates = fx.select(F.col("currency").alias("_fx_currency"), "usd_rate")
    if fx_small:
        rates = F.broadcast(rates)
    joined = rows.join(rates, rows["currency"].eqNullSafe(rates["_fx_currency"]), "left") \
        .drop("_fx_currency")
    cents = usd_cents(F.col("amount"), F.col("usd_rate"))
    out = (joined.withColumn(AMOUNT_CENTS, cents)
           .withColumn("amount_usd", cents_to_usd(F.col(AMOUNT_CENTS)))
           .withColumn("is_large_transaction",
                       F.coalesce(F.col("amount_usd") >= F.lit(float(large_threshold)), F.lit(False)))
           .withColumn("is_high_risk_counterparty", in_list(F.col("counterparty_country"), high_risk)))
    return out if keep_cents else out.drop(AMOUNT_CENTS)


def with_account_context(rows: DataFrame, register: DataFrame) -> DataFrame:
    """Left-join the register's risk context on exact, null-safe account_id.

    Rows that carry their account's register rows from quarantine aren't joined again.
    """
    if ACCOUNT_ROWS in rows.columns:
        return expand_rows(rows, ACCOUNT_ROWS)
    context = register.select(F.col("account_id").alias("_reg_account_id"), *ACCOUNT_CONTEXT)
    return rows.join(context, rows["account_id"].eqNullSafe(context["_reg_account_id"]), "left") \
        .drop("_reg_account_id")


def compile_fact(clean: DataFrame, register: DataFrame, fx: DataFrame, *,
                 large_threshold: float = LARGE_TRANSACTION_USD,
                 high_risk: Sequence[str] = HIGH_RISK_JURISDICTIONS,
                 keep_cents: bool = False, fx_small: bool | None = None) -> DataFrame:
    """The fact table from clean ledger rows, in its declared column order."""
    missing = [c for c in ("account_id", "currency", "amount") if c not in clean.columns]
    if missing:
        raise ValueError(f"cannot compile the fact table: ledger lacks columns {missing}")
    rows = clean.select(*LEDGER_COLUMNS, *[c for c in clean.columns if c == ACCOUNT_ROWS])
    fact = with_usd(with_account_context(rows, register), fx, large_threshold=large_threshold,
                    high_risk=high_risk, keep_cents=keep_cents, fx_small=fx_small)
    fact = fact.withColumn("is_high_risk_jurisdiction_account",
                           in_list(F.col("jurisdiction"), high_risk))
    extra = [AMOUNT_CENTS] if keep_cents else []
    return fact.select(*FACT_COLUMNS, *extra)


def flagged_rows(fact: DataFrame,
                 flags: Sequence[str] = ("is_large_transaction", "is_high_risk_counterparty")) -> DataFrame:
    """Fact rows on which any of the named flag columns is true."""
    if not flags:
        return fact.filter(F.lit(False))
    cond = F.lit(False)
    for name in flags:
        cond = cond | F.col(name)
    return fact.filter(cond)
