"""Quarantine: tag every ledger row with the first rule it breaks.

Rules, in order; a row gets only the first reason it meets:

1. ``orphan_account_reference``: its account_id equals no register account_id
   (exact; a null matches only a null key).
2. ``unknown_currency``: its currency equals no FX currency (exact; a currency
   on file with a null rate is known).
3. ``non_positive_amount``: ``amount < min_amount``; null amounts pass.
4. ``duplicate_transaction_id``: among rows without an earlier reason, every
   row of a transaction_id except the one with the lowest ``ingest_seq``.

Rows without a reason form the clean ledger; the rest are quarantined with
their reason, row for row, so that clean plus quarantined is the whole ledger.
The register and FX feed are never cleaned.

Scale notes.  The orphan rule is one join of the ledger with the distinct
register keys (or, for the fact table, with one row per account that holds its
register rows) and the currency rule one join with the distinct FX currencies.
Spark's planner broadcasts a key side whose stored size is under the broadcast
threshold (the FX feed always is; a small register is too) and otherwise
sort-merges it on the key, with adaptive execution splitting a hot account's
partition.  A large ledger is dealt over as many tasks as its rows need, and a hot
account over several of them.  The duplicate rule works on narrow rows: the IDs that occur more than
once come from an aggregate over the ID column alone, the row that stays of each
from a ``min(struct(ingest_seq, position))`` aggregate, which combines map-side
even when one ID or one group of copies holds a large share of the ledger.  Only
the positions of the other rows are then joined to the ledger.  They are stored
first, and broadcast if they are few.  Otherwise the ledger is dealt by position, which
no hot ID can skew, over as many tasks as its rows need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.operators.joins import KeySpread, join_by_key, join_positions, key_spread, mark_known, rows_by_key, small_enough, stored
from ledgerwatch.sources.schemas import ACCOUNT_CONTEXT, LEDGER_COLUMNS
from ledgerwatch.sources.tables import POSITION_COL

ORPHAN = "orphan_account_reference"
UNKNOWN_CURRENCY = "unknown_currency"
NON_POSITIVE = "non_positive_amount"
DUPLICATE = "duplicate_transaction_id"

# Removal reasons in the order the rules apply.
REASONS = [ORPHAN, UNKNOWN_CURRENCY, NON_POSITIVE, DUPLICATE]

ACCOUNT_KNOWN = "_account_known"
CURRENCY_KNOWN = "_currency_known"
ACCOUNT_ROWS = "_account_rows"
_EARLY = "_early_reason"
_MULTI = "_multi_id"
_LOSES = "_loses"


def mark_references(ledger: DataFrame, register: DataFrame, fx: DataFrame,
                    fx_small: bool | None = None, with_accounts: bool = False,
                    spread: KeySpread | None = None) -> DataFrame:
    """Add ``_account_known`` and ``_currency_known`` booleans to the ledger.

    ``with_accounts`` also adds ``_account_rows``, the account's register rows, from the same join.
    ``spread`` says how to deal a large ledger by account.

    ``fx_small`` says whether the FX feed is small enough to broadcast; it is
    checked here when not given.  Broadcasting the currencies keeps the ledger
    partitioned by account between the register joins.
    """
    if fx_small is None:
        fx_small = small_enough(fx)
    if with_accounts:
        accounts = rows_by_key(register, "account_id", ACCOUNT_CONTEXT, ACCOUNT_ROWS).withColumnRenamed("account_id", "_ref")
        marked = join_by_key(ledger, "account_id", accounts, "_ref", spread).withColumn(ACCOUNT_KNOWN, F.col(ACCOUNT_ROWS).isNotNull())
    else:
        accounts = register.select(F.col("account_id").alias("_ref")).distinct().withColumn(ACCOUNT_KNOWN, F.lit(True))
        marked = join_by_key(ledger, "account_id", accounts, "_ref", spread).withColumn(ACCOUNT_KNOWN, F.coalesce(ACCOUNT_KNOWN, F.lit(False)))
    return mark_known(marked, "currency", fx, "currency", CURRENCY_KNOWN, broadcast_keys=fx_small)


def _early_reason(min_amount: float):
    return (F.when(~F.col(ACCOUNT_KNOWN), F.lit(ORPHAN))
            .when(~F.col(CURRENCY_KNOWN), F.lit(UNKNOWN_CURRENCY))
            .when(F.col("amount") < F.lit(min_amount), F.lit(NON_POSITIVE)))


def tag_reasons(ledger: DataFrame, register: DataFrame, fx: DataFrame, *,
                min_amount: float = 0.01, seen_ids: DataFrame | None = None,
                order_by: tuple[str, ...] = ("ingest_seq",),
                fx_small: bool | None = None, keep_markers: bool = False,
                with_accounts: bool = False) -> DataFrame:
    """The ledger with a ``reason`` column (null for clean rows).

    ``seen_ids`` optionally holds transaction IDs already accepted earlier (a
    column ``transaction_id``); rows with such an ID and no earlier reason are
    duplicates.  This is how incremental and streaming runs judge duplicates
    across batches.

    ``order_by`` ranks the rows of one transaction_id; the first stays.  The
    ledger may carry the hidden ``_delivery_pos`` column; it decides which of
    several identical copies stays.  Without it, copies are ranked by a window
    over the repeated IDs only.

    The repeated IDs and the positions of duplicates are computed and stored by this call.
    With ``keep_markers`` the ``_account_known`` and ``_currency_known``
    columns stay on the result, so that checks over the same rows need not
    repeat the reference joins.  ``with_accounts`` keeps each account's register
    rows in ``_account_rows``, so that the fact table needs no second join by
    account: Spark splits a hot account's rows only where one such join stands alone.
    """
    has_pos = POSITION_COL in ledger.columns
    if fx_small is None:
        fx_small = small_enough(fx)

    def early(rows: DataFrame, accounts: bool = False, spread: KeySpread | None = None) -> DataFrame:
        out = mark_references(rows, register, fx, fx_small, accounts, spread).withColumn(_EARLY, _early_reason(min_amount))
        if seen_ids is None:
            return out
        prior = seen_ids.select(F.col("transaction_id").alias("_seen_id")).distinct() \
            .withColumn("_seen", F.lit(True))
        return (out.join(prior, out["transaction_id"].eqNullSafe(prior["_seen_id"]), "left")
                .drop("_seen_id")
                .withColumn(_EARLY, F.coalesce(F.col(_EARLY), F.when(F.col("_seen"), F.lit(DUPLICATE))))
                .drop("_seen"))

    spread = key_spread(ledger, "account_id")
    repeated = stored(ledger.groupBy(F.col("transaction_id").alias("_multi_id_key")).count().where("count > 1").drop("count"), "repeated_ids")
    if has_pos:
        narrow = ledger.select(*{c: None for c in ("transaction_id", "account_id", "currency", "amount", *order_by, POSITION_COL)})
        narrow = narrow.join(repeated, F.col("transaction_id").eqNullSafe(F.col("_multi_id_key")), "left_semi")
        rank = F.struct(*[F.col(c).alias(f"k{i}") for i, c in enumerate((*order_by, POSITION_COL))])
        contenders = early(narrow).where(F.col(_EARLY).isNull()).select("transaction_id", POSITION_COL, rank.alias("_rank"))
        keepers = contenders.groupBy(F.col("transaction_id").alias("_keep_id")).agg(F.min("_rank").alias("_keep"))
        losers = contenders.join(keepers, F.col("transaction_id").eqNullSafe(F.col("_keep_id"))).where("_rank != _keep")
        losers = stored(losers.select(POSITION_COL, F.lit(True).alias(_LOSES)), "duplicates")
        tagged = early(join_positions(ledger, losers, spread), with_accounts, spread).withColumn(
            "reason", F.coalesce(F.col(_EARLY), F.when(F.col(_LOSES), F.lit(DUPLICATE)))).drop(_LOSES)
    else:
        multi = repeated.withColumn(_MULTI, F.lit(True))
        marked = early(ledger.join(multi, ledger["transaction_id"].eqNullSafe(multi["_multi_id_key"]), "left").drop("_multi_id_key"), with_accounts, spread)
        contends = F.col(_MULTI).isNotNull() & F.col(_EARLY).isNull()
        w = Window.partitionBy("transaction_id").orderBy(*order_by)
        ranked = marked.where(contends).withColumn("reason", F.when(F.row_number().over(w) > 1, F.lit(DUPLICATE)))
        tagged = ranked.unionByName(marked.where(~contends).withColumn("reason", F.col(_EARLY)))

    tagged = tagged.drop(_EARLY, _MULTI)
    return tagged if keep_markers else tagged.drop(ACCOUNT_KNOWN, CURRENCY_KNOWN)


def ledger_columns(df: DataFrame) -> DataFrame:
    """Project to the ten ledger columns in their declared order."""
    return df.select(*LEDGER_COLUMNS)


def clean_rows(tagged: DataFrame) -> DataFrame:
    """Rows without a reason, as ledger columns."""
    return ledger_columns(tagged.filter(F.col("reason").isNull()))


def quarantined_rows(tagged: DataFrame) -> DataFrame:
    """Rows with a reason: ledger columns plus ``reason``."""
    return tagged.filter(F.col("reason").isNotNull()).select(*LEDGER_COLUMNS, "reason")


def quarantine_log(tagged_or_quarantined: DataFrame) -> DataFrame:
    """Count of quarantined rows per reason; reasons without rows are absent."""
    return (tagged_or_quarantined.filter(F.col("reason").isNotNull())
            .groupBy("reason").agg(F.count(F.lit(1)).alias("count")))


def quarantine(ledger: DataFrame, register: DataFrame, fx: DataFrame, *,
               min_amount: float = 0.01, fx_small: bool | None = None):
    """Split the ledger: returns ``(clean, quarantined, log)``."""
    tagged = tag_reasons(ledger, register, fx, min_amount=min_amount, fx_small=fx_small)
    return clean_rows(tagged), quarantined_rows(tagged), quarantine_log(tagged)


def orphan_rows(ledger: DataFrame, register: DataFrame) -> DataFrame:
    """All ledger rows whose account_id is not in the register, whatever else is wrong."""
    marked = mark_known(ledger, "account_id", register, "account_id", ACCOUNT_KNOWN)
    return ledger_columns(marked.filter(~F.col(ACCOUNT_KNOWN)))


def unknown_currency_rows(ledger: DataFrame, fx: DataFrame, fx_small: bool | None = None) -> DataFrame:
    """All ledger rows whose currency has no FX row, whatever else is wrong."""
    if fx_small is None:
        fx_small = small_enough(fx)
    marked = mark_known(ledger, "currency", fx, "currency", CURRENCY_KNOWN, broadcast_keys=fx_small)
    return ledger_columns(marked.filter(~F.col(CURRENCY_KNOWN)))
