"""Structuring detection: bursts of sub-threshold payments inside a trailing window.

Candidates are fact rows with ``amount_usd < threshold`` (null excluded), a
non-null timestamp and a non-null account_id.  The window of a candidate at
time t holds the same account's candidates with timestamp in (t - W, t], to
the microsecond: a row exactly W earlier is outside, and every row at the
same instant, the candidate included, is inside.  A candidate whose window
holds at least ``min_count`` candidates is a hit; an account's flag is its
earliest hit.  Only the count is tested, unless the total rule is asked for.

How the window is computed.  A per-account window ordered by time would put
an account's whole history into one task, and Spark's sliding frame
re-aggregates the frame for every row, which is quadratic in a dense burst.
Instead each candidate becomes two events: ``+1`` (and its cents) at t, and
``-1`` (minus its cents) at t + W.  The window count at t is then the running
sum of all events with time <= t, because a candidate has entered once t
reaches t_i and has left once t reaches t_i + W.

Events are dealt to time buckets at least as long as W, so a candidate leaves
in its own bucket or in the next one.  A bucket therefore knows what was open
when it began: the candidates that leave in it but entered before it.  Each
(account, bucket) is summed by itself, with one shuffle and one sort, and a very
busy account is spread over many tasks.  Several window lengths share the same
pass by carrying one delta column per length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.money import cents_of, cents_to_usd
from ledgerwatch.functions.timeutil import MICROS_PER_DAY, epoch_micros
from ledgerwatch.operators.enrich import LARGE_TRANSACTION_USD
from ledgerwatch.sources.schemas import FLAGS_SCHEMA

_T = "_t"          # event time, epoch microseconds
_B = "_bucket"     # time bucket of the event
_DATA = "_is_data"
_ENTERED = "_entered"  # time bucket in which the event's candidate entered
_CENTS = "_cents"


def candidates(fact: DataFrame, threshold: float = LARGE_TRANSACTION_USD) -> DataFrame:
    """Sub-threshold payments that take part in detection."""
    return (fact.filter((F.col("amount_usd") < F.lit(float(threshold)))
                        & F.col("timestamp").isNotNull() & F.col("account_id").isNotNull())
            .select("transaction_id", "account_id", "timestamp", "amount_usd"))


def trailing_windows(cands: DataFrame, window_days: Sequence[int] = (1,), *,
                     bucket_micros: int = 0,
                     with_totals: bool = True) -> DataFrame:
    """Each candidate with ``window_count_<d>`` (and ``window_cents_<d>``) per length d.

    ``cands`` needs ``account_id``, ``timestamp`` and ``amount_usd``; other
    columns are carried through on the candidate rows.  Time buckets are as long as
    the longest window, or ``bucket_micros`` if that is longer.
    """
    lengths = [int(d) for d in window_days]
    bucket_micros = max(bucket_micros, max(lengths) * MICROS_PER_DAY)
    carried = [c for c in cands.columns if c not in ("account_id",)]
    base = cands.withColumn(_T, epoch_micros(F.col("timestamp"))) \
        .withColumn(_CENTS, cents_of(F.col("amount_usd")))

    def delta_fields(active: int | None, sign: int) -> list:
        fields = []
        for d in lengths:
            on = active is None or d == active
            fields.append((F.lit(sign if on else 0)).cast("bigint").alias(f"_dn_{d}"))
            if with_totals:
                fields.append((F.col(_CENTS) * F.lit(sign) if on else F.lit(0)).cast("bigint")
                              .alias(f"_dc_{d}"))
        return fields

    # One pass over the candidates: +1 at t for every length, -1 at t + W for each length W.
    entry = F.struct(F.col(_T).alias(_T), F.lit(True).alias(_DATA), *delta_fields(None, 1),
                     *[F.col(c).alias(c) for c in carried])
    exits = [F.struct((F.col(_T) + F.lit(d * MICROS_PER_DAY)).alias(_T), F.lit(False).alias(_DATA),
                      *delta_fields(d, -1),
                      *[F.lit(None).cast(base.schema[c].dataType).alias(c) for c in carried])
             for d in lengths]
    bucket = F.floor(F.col(_T) / F.lit(bucket_micros)).cast("bigint")
    events = base.select("account_id", bucket.alias(_ENTERED), F.inline(F.array(entry, *exits))).withColumn(_B, bucket)
    # Running sums inside the bucket; RANGE includes every event at the same instant.
    bucket_rows = Window.partitionBy("account_id", _B).orderBy(_T)
    so_far = bucket_rows.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    whole = bucket_rows.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def in_window(delta: str):
        left_open = F.sum(F.when(F.col(_ENTERED) < F.col(_B), -F.col(delta)).otherwise(0)).over(whole)
        return F.sum(delta).over(so_far) + left_open

    out_cols = []
    for d in lengths:
        out_cols.append(in_window(f"_dn_{d}").alias(f"window_count_{d}"))
        if with_totals:
            out_cols.append(in_window(f"_dc_{d}").alias(f"window_cents_{d}"))
    return events.select("account_id", _DATA, *carried, *out_cols).filter(F.col(_DATA)).drop(_DATA)


def rolling_activity(fact: DataFrame, *, threshold: float = LARGE_TRANSACTION_USD,
                     window_days: int = 1, bucket_micros: int = 0) -> DataFrame:
    """Trailing window count and USD total at every candidate."""
    w = trailing_windows(candidates(fact, threshold), [window_days], bucket_micros=bucket_micros)
    return w.select("transaction_id", "account_id", "timestamp", "amount_usd",
                    F.col(f"window_count_{window_days}").alias("window_count"),
                    cents_to_usd(F.col(f"window_cents_{window_days}")).alias("window_total_usd"))


def structuring_hits(fact: DataFrame, *, threshold: float = LARGE_TRANSACTION_USD,
                     window_days: int = 1, min_count: int = 3,
                     min_total_usd: float | None = None,
                     bucket_micros: int = 0) -> DataFrame:
    """Candidates whose window holds at least ``min_count`` candidates.

    With ``min_total_usd`` a hit also needs its window total to reach it.
    """
    w = trailing_windows(candidates(fact, threshold), [window_days], bucket_micros=bucket_micros)
    hits = w.filter(F.col(f"window_count_{window_days}") >= F.lit(min_count))
    if min_total_usd is not None:
        hits = hits.filter(F.col(f"window_cents_{window_days}")
                           >= F.lit(int(round(min_total_usd * 100))))
    return hits.select(
        "account_id",
        F.col("timestamp").alias("window_end"),
        F.col(f"window_count_{window_days}").cast("bigint").alias("transactions_in_window"),
        cents_to_usd(F.col(f"window_cents_{window_days}")).alias("total_amount_usd"),
        "transaction_id")


def earliest_hit(hits: DataFrame) -> DataFrame:
    """One row per account: the hit with the earliest ``window_end``.

    Hits at the same instant share one window, so their values agree.  The
    aggregate combines map-side, so a busy account costs little.
    """
    first = hits.groupBy("account_id").agg(
        F.min(F.struct("window_end", "transactions_in_window", "total_amount_usd")).alias("h"))
    return first.select("account_id", "h.window_end", "h.transactions_in_window",
                        "h.total_amount_usd")


def structuring_flags(fact: DataFrame, *, threshold: float = LARGE_TRANSACTION_USD,
                      window_days: int = 1, min_count: int = 3,
                      min_total_usd: float | None = None,
                      bucket_micros: int = 0) -> DataFrame:
    """Flagged accounts with their earliest hit; an empty typed table if none."""
    hits = structuring_hits(fact, threshold=threshold, window_days=window_days,
                            min_count=min_count, min_total_usd=min_total_usd,
                            bucket_micros=bucket_micros)
    flags = earliest_hit(hits)
    return flags.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in FLAGS_SCHEMA.fields])


def threshold_sweep(fact: DataFrame, *, threshold: float = LARGE_TRANSACTION_USD,
                    window_days: Sequence[int] = (1, 2, 3, 7),
                    min_counts: Sequence[int] = (3, 4, 5),
                    bucket_micros: int = 0) -> DataFrame:
    """Flagged accounts and hit rows for every (window length, minimum count)."""
    lengths = [int(d) for d in window_days]
    w = trailing_windows(candidates(fact, threshold).select("account_id", "timestamp", "amount_usd"),
                         lengths, bucket_micros=bucket_micros, with_totals=False)
    grid = [(d, k) for d in lengths for k in min_counts]
    per_account = w.groupBy("account_id").agg(
        *[F.max(f"window_count_{d}").alias(f"max_{d}") for d in lengths],
        *[F.count_if(F.col(f"window_count_{d}") >= k).alias(f"hits_{d}_{k}") for d, k in grid])
    totals = per_account.agg(
        *[F.count_if(F.col(f"max_{d}") >= k).alias(f"acc_{d}_{k}") for d, k in grid],
        *[F.coalesce(F.sum(f"hits_{d}_{k}"), F.lit(0)).alias(f"rows_{d}_{k}") for d, k in grid])
    rows = F.array(*[F.struct(F.lit(d).cast("int").alias("window_days"),
                              F.lit(k).cast("int").alias("min_count"),
                              F.col(f"acc_{d}_{k}").cast("bigint").alias("flagged_accounts"),
                              F.col(f"rows_{d}_{k}").cast("bigint").alias("hit_rows"))
                     for d, k in grid])
    return totals.select(F.inline(rows))
