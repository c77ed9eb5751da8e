"""Bursts of sub-threshold payments that a client spreads over several accounts.

A client is all accounts whose name is the same apart from case and white space.  A spread hit is
a payment whose trailing window holds enough of the client's payments, but too few of each single
account to show there.

An account is full while its own window would be a hit.  In time order it becomes full with a
payment that comes less than one window after the second but last, and stops being full when such
an earlier payment leaves the window.  So one running sum over entering and leaving payments gives
both numbers that a hit depends on: the client's payments in the window and its full accounts.

Windows reach back less than their own length.  Payments are therefore dealt to time buckets of that
length and copied to the next one, and each task holds two lengths of one client, however busy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.money import cents_of, cents_to_usd
from ledgerwatch.functions.timeutil import MICROS_PER_DAY, epoch_micros
from ledgerwatch.operators.enrich import LARGE_TRANSACTION_USD
from ledgerwatch.session import work_dir

_T, _B = "_time", "_part"


def client_key(name: Column) -> Column:
    """A client's name in lower case, with single spaces; null if nothing is left."""
    return F.nullif(F.trim(F.regexp_replace(F.lower(name), r"\s+", " ")), F.lit(""))


def _earliest_spread_hit(payments: DataFrame, length: int, min_count: int) -> DataFrame:
    """``client_name, window_end`` for each client with a spread hit."""
    dealt = payments.select("client_name", "account_id", "timestamp", _T, F.posexplode(F.array(F.col(_B), F.col(_B) + 1)).alias("copy", "part"))
    dealt = dealt.repartition("client_name", "part")  # serves both windows
    of_account = Window.partitionBy("client_name", "part", "account_id").orderBy(_T)
    fills = F.col(_T) - F.lag(_T, min_count - 1).over(of_account) < length
    filled = F.lead(_T, min_count - 1).over(of_account) - F.col(_T) < length
    one_if = lambda condition: F.coalesce(condition.cast("int"), F.lit(0))
    marked = dealt.withColumn("fills", one_if(fills)).withColumn("filled", one_if(filled))
    events = marked.select("client_name", "part", F.inline(F.array(
        F.struct(F.col(_T).alias("at"), F.lit(1).alias("payments"), F.col("fills").alias("full"), F.when(F.col("copy") == 0, F.col("timestamp")).alias("end")),
        F.struct((F.col(_T) + length).alias("at"), F.lit(-1).alias("payments"), (-F.col("filled")).alias("full"),
                 F.lit(None).cast("timestamp_ntz").alias("end")))))
    so_far = Window.partitionBy("client_name", "part").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    counted = events.select("client_name", "end", F.sum("payments").over(so_far).alias("payments"), F.sum("full").over(so_far).alias("full"))
    hits = counted.where((F.col("payments") >= min_count) & (F.col("full") == 0) & F.col("end").isNotNull())
    return hits.groupBy("client_name").agg(F.min("end").alias("window_end"))


def spread_payments(fact: DataFrame, *, threshold: float = LARGE_TRANSACTION_USD, window_days: int = 1, min_count: int = 3) -> DataFrame:
    """The payments in the window of each client's earliest spread hit:
    ``client_name, window_end, account_id, transaction_id, timestamp, amount_usd``.

    Payments without an account, a timestamp or a client's name don't take part.
    """
    length = window_days * MICROS_PER_DAY
    work_dir(fact.sparkSession)
    payments = fact.where((F.col("amount_usd") < threshold) & F.col("timestamp").isNotNull() & F.col("account_id").isNotNull()).select(
        client_key(F.col("client_name")).alias("client_name"), "account_id", "transaction_id", "timestamp", "amount_usd",
        epoch_micros(F.col("timestamp")).alias(_T)).where("client_name IS NOT NULL").withColumn(_B, F.floor(F.col(_T) / length)).checkpoint()
    ends = _earliest_spread_hit(payments, length, min_count).withColumn("_end", epoch_micros(F.col("window_end")))
    last = F.floor(F.col("_end") / length)
    windows = ends.withColumn(_B, F.explode(F.array(last - 1, last)))
    return payments.join(windows, ["client_name", _B]).where((F.col(_T) <= F.col("_end")) & (F.col(_T) > F.col("_end") - length)).select(
        "client_name", "window_end", "account_id", "transaction_id", "timestamp", "amount_usd")


def client_flags(payments: DataFrame) -> DataFrame:
    """One row for each client in ``spread_payments``: the window's accounts, payments and exact total."""
    return payments.groupBy("client_name", "window_end").agg(
        F.count_distinct("account_id").alias("account_count"), F.count(F.lit(1)).alias("transactions_in_window"),
        cents_to_usd(F.sum(cents_of(F.col("amount_usd")))).alias("total_amount_usd"))
