"""Randomised small ledgers checked against plain-Python versions of the rules.

The ledgers are invented: random accounts (some unknown, some null), codes in
several spellings, amounts around the minimum, re-used IDs and exact copies.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from helpers import T0, broadcasts_up_to, fx, ledger, register
from ledgerwatch.operators import quarantine
from ledgerwatch.sources.tables import POSITION_COL

ACCOUNTS = ["ACC-1", "ACC-2", "ACC-3"]


def random_ledger(seed: int, n: int = 60):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        if rows and rnd.random() < 0.15:
            rows.append(dict(rows[rnd.randrange(len(rows))]))   # exact re-delivery
            continue
        rows.append({
            "transaction_id": f"T{rnd.randrange(n // 2)}",
            "account_id": rnd.choice(ACCOUNTS + ["ACC-9", "acc-1", None]),
            "currency": rnd.choice(["USD", "USD", "EUR", "eur", "XXX", None]),
            "amount": rnd.choice([None, -5.0, 0.0, 0.005, 0.01, 12.5, 99.99]),
            "timestamp": T0 + dt.timedelta(minutes=rnd.randrange(10_000)),
            "ingest_seq": i + 1,
        })
    return rows


def brute_force(rows, accounts, currencies, min_amount=0.01):
    reasons = []
    for r in rows:
        if r["account_id"] not in accounts:
            reasons.append("orphan_account_reference")
        elif r["currency"] not in currencies:
            reasons.append("unknown_currency")
        elif r["amount"] is not None and r["amount"] < min_amount:
            reasons.append("non_positive_amount")
        else:
            reasons.append(None)
    best = {}
    for i, r in enumerate(rows):
        if reasons[i] is None:
            key = r["transaction_id"]
            if key not in best or (r["ingest_seq"], i) < best[key]:
                best[key] = (r["ingest_seq"], i)
    for i, r in enumerate(rows):
        if reasons[i] is None and best[r["transaction_id"]][1] != i:
            reasons[i] = "duplicate_transaction_id"
    return Counter((r["transaction_id"], r["ingest_seq"], reason) for r, reason in zip(rows, reasons))


@pytest.mark.parametrize("seed", range(6))
def test_quarantine_matches_brute_force(spark, seed):
    rows = random_ledger(seed)
    led = ledger(spark, rows)
    reg = register(spark, [(a, "LOW", "VERIFIED") for a in ACCOUNTS])
    rates = fx(spark)
    want = brute_force(rows, set(ACCOUNTS), {"USD", "EUR"})
    positioned = led.withColumn(POSITION_COL, F.struct(F.lit("f").alias("file"),
                                                       F.monotonically_increasing_id().alias("row")))
    for df, small in ((led, "10m"), (positioned, "10m"), (positioned, "-1")):
        with broadcasts_up_to(spark, small):
            tagged = quarantine.tag_reasons(df, reg, rates)
            got = Counter((r.transaction_id, r.ingest_seq, r.reason) for r in tagged.collect())
            assert got == want
            clean = tagged.filter(F.col("reason").isNull())
            assert clean.select("transaction_id").distinct().count() == clean.count()
