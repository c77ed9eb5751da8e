"""Months restated after late deliveries, on invented ledgers."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from helpers import fx, ledger, register
from ledgerwatch.operators import quarantine, restatement


def figures(rows: list[dict]) -> dict[int, list]:
    """{month: [reported count, restated count, reported cents, restated cents]}, quarantining anew for each close."""
    found = defaultdict(lambda: [0, 0, 0, 0])
    for month in range(1, 13):
        close = dt.datetime(2024 + month // 12, month % 12 + 1, 1)
        for view, delivered in enumerate(([r for r in rows if r["received_at"] < close], rows)):
            stay = {}
            for r in sorted(delivered, key=lambda r: r["ingest_seq"]):
                stay.setdefault(r["transaction_id"], r)
            for r in stay.values():
                if r["timestamp"] and r["timestamp"].month == month:
                    found[month][view] += 1
                    found[month][2 + view] += round(100 * r["amount"])
    return dict(found)


def test_every_close_is_quarantined_anew(spark):
    rng = random.Random(3)
    day = lambda: dt.datetime(2024, 1, 1) + dt.timedelta(days=rng.randrange(330))
    rows = [{"transaction_id": f"T{rng.randrange(60)}", "timestamp": rng.choice([day(), day(), day(), None]), "received_at": day(),
             "amount": float(rng.randint(1, 99)), "ingest_seq": n} for n in rng.sample(range(1000), 240)]
    known, rates = register(spark, [("ACC-1", "LOW", "VERIFIED")]), fx(spark)
    for with_accounts in (False, True):
        tagged = quarantine.tag_reasons(ledger(spark, rows), known, rates, with_accounts=with_accounts)
        found = restatement.restated_months(tagged, known, rates).collect()
        assert {r.month.month: [r.reported_count, r.restated_count, round(100 * r.reported_volume_usd), round(100 * r.restated_volume_usd)]
                for r in found} == figures(rows)


def test_a_payment_delivered_late_is_missing_from_its_month_only(spark):
    rows = [{"timestamp": dt.datetime(2024, 3, 9), "received_at": dt.datetime(2024, 5, 2), "amount": 20000.0, "account_id": None},
            {"timestamp": dt.datetime(2024, 5, 1), "received_at": dt.datetime(2024, 5, 31, 23, 59)}]
    known, rates = register(spark, [("ACC-1", "LOW", "VERIFIED"), (None, "LOW", "VERIFIED", None)]), fx(spark)
    tagged = quarantine.tag_reasons(ledger(spark, rows), known, rates)
    assert sorted(tuple(r) for r in restatement.restated_months(tagged, known, rates).collect()) == [
        (dt.date(2024, 3, 1), None, 0, 1, 0.0, 20000.0, 0, 1, 0, 0), (dt.date(2024, 5, 1), "US", 1, 1, 100.0, 100.0, 0, 0, 1, 1)]
