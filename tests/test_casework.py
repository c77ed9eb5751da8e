"""Episodes, repair, gaps, changes and stored exposure on small invented ledgers."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from helpers import T0, fx, ledger, register
from ledgerwatch.operators import history, numbering, quarantine
from ledgerwatch.plans.exposure_store import ExposureStore

FACT = "account_id string, transaction_id string, timestamp timestamp_ntz, amount_usd double"


def chains(times: list[float], hours: float = 24, least: int = 3) -> list[tuple[float, float, int]]:
    """(first, last, payments) of each episode, by joining the windows of all hits one by one."""
    windows = [[k for k, t in enumerate(times) if end - hours < t <= end] for end in times]
    joined: list[set[int]] = []
    for window in (set(w) for w in windows if len(w) >= least):
        touching = [g for g in joined if g & window]
        joined = [g for g in joined if not g & window] + [window.union(*touching)]
    return sorted((min(times[k] for k in g), max(times[k] for k in g), len(g)) for g in joined)


def test_gaps_between_numbers(spark):
    ids = ["TXN-5", "TXN-6", "TXN-006", "TXN-9", "TXN-11", "txn-8", "TXN-8\n", "TXN-", "TXN-10x"]
    rows = ledger(spark, [{"transaction_id": t} for t in ids])
    for block in (1, 4, numbering.BLOCK):
        found = sorted(tuple(r) for r in numbering.missing_numbers(rows, block).collect())
        assert [r[:3] for r in found] == [(7, 8, 2), (10, 10, 1)]
        assert found[0][3:] == (T0 + dt.timedelta(minutes=1), T0 + dt.timedelta(minutes=3))


@pytest.mark.parametrize("moment, before", [("2024-03-01 09:01:00", {"a": 1}), ("2030-01-01", {"a": 3, "b": 4}), ("2020-01-01", {})])
def test_rows_clean_before_later_deliveries(spark, moment, before):
    """The row that stays for ``a`` today came after another one, which stood in for it."""
    rows = [{"transaction_id": "a", "ingest_seq": 9, "amount": 1.0}, {"transaction_id": "x", "account_id": "ACC-9"},
            {"transaction_id": "a", "ingest_seq": 2, "amount": 3.0}, {"transaction_id": "b", "amount": 4.0}]
    tagged = quarantine.tag_reasons(ledger(spark, rows), register(spark, [("ACC-1", "LOW", "VERIFIED")]), fx(spark))
    found = history.clean_at_both(tagged, moment).collect()
    assert {r.transaction_id: r.amount for r in found if r.before} == before
    assert {r.transaction_id: r.amount for r in found if r.after} == {"a": 3, "b": 4}


def test_exposure_over_days_counts_an_account_once(spark, scratch):
    store, day = ExposureStore(spark, scratch), lambda n: dt.datetime(2024, n, 5)
    columns = "account_id string, jurisdiction string, amount_usd double, is_large_transaction boolean, received_at timestamp_ntz"
    store.add(spark.createDataFrame([("A", "US", 1.1, False, day(1)), ("B", "US", 2.2, True, day(1)), (None, None, None, False, day(1))], columns))
    store.add(spark.createDataFrame([("A", "US", 3.3, False, day(2)), ("A", "US", 5.0, False, day(5))], columns))
    assert sorted(map(tuple, store.exposure("2024-01-01", "2024-02-28").collect()), key=str) == [("US", 2, 6.6, 1), (None, 0, None, 0)]
    months = {(r.month.month, r.jurisdiction): (r.account_count, r.total_volume_usd) for r in store.trailing_months(3).collect()}
    assert months == {(1, "US"): (2, 3.3), (2, "US"): (2, 6.6), (3, "US"): (2, 6.6), (4, "US"): (1, 3.3), (5, "US"): (1, 5.0),
                      (1, None): (0, None), (2, None): (0, None), (3, None): (0, None)}
