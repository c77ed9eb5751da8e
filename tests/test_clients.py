"""Bursts spread over a client's accounts, on invented payments."""

from __future__ import annotations

import datetime as dt
import random

from helpers import T0
from ledgerwatch.operators import clients

FACT = "client_name string, account_id string, transaction_id string, timestamp timestamp_ntz, amount_usd double"


def first_spread_hit(payments: list[tuple[str, float]]) -> tuple[float, int, int] | None:
    """(end, accounts, payments) of the earliest window of 24 hours, from (account, hour)."""
    for end in sorted(t for _, t in payments):
        inside = [a for a, t in payments if end - 24 < t <= end]
        if len(inside) >= 3 and max(map(inside.count, inside)) < 3:
            return end, len(set(inside)), len(inside)
    return None


def test_spread_hits_match_brute_force(spark):
    rng = random.Random(11)
    cases = {"two and one": [("A", 0), ("A", 0.5), ("B", 1)], "three and one": [("C", 0), ("C", 0), ("C", 0), ("D", 0)],
             "a day apart": [("E", 0), ("F", 0), ("G", 24)], "later": [("H", 0), ("H", 1), ("H", 2), ("I", 24), ("I", 25)]}
    for n in range(60):
        step = rng.choice([1, 6, 12])
        cases[f"random {n}"] = [(f"{n}-{rng.randrange(3)}", step * rng.randrange(40)) for _ in range(rng.randint(3, 40))]
    rows = [(name, a, f"{name}-{k}", T0 + dt.timedelta(hours=h), 10.01) for name, payments in cases.items() for k, (a, h) in enumerate(payments)]
    found = clients.client_flags(clients.spread_payments(spark.createDataFrame(rows, FACT))).collect()
    assert {r.client_name: ((r.window_end - T0).total_seconds() / 3600, r.account_count, r.transactions_in_window) for r in found} == {
        name: hit for name, payments in cases.items() if (hit := first_spread_hit(payments))}
    assert all(round(100 * r.total_amount_usd) == 1001 * r.transactions_in_window for r in found)


def test_names_that_differ_in_case_and_white_space_are_one_client(spark):
    names = ["Émile  Co", " émile\tco ", "ÉMILE\nCO", "Emile Co", None, " ", " ", "", "", ""]
    rows = [(name, f"A{k}", f"T{k}", T0, 5.0) for k, name in enumerate(names)]
    rows += [("émile co", "A9", "large", T0, 10000.0), ("émile co", "A9", "undated", None, 5.0), ("émile co", None, "unowned", T0, 5.0)]
    found = clients.client_flags(clients.spread_payments(spark.createDataFrame(rows, FACT))).collect()
    assert [tuple(r) for r in found] == [("émile co", T0, 3, 3, 15.0)]
