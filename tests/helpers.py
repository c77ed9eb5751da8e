"""Builders for small hand-made tables used by the rule tests.

All rows are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
from contextlib import contextmanager

from ledgerwatch.sources.schemas import FX_SCHEMA, LEDGER_SCHEMA, REGISTER_SCHEMA

T0 = dt.datetime(2024, 3, 1, 9, 0, 0)


def register(spark, rows):
    """Rows as (account_id, risk_rating, kyc_status[, jurisdiction])."""
    full = []
    for r in rows:
        acct, rating, kyc = r[0], r[1], r[2]
        juris = r[3] if len(r) > 3 else "US"
        full.append((acct, f"Client {acct}", "RETAIL", juris, rating, dt.date(2020, 1, 1), kyc))
    return spark.createDataFrame(full, REGISTER_SCHEMA)


def fx(spark, rows=(("USD", 1.0), ("EUR", 1.08))):
    return spark.createDataFrame([(c, r, dt.date(2025, 1, 1)) for c, r in rows], FX_SCHEMA)


def ledger(spark, rows):
    """Rows as dicts; missing fields get defaults, ingest_seq counts up."""
    out = []
    for i, r in enumerate(rows):
        out.append((
            r.get("transaction_id", f"TXN-{i}"),
            r.get("account_id", "ACC-1"),
            r.get("timestamp", T0 + dt.timedelta(minutes=i)),
            r.get("amount", 100.0),
            r.get("currency", "USD"),
            r.get("transaction_type", "WIRE"),
            r.get("counterparty_country", "US"),
            r.get("memo"),
            r.get("received_at", T0 + dt.timedelta(minutes=i, seconds=30)),
            r.get("ingest_seq", i + 1),
        ))
    return spark.createDataFrame(out, LEDGER_SCHEMA)


@contextmanager
def broadcasts_up_to(spark, size: str):
    """Plans joins as if only tables below ``size`` were small; ``-1`` broadcasts none by itself."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, size)
    try:
        yield
    finally:
        spark.conf.set(name, before)
