"""Sinks and sources: CSV round trips, generated sources, the warehouse and exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from helpers import fx, ledger, register
from ledgerwatch.sources import synthetic
from ledgerwatch.sources.load_or_generate import load_or_generate
from ledgerwatch.sources.schemas import LEDGER_SCHEMA, REGISTER_SCHEMA
from ledgerwatch.sources.tables import read_ledger


def test_exactly_one_row_of_each_stretch_is_picked(spark):
    picked = [r.id for r in spark.range(1050).where(synthetic.one_in_each_stretch(F.col("id"), 1050, 10, 3, "x")).orderBy("id").collect()]
    assert len(picked) == 10 and [min(k // 105, 9) for k in picked] == list(range(10))
    assert len({b - a for a, b in zip(picked, picked[1:])}) > 5


def test_generated_accounts_are_deterministic_and_exact(spark):
    one = synthetic.generate_accounts(spark, 1000, 42).repartition(1)
    many = synthetic.generate_accounts(spark, 1000, 42).repartition(8)
    assert sorted(map(tuple, one.collect()), key=str) == sorted(map(tuple, many.collect()), key=str)
    assert one.filter(F.col("kyc_status").isNull()).count() == 10
    assert one.select("account_id").distinct().count() == 1000
    assert synthetic.generate_accounts(spark, 50, 42).filter(F.col("kyc_status").isNull()).count() == 1


def test_generated_shares_are_close_to_their_weights(spark):
    acc = synthetic.generate_accounts(spark, 100_000, 7)
    shares = {r.risk_rating: r["count"] / 100_000 for r in acc.groupBy("risk_rating").count().collect()}
    assert abs(shares["LOW"] - 0.60) < 0.01 and abs(shares["HIGH"] - 0.08) < 0.01


def test_generated_transactions_have_the_standard_defects(spark):
    accounts = synthetic.generate_accounts(spark, 200, 42)
    txns = synthetic.generate_transactions(spark, accounts, 5000, 42)
    assert txns.count() == 5000
    ids = txns.groupBy("transaction_id").count()
    assert ids.filter("count > 1").collect()[0]["count"] == 5
    assert txns.filter(F.col("amount") == 0.0).count() >= 5
    assert txns.filter(F.col("account_id") == "ACC-999999").count() == 3
    median = txns.approxQuantile("amount", [0.5], 0.001)[0]
    import math
    assert abs(median / math.exp(7.5) - 1) < 0.1


def test_load_or_generate_builds_once_then_reads(spark, scratch):
    path = f"{scratch}/register"
    first, built = load_or_generate(spark, path, REGISTER_SCHEMA,
                                    lambda: synthetic.generate_accounts(spark, 30, 42))
    again, built_again = load_or_generate(spark, path, REGISTER_SCHEMA,
                                          lambda: synthetic.generate_accounts(spark, 99, 1))
    assert built and not built_again
    assert first.count() == again.count() == 30
    assert first.schema == again.schema


def test_ledger_loader_binds_by_name_and_fills_optional_columns(spark, scratch):
    led = ledger(spark, [{}]).drop("memo")
    led.select(*reversed(led.columns)).write.parquet(f"{scratch}/raw")
    back = read_ledger(spark, f"{scratch}/raw")
    assert back.columns == [f.name for f in LEDGER_SCHEMA.fields]
    assert back.first().memo is None
    required_missing = ledger(spark, [{}]).drop("amount")
    required_missing.write.parquet(f"{scratch}/raw2")
    assert "amount" not in read_ledger(spark, f"{scratch}/raw2").columns


def test_generated_transactions_do_not_depend_on_partitioning(spark):
    accounts = synthetic.generate_accounts(spark, 300, 11)
    one = synthetic.generate_transactions(spark, accounts.repartition(1), 2000, 11)
    many = synthetic.generate_transactions(spark, accounts.repartition(7), 2000, 11)
    assert sorted(map(tuple, one.collect()), key=str) == sorted(map(tuple, many.collect()), key=str)
    ids = sorted(r.transaction_id for r in one.select("transaction_id").distinct().collect())
    assert len(ids) == 1996 and ids[0] == "TXN-1000000"


def test_defect_injection_keeps_every_other_value(spark):
    accounts = synthetic.generate_accounts(spark, 100, 5)
    clean = synthetic.generate_clean_transactions(spark, accounts, 1000, 5).drop("_i")
    dirty = synthetic.inject_defects(clean, seed=5)
    assert dirty.count() == 1000
    keep = ["timestamp", "currency", "transaction_type", "counterparty_country"]
    assert sorted(map(tuple, dirty.select(keep).collect()), key=str) == \
        sorted(map(tuple, clean.select(keep).collect()), key=str)
    assert dirty.groupBy("transaction_id").count().filter("count > 1").first()["count"] == 5
    assert dirty.filter(F.col("account_id") == "ACC-999999").count() == 3
    assert synthetic.inject_register_defects(accounts.fillna("VERIFIED", ["kyc_status"]), 5) \
        .filter(F.col("kyc_status").isNull()).count() == 1
