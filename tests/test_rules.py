"""Edge cases of the reconciliation rules, on small tables built by the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import T0, broadcasts_up_to, fx, ledger, register
from ledgerwatch.functions.money import round_cents
from ledgerwatch.operators import checks, enrich, quarantine, structuring
from ledgerwatch.sources.tables import POSITION_COL


def report_dict(df):
    return {r.check_no: r for r in df.collect()}


# ------------------------------------------------------------------ nulls

def test_amount_range_and_quarantine_with_nulls(spark):
    reg = register(spark, [("ACC-1", "LOW", "VERIFIED")])
    led = ledger(spark, [{"amount": a} for a in (-1.0, 0.0, 0.005, 0.01, None)])
    rep = checks.evaluate(led, [checks.range_check()])
    row = rep.first()
    assert row.failing_count == 3 and not row.passed
    assert row.detail == "3 transactions have amount < 0.01"
    clean, _, log = quarantine.quarantine(led, reg, fx(spark))
    assert sorted((r.amount is None, r.amount) for r in clean.collect()) == [(False, 0.01), (True, None)]
    assert {r.reason: r["count"] for r in log.collect()} == {"non_positive_amount": 3}


def test_rating_domain_is_exact_and_null_fails(spark):
    reg = register(spark, [("A", "LOW", "VERIFIED"), ("B", "low", "VERIFIED"), ("C", None, "VERIFIED")])
    row = checks.evaluate(reg, [checks.domain_check(9, "accounts.risk_rating domain", "risk_rating",
                                                    checks.DEFAULT_RATINGS)]).first()
    assert row.failing_count == 2
    assert row.detail == "2 rows have a 'risk_rating' value outside ['LOW', 'MEDIUM', 'HIGH']"
    empty_default = checks.domain_check(9, "d", "risk_rating", [])
    assert checks.evaluate(reg, [empty_default]).first().failing_count == 2


@pytest.mark.parametrize("nulls,rows,passed,count,shown", [
    (2, 100, True, 2, "2.00%"), (3, 100, False, 3, "3.00%"), (0, 0, False, 0, "nan%")])
def test_kyc_null_rate(spark, nulls, rows, passed, count, shown):
    data = [(f"A{i}", "LOW", None if i < nulls else "VERIFIED") for i in range(rows)]
    reg = register(spark, data) if rows else register(spark, [("X", "LOW", "VERIFIED")]).limit(0)
    row = checks.evaluate(reg, [checks.null_rate_check(10, "k", "kyc_status")],
                          extra_cols=("null_rate",)).first()
    assert (row.passed, row.failing_count) == (passed, count)
    assert row.detail == f"null rate {shown} (threshold 2.00%)"
    assert row.severity == "WARNING"


def test_large_and_candidate_flags_with_null_and_nan(spark):
    reg = register(spark, [("ACC-1", "LOW", "VERIFIED")])
    led = ledger(spark, [{"amount": a} for a in (9999.99, 10000.0, None, float("nan"))])
    from ledgerwatch.sources.tables import bind_by_name
    from ledgerwatch.sources.schemas import LEDGER_SCHEMA
    led = bind_by_name(led, LEDGER_SCHEMA)
    clean, _, _ = quarantine.quarantine(led, reg, fx(spark))
    fact = enrich.compile_fact(clean, reg, fx(spark))
    rows = {r.amount: r for r in fact.collect()}
    assert [r.is_large_transaction for a, r in sorted(rows.items(), key=lambda kv: str(kv[0]))] \
        .count(True) == 1
    assert rows[10000.0].is_large_transaction and not rows[9999.99].is_large_transaction
    assert rows[None].is_large_transaction is False
    cands = structuring.candidates(fact).collect()
    assert [c.amount_usd for c in cands] == [9999.99]


# ------------------------------------------------------------------- keys

def test_null_account_is_orphan_unless_register_has_null_key(spark):
    led = ledger(spark, [{"account_id": None}, {"account_id": "ACC-1"}])
    reg = register(spark, [("ACC-1", "LOW", "VERIFIED")])
    assert quarantine.orphan_rows(led, reg).count() == 1
    reg_null = register(spark, [("ACC-1", "LOW", "VERIFIED"), (None, "LOW", "VERIFIED")])
    assert quarantine.orphan_rows(led, reg_null).count() == 0


def test_repeated_fx_currency_repeats_fact_rows(spark):
    reg = register(spark, [("ACC-1", "LOW", "VERIFIED")])
    rates = fx(spark, [("USD", 1.0), ("EUR", 1.08), ("EUR", 1.08)])
    led = ledger(spark, [{"currency": "EUR"}, {"currency": "USD"}])
    model_report = checks.validation_report(reg, led, rates)
    assert all(r.passed for r in model_report.collect() if r.check_no != 10)
    clean, _, _ = quarantine.quarantine(led, reg, rates)
    fact = enrich.compile_fact(clean, reg, rates)
    assert fact.filter(F.col("currency") == "EUR").count() == 2
    assert checks.fx_currency_uniqueness(rates).first().failing_count == 1


def test_duplicate_count_treats_nulls_as_one_value(spark):
    reg = register(spark, [(k, "LOW", "VERIFIED") for k in ("a", "a", None, None, "b")])
    row = checks.evaluate(reg, [checks.unique_check(4, "u", "account_id")]).first()
    assert row.failing_count == 2
    assert row.detail == "2 duplicate values in 'account_id'"


# ------------------------------------------------------- quarantine order

def test_lowest_ingest_seq_survives_even_with_earlier_timestamp(spark):
    reg = register(spark, [("ACC-1", "LOW", "VERIFIED")])
    led = ledger(spark, [
        {"transaction_id": "T", "ingest_seq": 1, "timestamp": T0 + dt.timedelta(hours=5), "amount": 1.0},
        {"transaction_id": "T", "ingest_seq": 2, "timestamp": T0, "amount": 2.0},
    ])
    clean, quarantined, _ = quarantine.quarantine(led, reg, fx(spark))
    assert [r.ingest_seq for r in clean.collect()] == [1]
    assert [(r.ingest_seq, r.reason) for r in quarantined.collect()] == [(2, "duplicate_transaction_id")]


def test_first_reason_wins_and_later_valid_copy_survives(spark):
    reg = register(spark, [("ACC-1", "LOW", "VERIFIED")])
    led = ledger(spark, [
        {"transaction_id": "T", "account_id": "ACC-9", "currency": "XXX", "amount": 0.0},
        {"transaction_id": "T", "account_id": "ACC-1"},
    ])
    clean, quarantined, log = quarantine.quarantine(led, reg, fx(spark))
    assert [r.ingest_seq for r in clean.collect()] == [2]
    assert [r.reason for r in quarantined.collect()] == ["orphan_account_reference"]
    assert {r.reason for r in log.collect()} == {"orphan_account_reference"}


def test_identical_copies_keep_exactly_one(spark):
    reg = register(spark, [("ACC-1", "LOW", "VERIFIED")])
    row = {"transaction_id": "T", "ingest_seq": 7}
    led = ledger(spark, [row, row, row, {"transaction_id": "U"}])
    for with_pos in (False, True):
        df = led
        if with_pos:
            df = led.withColumn(POSITION_COL, F.struct(F.lit("f").alias("file"),
                                                       F.monotonically_increasing_id().alias("row")))
        tagged = quarantine.tag_reasons(df, reg, fx(spark))
        clean = quarantine.clean_rows(tagged)
        assert sorted(r.transaction_id for r in clean.collect()) == ["T", "U"]
        assert tagged.filter(F.col("reason") == "duplicate_transaction_id").count() == 2


def test_many_duplicates_are_joined_by_position(spark):
    reg = register(spark, [("ACC-1", "LOW", "VERIFIED")])
    led = ledger(spark, [{"transaction_id": f"T{i % 3}"} for i in range(9)])
    led = led.withColumn(POSITION_COL, F.struct(F.lit("f").alias("file"),
                                                F.col("ingest_seq").alias("row")))
    def key(df):
        return sorted((r.ingest_seq, r.reason) for r in df.collect())
    few = key(quarantine.tag_reasons(led, reg, fx(spark)))
    with broadcasts_up_to(spark, "-1"):
        tagged = quarantine.tag_reasons(led, reg, fx(spark))
        assert key(tagged) == few
        plan = tagged._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(_delivery_pos" in plan
    assert "hashpartitioning(transaction_id" not in plan and "hashpartitioning(coalesce(transaction_id" not in plan
    assert sum(1 for _, reason in few if reason is None) == 3


def test_register_is_never_cleaned_and_revalidation_fails(spark):
    reg = register(spark, [("ACC-1", "LOW", "VERIFIED"), ("ACC-1", "LOW", "VERIFIED")])
    led = ledger(spark, [{}])
    clean, _, _ = quarantine.quarantine(led, reg, fx(spark))
    report = checks.validation_report(reg, clean, fx(spark))
    with pytest.raises(checks.ValidationFailed) as err:
        checks.gate(report)
    assert "accounts.account_id uniqueness" in str(err.value)


# ----------------------------------------------------------- money rules

def test_rounding_is_half_even_on_the_double(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (0.545,)], "x double")
    assert [r.y for r in df.select(round_cents(F.col("x")).alias("y")).collect()] == [0.12, 1.01, 0.55]


# -------------------------------------------------------------- scoring


# ---------------------------------------------------------- structuring

def _flags(spark, offsets_and_amounts, **kw):
    reg = register(spark, [("ACC-1", "LOW", "VERIFIED")])
    led = ledger(spark, [{"timestamp": T0 + off, "amount": amt} for off, amt in offsets_and_amounts])
    clean, _, _ = quarantine.quarantine(led, reg, fx(spark))
    fact = enrich.compile_fact(clean, reg, fx(spark))
    return structuring.structuring_flags(fact, **kw).collect()


H = dt.timedelta(hours=1)


def test_window_is_open_on_the_left(spark):
    assert _flags(spark, [(0 * H, 5.0), (12 * H, 5.0), (24 * H, 5.0)]) == []
    flags = _flags(spark, [(0 * H, 5.0), (12 * H, 5.0), (24 * H - dt.timedelta(seconds=1), 5.0)])
    assert [(f.transactions_in_window) for f in flags] == [3]


def test_three_small_payments_flag_with_their_total(spark):
    flags = _flags(spark, [(dt.timedelta(minutes=m), 1.0) for m in (0, 10, 20)])
    assert [(f.transactions_in_window, f.total_amount_usd) for f in flags] == [(3, 3.0)]


def test_large_payment_is_not_a_candidate(spark):
    assert _flags(spark, [(dt.timedelta(minutes=m), a) for m, a in ((0, 5.0), (5, 5.0), (9, 10000.0))]) == []


def test_five_payments_flag_at_the_third(spark):
    flags = _flags(spark, [(dt.timedelta(minutes=m), 2.0) for m in range(0, 50, 10)])
    assert [(f.window_end, f.transactions_in_window) for f in flags] == [(T0 + dt.timedelta(minutes=20), 3)]


def test_payments_at_one_instant_all_count(spark):
    flags = _flags(spark, [(0 * H, 2.0)] * 4)
    assert [f.transactions_in_window for f in flags] == [4]


def test_no_hits_gives_typed_empty_table(spark):
    reg = register(spark, [("ACC-1", "LOW", "VERIFIED")])
    led = ledger(spark, [{"amount": 5.0}])
    fact = enrich.compile_fact(quarantine.quarantine(led, reg, fx(spark))[0], reg, fx(spark))
    flags = structuring.structuring_flags(fact)
    assert flags.count() == 0
    assert [f.dataType.simpleString() for f in flags.schema.fields] == \
        ["string", "timestamp_ntz", "bigint", "double"]


def test_total_rule_needs_the_threshold(spark):
    payments = [(dt.timedelta(minutes=m), 4000.0) for m in (0, 10, 20)]
    assert len(_flags(spark, payments, min_total_usd=10000.0)) == 1
    payments = [(dt.timedelta(minutes=m), 1000.0) for m in (0, 10, 20)]
    assert _flags(spark, payments, min_total_usd=10000.0) == []


def test_window_counts_equal_brute_force_for_any_bucket_size(spark):
    import random
    rnd = random.Random(7)
    rows = []
    for acct in ("A", "B"):
        t = T0
        for _ in range(60):
            t += dt.timedelta(minutes=rnd.choice([0, 1, 30, 240, 600, 1439, 1440, 1441]))
            rows.append((acct, t, round(rnd.uniform(1, 100), 2)))
    cands = spark.createDataFrame([(f"T{i}", a, t, v) for i, (a, t, v) in enumerate(rows)],
                                  "transaction_id string, account_id string, timestamp timestamp_ntz, "
                                  "amount_usd double")
    day = dt.timedelta(days=1)
    expected = {}
    for i, (a, t, _) in enumerate(rows):
        expected[f"T{i}"] = sum(1 for b, u, _ in rows if b == a and t - day < u <= t)
    for bucket in (60 * 1_000_000, 3600 * 1_000_000, 7 * 86400 * 1_000_000):
        got = {r.transaction_id: r.window_count_1
               for r in structuring.trailing_windows(cands, [1], bucket_micros=bucket).collect()}
        assert got == expected


def test_missing_required_column_fails_checks_but_returns_the_report(spark):
    reg = register(spark, [("ACC-1", "LOW", "VERIFIED")])
    led = ledger(spark, [{}]).drop("amount")
    rows = report_dict(checks.validation_report(reg, led, fx(spark)))
    assert len(rows) == 10
    assert not rows[2].passed and rows[2].detail == "missing columns: ['amount']"
    assert rows[2].failing_count == 1
    assert not rows[8].passed and rows[8].failing_count is None
    assert rows[8].detail.startswith("cannot run")
    assert rows[5].passed and rows[6].passed and rows[7].passed


def test_fact_needs_its_columns(spark):
    reg = register(spark, [("ACC-1", "LOW", "VERIFIED")])
    with pytest.raises(ValueError, match="amount"):
        enrich.compile_fact(ledger(spark, [{}]).drop("amount"), reg, fx(spark))


def test_approximate_exposure_is_close_to_exact(spark, sf001):
    from ledgerwatch.operators import reports
    from ledgerwatch.plans.model import ReportingModel
    m = ReportingModel.from_dir(spark, sf001)
    exact = {r.jurisdiction: r for r in m.exposure.collect()}
    approx = {r.jurisdiction: r for r in reports.exposure_from_fact(m.fact, approximate=True).collect()}
    assert exact.keys() == approx.keys()
    for key, e in exact.items():
        a = approx[key]
        assert (a.total_volume_usd, a.large_transaction_count) == (e.total_volume_usd, e.large_transaction_count)
        bound = 1 if e.account_count < 20 else 0.05 * e.account_count
        assert abs(a.account_count - e.account_count) <= bound


def test_epoch_micros_ignores_the_session_time_zone(spark):
    from ledgerwatch.functions.timeutil import epoch_micros
    # Instants around a daylight-saving change, invented for the test.
    times = [dt.datetime(2024, 3, 10, 1, 59, 59, 999999), dt.datetime(2024, 3, 10, 3, 0, 0, 1),
             dt.datetime(1969, 12, 31, 23, 59, 59, 500000), dt.datetime(2024, 11, 3, 1, 30)]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    epoch = dt.datetime(1970, 1, 1)
    want = [(t - epoch) // dt.timedelta(microseconds=1) for t in times]
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert [r.m for r in df.select(epoch_micros(F.col("t")).alias("m")).collect()] == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_quarantine_trend_adds_up_to_the_log(spark, sf0001):
    from ledgerwatch.plans import queries
    trend = {}
    for r in queries.quarantine_trend(spark, sf0001).collect():
        trend[r.reason] = trend.get(r.reason, 0) + r.rows
    log = {r.reason: r["count"] for r in queries.quarantine_log(spark, sf0001).collect()}
    assert trend == log
    groups = queries.structuring_by_jurisdiction(spark, sf0001).collect()
    assert sum(r.flagged_accounts for r in groups) == queries.structuring_flags(spark, sf0001).count()
    assert sum(r.accounts for r in groups) == queries.account_summary(spark, sf0001).count()
