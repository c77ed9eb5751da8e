"""Physical plans stay on the JVM and avoid nested-loop joins over the ledger."""

from __future__ import annotations

import pytest

from helpers import broadcasts_up_to, fx, ledger, register
from pyspark.sql import functions as F

from ledgerwatch.operators import enrich, joins, quarantine
from ledgerwatch.plans import queries
from ledgerwatch.plans.model import ReportingModel
from ledgerwatch.sources.tables import POSITION_COL, load_sources

PLANNED = ["clean_transactions", "fact_transactions", "account_summary", "structuring_flags",
           "jurisdiction_exposure", "validation_report", "headline_counts", "rolling_activity"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_udf_and_no_nested_loop_join(spark, sf0001, name):
    plan = _plan(getattr(queries, name)(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


def test_scan_prunes_columns(spark, sf0001):
    df = queries.ledger_load(spark, sf0001).select("transaction_id", "amount")
    plan = _plan(df)
    assert "ReadSchema: struct<transaction_id:string,amount:double>" in plan


def test_structuring_window_is_partitioned_by_account_and_bucket(spark, sf0001):
    plan = _plan(queries.structuring_flags(spark, sf0001))
    assert "Window [" in plan
    assert "_bucket" in plan


def test_fact_plan_splits_a_hot_account(spark, sf0001):
    sources = load_sources(spark, sf0001)
    model = ReportingModel(sources._replace(ledger=sources.ledger.repartition(8)))  # as from several files
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        fact = model.fact
        fact.collect()
        plan = _plan(fact).split("== Initial Plan ==")[0]
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    # The FX feed is broadcast after its size check, so no ledger shuffle by currency.
    assert "hashpartitioning(coalesce(currency" not in plan
    outermost = next(line for line in plan.splitlines() if "SortMergeJoin" in line)
    assert "skew=true" in outermost


def test_a_large_ledger_is_dealt_evenly(spark, monkeypatch):
    accounts = ["HOT"] * 600 + [None] * 100 + [f"ACC-{n % 40}" for n in range(300)]
    rows = ledger(spark, [{"account_id": a, "transaction_id": f"TXN-{n % 950}"} for n, a in enumerate(accounts)])
    known = register(spark, [("HOT", "HIGH", "VERIFIED"), ("HOT", "LOW", None), (None, "LOW", "VERIFIED"), ("ACC-1", "LOW", "VERIFIED")])
    rates = fx(spark)

    def fact_rows():
        tagged = quarantine.tag_reasons(rows, known, rates, with_accounts=True)
        per_task = [r["count"] for r in tagged.groupBy(F.spark_partition_id()).count().collect()]
        return sorted(map(str, enrich.compile_fact(tagged.where("reason IS NULL"), known, rates).collect())), max(per_task)

    with broadcasts_up_to(spark, "-1"):
        plain, _ = fact_rows()
        monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)
        monkeypatch.setattr(joins, "LARGE_TABLE_ROWS", 0)
        spread, most = fact_rows()
    assert spread == plain and most < 400


def test_a_large_ledger_is_dealt_evenly_by_position(spark, monkeypatch):
    rows = ledger(spark, [{"transaction_id": f"TXN-{n % 600}"} for n in range(1000)]).coalesce(1).withColumn(
        POSITION_COL, F.struct(F.lit("f").alias("file"), F.monotonically_increasing_id().alias("row")))
    marked = joins.stored(rows.where("ingest_seq > 600").select(POSITION_COL, F.lit(True).alias("marked")), "marked")
    spread = joins.KeySpread(25, spark.createDataFrame([], "heavy_key string, n_slices long"))

    def joined():
        found = joins.join_positions(rows, marked, spread)
        per_task = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
        return sorted((r.ingest_seq, r.marked) for r in found.collect()), max(per_task)

    expected = [(n, True if n > 600 else None) for n in range(1, 1001)]
    assert joined()[0] == expected
    monkeypatch.setattr(joins, "MAX_BROADCAST_POSITIONS", 10)
    found, most = joined()
    assert found == expected and most < 100
