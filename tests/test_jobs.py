"""End-to-end jobs: the gate, reruns, the stream job and incremental merges."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from helpers import fx, ledger, register
from ledgerwatch.operators import checks
from ledgerwatch.plans import jobs, queries


def test_compliance_run_publishes_and_reconciles(spark, sf0001, scratch):
    result = jobs.compliance_run(spark, sf0001, scratch)
    headline = result.headline.first()
    expected = queries.headline_counts(spark, sf0001).first()
    assert tuple(headline) == tuple(expected)
    controls = spark.read.parquet(f"{scratch}/runs/{result.run_id}/reconciliation_controls").collect()
    assert all(c.passed for c in controls), controls
    assert result.exports["structuring_flags"].count() == expected.structuring_flags
    rerun = jobs.compliance_run(spark, sf0001, scratch)
    assert rerun.warehouse.current_run() == rerun.run_id
    assert tuple(rerun.headline.first()) == tuple(headline)


def test_failed_controls_publish_nothing(spark, sf0001, scratch, monkeypatch):
    wrong = spark.createDataFrame([("rows", False)], "control string, passed boolean")
    monkeypatch.setattr(jobs.reports, "reconciliation_controls", lambda *tables: wrong)
    with pytest.raises(jobs.ControlsFailed):
        jobs.compliance_run(spark, sf0001, scratch)
    with pytest.raises(AnalysisException):
        spark.read.json(f"{scratch}/warehouse/_commits").count()


def test_gate_halts_before_anything_is_written(spark, scratch):
    reg = register(spark, [("ACC-1", "LOW", "VERIFIED"), ("ACC-1", "bad", "VERIFIED")])
    src = f"{scratch}/src"
    reg.write.parquet(f"{src}/account_register.parquet")
    ledger(spark, [{}]).write.parquet(f"{src}/ledger_entries.parquet")
    fx(spark).write.parquet(f"{src}/fx_rates.parquet")
    with pytest.raises(checks.ValidationFailed) as err:
        jobs.compliance_run(spark, src, f"{scratch}/out")
    assert "accounts.risk_rating domain" in err.value.failed
    with pytest.raises(AnalysisException):
        spark.read.parquet(f"{scratch}/out/warehouse/_commits").count()


def _land(spark, df, landing, k):
    df.coalesce(1).write.parquet(f"{landing}/part-{k:03d}")
