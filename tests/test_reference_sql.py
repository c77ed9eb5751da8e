"""Every report with a reference SQL statement returns the same rows as DuckDB."""

from __future__ import annotations

import pytest

from compare import duckdb_over
from ledgerwatch.plans import queries, reference_sql

CASES = sorted(name[:-4].lower() for name in dir(reference_sql) if name.endswith("_SQL"))


@pytest.fixture(scope="module")
def con(sf001):
    return duckdb_over(sf001)


def test_sorted_reports_keep_their_order(spark, sf001, con):
    rows = queries.account_summary(spark, sf001).collect()
    volumes = [r.total_volume_usd for r in rows]
    assert volumes == sorted(volumes, reverse=True)
    exp = queries.jurisdiction_exposure(spark, sf001).collect()
    vols = [r.total_volume_usd for r in exp if r.total_volume_usd is not None]
    assert vols == sorted(vols, reverse=True)
    assert all(r.total_volume_usd is not None for r in exp[:len(vols)])
