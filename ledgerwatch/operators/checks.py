"""Data-quality checks and the validation report.

Each check yields one report row: check_no, name, severity, passed,
failing_count and a readable detail.  The default suite has ten checks; all
are CRITICAL except the KYC null-rate warning.  A check that cannot run
because a column it reads is missing fails and says why; the report is still
returned.

All checks over one table are evaluated by a single aggregate over that table
(one scan), and the rows are produced with ``inline`` from that one-row
result.  Key uniqueness counts surplus rows as ``count(*) - count(DISTINCT
struct(key))``, so all nulls count as one value.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.operators.quarantine import ACCOUNT_KNOWN, CURRENCY_KNOWN
from ledgerwatch.operators.joins import mark_known, small_enough
from ledgerwatch.sources.schemas import REPORT_SCHEMA, REQUIRED

CRITICAL = "CRITICAL"
WARNING = "WARNING"

DEFAULT_RATINGS = ("LOW", "MEDIUM", "HIGH")
DEFAULT_MIN_AMOUNT = 0.01
DEFAULT_MAX_NULL_RATE = 0.02


@dataclass(eq=False)
class Check:
    """One check over one table.

    ``aggs`` are aggregate expressions evaluated together with the other
    checks on the same table; ``result`` turns their values (columns of the
    one-row aggregate) into ``(passed, failing_count, detail)``.
    """
    check_no: int
    name: str
    severity: str
    reads: Sequence[str]
    aggs: dict[str, Column]
    result: Callable[[dict[str, Column]], tuple[Column, Column, Column]]
    extra: dict[str, Callable[[dict[str, Column]], Column]] = field(default_factory=dict)


def _py_list(values: Sequence[str]) -> str:
    return "[" + ", ".join(f"'{v}'" for v in values) + "]"


def _count_detail(n: Column, template: str) -> Column:
    return F.format_string(template, n)


def unique_check(check_no: int, name: str, col: str) -> Check:
    key = f"_u{check_no}"
    aggs = {f"{key}_rows": F.count(F.lit(1)),
            f"{key}_distinct": F.count_distinct(F.struct(F.col(col)))}

    def result(v):
        n = (v[f"{key}_rows"] - v[f"{key}_distinct"]).cast("bigint")
        return n == 0, n, _count_detail(n, "%d duplicate values in '" + col + "'")
    return Check(check_no, name, CRITICAL, [col], aggs, result)


def reference_check(check_no: int, name: str, marker: str, detail: str, reads: str) -> Check:
    key = f"_r{check_no}"
    aggs = {key: F.count_if(~F.col(marker))}

    def result(v):
        n = v[key].cast("bigint")
        return n == 0, n, _count_detail(n, "%d " + detail)
    return Check(check_no, name, CRITICAL, [reads, marker], aggs, result)


def range_check(check_no: int = 8, col: str = "amount",
                min_amount: float = DEFAULT_MIN_AMOUNT) -> Check:
    key = f"_g{check_no}"
    aggs = {key: F.count_if(F.col(col) < F.lit(float(min_amount)))}

    def result(v):
        n = v[key].cast("bigint")
        return n == 0, n, _count_detail(n, f"%d transactions have {col} < {min_amount!r}")
    return Check(check_no, f"range_check[transactions.{col}]", CRITICAL, [col], aggs, result)


def domain_check(check_no: int, name: str, col: str, allowed: Sequence[str]) -> Check:
    allowed = list(allowed) or list(DEFAULT_RATINGS)
    key = f"_d{check_no}"
    aggs = {key: F.count_if(~F.coalesce(F.col(col).isin(allowed), F.lit(False)))}

    def result(v):
        n = v[key].cast("bigint")
        return n == 0, n, _count_detail(
            n, "%d rows have a '" + col + "' value outside " + _py_list(allowed).replace("%", "%%"))
    return Check(check_no, name, CRITICAL, [col], aggs, result)


def null_rate_check(check_no: int, name: str, col: str,
                    max_null_rate: float = DEFAULT_MAX_NULL_RATE) -> Check:
    key = f"_n{check_no}"
    aggs = {f"{key}_nulls": F.count_if(F.col(col).isNull()), f"{key}_rows": F.count(F.lit(1))}

    def rate(v):
        return F.try_divide(v[f"{key}_nulls"].cast("double"), v[f"{key}_rows"])

    def result(v):
        r = rate(v)
        passed = F.coalesce(r <= F.lit(float(max_null_rate)), F.lit(False))
        shown = F.when(r.isNull(), F.lit("nan%")).otherwise(F.format_string("%.2f%%", r * 100.0))
        detail = F.format_string("null rate %s (threshold %s)", shown,
                                 F.lit(f"{max_null_rate * 100:.2f}%"))
        return passed, v[f"{key}_nulls"].cast("bigint"), detail
    return Check(check_no, name, WARNING, [col], aggs, result, extra={"null_rate": rate})


def required_columns_rows(spark: SparkSession, tables: dict[str, DataFrame],
                          required: dict[str, list[str]] | None = None,
                          first_check_no: int = 1) -> DataFrame:
    """Checks 1-3: required columns by exact name; reads schemas only, no rows."""
    required = required or REQUIRED
    rows = []
    for i, (label, df) in enumerate(tables.items()):
        missing = [c for c in required[label] if c not in df.columns]
        detail = f"missing columns: {_py_list(missing)}" if missing else "all required columns present"
        rows.append((first_check_no + i, f"required_columns[{label}]", CRITICAL,
                     not missing, len(missing), detail))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def evaluate(df: DataFrame, checks: Sequence[Check], extra_cols: Sequence[str] = ()) -> DataFrame:
    """Run ``checks`` over ``df`` in one aggregate; one report row per check.

    Checks whose columns are missing become failed rows without a count.
    ``extra_cols`` names additional per-check values (e.g. ``null_rate``) to
    add as columns, null where a check has none.
    """
    runnable = [c for c in checks if all(r in df.columns for r in c.reads)]
    aggs = {}
    for c in runnable:
        aggs.update(c.aggs)
    if aggs:
        agg_row = df.agg(*[expr.alias(name) for name, expr in aggs.items()])
    else:
        agg_row = df.sparkSession.range(1).select()
    values = {name: F.col(name) for name in aggs}
    structs = []
    for c in checks:
        if c in runnable:
            passed, failing, detail = c.result(values)
        else:
            missing = [r for r in c.reads if r not in df.columns and not r.startswith("_")]
            if not missing:  # the marker is absent because the reference table lacks its key
                missing = [c.name.rpartition("-> ")[2].rstrip("]")]
            passed = F.lit(False)
            failing = F.lit(None).cast("bigint")
            detail = F.lit(f"cannot run: missing columns {_py_list(missing)}")
        fields = [F.lit(c.check_no).cast("int").alias("check_no"), F.lit(c.name).alias("name"),
                  F.lit(c.severity).alias("severity"), passed.alias("passed"),
                  failing.cast("bigint").alias("failing_count"), detail.alias("detail")]
        for extra in extra_cols:
            fn = c.extra.get(extra) if c in runnable else None
            fields.append((fn(values) if fn else F.lit(None)).cast("double").alias(extra))
        structs.append(F.struct(*fields))
    return agg_row.select(F.inline(F.array(*structs)))


# ------------------------------------------------------------ default suite

def register_checks(allowed_ratings: Sequence[str] = DEFAULT_RATINGS,
                    max_null_rate: float = DEFAULT_MAX_NULL_RATE) -> list[Check]:
    return [
        unique_check(4, "accounts.account_id uniqueness", "account_id"),
        domain_check(9, "accounts.risk_rating domain", "risk_rating", allowed_ratings),
        null_rate_check(10, "accounts.kyc_status null rate", "kyc_status", max_null_rate),
    ]


def ledger_checks(min_amount: float = DEFAULT_MIN_AMOUNT) -> list[Check]:
    return [
        unique_check(5, "transactions.transaction_id uniqueness", "transaction_id"),
        reference_check(6, "referential_integrity[transactions.account_id -> accounts.account_id]",
                        ACCOUNT_KNOWN, "transactions reference a nonexistent account_id", "account_id"),
        reference_check(7, "referential_integrity[transactions.currency -> fx_rates.currency]",
                        CURRENCY_KNOWN, "transactions use a currency with no FX rate on file", "currency"),
        range_check(8, "amount", min_amount),
    ]


def with_reference_markers(ledger: DataFrame, register: DataFrame, fx: DataFrame,
                           fx_small: bool | None = None) -> DataFrame:
    """Add the account and currency markers where the needed columns exist.

    Markers already on the rows (from quarantine of the same rows) are kept.
    """
    out = ledger
    if ACCOUNT_KNOWN in ledger.columns and CURRENCY_KNOWN in ledger.columns:
        return out
    if "account_id" in ledger.columns and "account_id" in register.columns:
        out = mark_known(out, "account_id", register, "account_id", ACCOUNT_KNOWN)
    if "currency" in ledger.columns and "currency" in fx.columns:
        if fx_small is None:
            fx_small = small_enough(fx)
        out = mark_known(out, "currency", fx, "currency", CURRENCY_KNOWN, broadcast_keys=fx_small)
    return out


def validation_report(register: DataFrame, ledger: DataFrame, fx: DataFrame, *,
                      min_amount: float = DEFAULT_MIN_AMOUNT,
                      allowed_ratings: Sequence[str] = DEFAULT_RATINGS,
                      max_null_rate: float = DEFAULT_MAX_NULL_RATE,
                      fx_small: bool | None = None) -> DataFrame:
    """The ten default checks, one row each, ordered by check_no."""
    spark = ledger.sparkSession
    schema_rows = required_columns_rows(
        spark, {"accounts": register, "transactions": ledger, "fx_rates": fx})
    reg_rows = evaluate(register, register_checks(allowed_ratings, max_null_rate))
    led_rows = evaluate(with_reference_markers(ledger, register, fx, fx_small), ledger_checks(min_amount))
    return schema_rows.unionByName(reg_rows).unionByName(led_rows).orderBy("check_no")


def fx_currency_uniqueness(fx: DataFrame) -> DataFrame:
    """Optional check that the FX feed has one row per currency."""
    rows = evaluate(fx, [unique_check(0, "fx_rates.currency uniqueness", "currency")])
    return rows.drop("check_no")


def verdict(report: DataFrame) -> DataFrame:
    """One row: ``is_valid`` and the names of failed critical checks and warnings."""
    def names(severity: str) -> Column:
        picked = F.collect_list(F.when((F.col("severity") == severity) & ~F.col("passed"),
                                       F.struct("check_no", "name")))
        return F.transform(F.array_sort(picked), lambda s: s["name"])
    return report.agg(names(CRITICAL).alias("critical_failures"),
                      names(WARNING).alias("warnings")) \
        .select((F.size("critical_failures") == 0).alias("is_valid"),
                "critical_failures", "warnings")


def summary_text(report: DataFrame) -> DataFrame:
    """A PASS / FAIL (n rows) status per check and the overall verdict on every row."""
    status = (F.when(F.col("passed"), F.lit("PASS"))
              .when(F.col("failing_count").isNull(), F.lit("FAIL"))
              .otherwise(F.format_string("FAIL (%d rows)", F.col("failing_count"))))
    # The report has one row per check, so a global window over it is free.
    any_critical = F.max(F.when((F.col("severity") == CRITICAL) & ~F.col("passed"), 1)
                         .otherwise(0)).over(Window.partitionBy())
    verdict_text = F.when(any_critical == 1, F.lit("INVALID -- pipeline halted")) \
        .otherwise(F.lit("VALID -- pipeline may proceed"))
    return report.select("check_no", "name", "severity", status.alias("status"), "detail",
                         verdict_text.alias("verdict")).orderBy("check_no")


class ValidationFailed(RuntimeError):
    """Raised by the gate when a critical check fails."""

    def __init__(self, failed: list[str]):
        super().__init__("critical checks failed: " + ", ".join(failed))
        self.failed = failed


def gate(report: DataFrame) -> list[str]:
    """Collect the (ten-row) report and raise if any critical check failed.

    Returns the names of failed warnings, which never stop a run.
    """
    rows = report.select("check_no", "name", "severity", "passed").collect()
    rows.sort(key=lambda r: r.check_no)
    failed = [r.name for r in rows if r.severity == CRITICAL and not r.passed]
    if failed:
        raise ValidationFailed(failed)
    return [r.name for r in rows if r.severity == WARNING and not r.passed]
