"""Reference SQL (DuckDB dialect) that states what each exactly-defined report returns.

Each constant is a complete query over the three source tables registered as
views named ``account_register``, ``ledger_entries`` and ``fx_rates``.  They
are written for clarity, not speed: windows over whole accounts and
``NOT EXISTS`` subqueries spell the rules out directly.  The test suite runs
them in DuckDB and compares their rows with the Spark jobs.
"""

from __future__ import annotations

# Shared building blocks: the loaded ledger, the quarantine tagging, the fact
# table, the account summary with scores, and the structuring windows.
_BASE = """
WITH ledger AS (
    SELECT transaction_id, account_id, "timestamp",
           CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
           currency, transaction_type, counterparty_country, memo, received_at, ingest_seq
    FROM ledger_entries
),
early AS (
    SELECT l.*,
           CASE WHEN NOT EXISTS (SELECT 1 FROM account_register r
                                 WHERE r.account_id IS NOT DISTINCT FROM l.account_id)
                     THEN 'orphan_account_reference'
                WHEN NOT EXISTS (SELECT 1 FROM fx_rates f
                                 WHERE f.currency IS NOT DISTINCT FROM l.currency)
                     THEN 'unknown_currency'
                WHEN l.amount < 0.01 THEN 'non_positive_amount'
           END AS early_reason
    FROM ledger l
),
tagged AS (
    SELECT * EXCLUDE (early_reason, rn),
           COALESCE(early_reason,
                    CASE WHEN rn > 1 THEN 'duplicate_transaction_id' END) AS reason
    FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id, early_reason IS NULL
                                       ORDER BY ingest_seq) AS rn
          FROM early)
),
clean AS (
    SELECT * EXCLUDE (reason) FROM tagged WHERE reason IS NULL
),
fact0 AS (
    SELECT c.*, r.client_name, r.account_type, r.jurisdiction, r.risk_rating, r.kyc_status,
           f.usd_rate,
           CAST(round_even(c.amount * f.usd_rate * 100, 0) AS BIGINT) AS cents
    FROM clean c
    LEFT JOIN account_register r ON c.account_id IS NOT DISTINCT FROM r.account_id
    LEFT JOIN (SELECT currency, CASE WHEN isnan(usd_rate) THEN NULL ELSE usd_rate END AS usd_rate
               FROM fx_rates) f ON c.currency IS NOT DISTINCT FROM f.currency
),
fact AS (
    SELECT * EXCLUDE (cents), cents / 100.0 AS amount_usd, cents,
           COALESCE(cents / 100.0 >= 10000, false) AS is_large_transaction,
           COALESCE(counterparty_country IN ('KP', 'IR', 'SY', 'MM', 'AF'), false)
               AS is_high_risk_counterparty,
           COALESCE(jurisdiction IN ('KP', 'IR', 'SY', 'MM', 'AF'), false)
               AS is_high_risk_jurisdiction_account
    FROM fact0
),
usd AS (
    SELECT c.*, CAST(round_even(c.amount * f.usd_rate * 100, 0) AS BIGINT) AS cents
    FROM clean c
    LEFT JOIN (SELECT currency, CASE WHEN isnan(usd_rate) THEN NULL ELSE usd_rate END AS usd_rate
               FROM fx_rates) f ON c.currency IS NOT DISTINCT FROM f.currency
),
acct AS (
    SELECT account_id,
           count(transaction_id) AS transaction_count,
           sum(cents) AS usd_cents, count(cents) AS usd_count,
           max(cents) / 100.0 AS max_transaction_usd,
           CAST(count_if(cents >= 1000000) AS BIGINT) AS large_transaction_count,
           CAST(count_if(COALESCE(counterparty_country IN ('KP', 'IR', 'SY', 'MM', 'AF'), false)) AS BIGINT)
               AS high_risk_counterparty_count
    FROM usd WHERE account_id IS NOT NULL GROUP BY account_id
),
summary0 AS (
    SELECT a.account_id, r.client_name, r.account_type, r.jurisdiction, r.risk_rating, r.kyc_status,
           a.transaction_count,
           COALESCE(a.usd_cents, 0) / 100.0 AS total_volume_usd,
           round_even(a.usd_cents / a.usd_count, 0) / 100.0 AS avg_transaction_usd,
           a.max_transaction_usd, a.large_transaction_count, a.high_risk_counterparty_count
    FROM acct a JOIN account_register r ON a.account_id IS NOT DISTINCT FROM r.account_id
),
scores AS (
    SELECT *,
           CASE WHEN risk_rating = 'HIGH' THEN 3 ELSE 0 END AS rating_points,
           CASE WHEN large_transaction_count / greatest(transaction_count, 1) >= 0.15
                THEN 2 ELSE 0 END AS large_points,
           CASE WHEN high_risk_counterparty_count / greatest(transaction_count, 1) >= 0.15
                THEN 2 ELSE 0 END AS high_risk_points,
           CASE WHEN kyc_status IS NOT DISTINCT FROM 'VERIFIED' THEN 0 ELSE 1 END AS kyc_points,
           large_transaction_count / greatest(transaction_count, 1) AS large_rate,
           high_risk_counterparty_count / greatest(transaction_count, 1) AS high_risk_rate
    FROM summary0
),
summary AS (
    SELECT * EXCLUDE (rating_points, large_points, high_risk_points, kyc_points,
                      large_rate, high_risk_rate),
           CASE WHEN rating_points + large_points + high_risk_points + kyc_points <= 0 THEN 'LOW'
                WHEN rating_points + large_points + high_risk_points + kyc_points <= 2 THEN 'MEDIUM'
                ELSE 'HIGH' END AS compliance_priority
    FROM scores
),
windows AS (
    SELECT transaction_id, account_id, "timestamp", amount_usd,
           count(*) OVER w AS window_count,
           sum(cents) OVER w AS window_cents
    FROM fact
    WHERE amount_usd < 10000 AND "timestamp" IS NOT NULL AND account_id IS NOT NULL
    WINDOW w AS (PARTITION BY account_id ORDER BY epoch_us("timestamp")
                 RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)
),
hits AS (
    SELECT account_id, "timestamp" AS window_end, window_count AS transactions_in_window,
           window_cents / 100.0 AS total_amount_usd, transaction_id, window_cents
    FROM windows WHERE window_count >= 3
),
flags AS (
    SELECT account_id, window_end, transactions_in_window, total_amount_usd
    FROM hits
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY window_end) = 1
),
exposure AS (
    SELECT jurisdiction, count(DISTINCT account_id) AS account_count,
           sum(cents) / 100.0 AS total_volume_usd,
           CAST(count_if(is_large_transaction) AS BIGINT) AS large_transaction_count
    FROM fact GROUP BY jurisdiction
),
qlog AS (
    SELECT reason, count(*) AS "count" FROM tagged WHERE reason IS NOT NULL GROUP BY reason
)
"""

_LEDGER_COLS = ("transaction_id, account_id, \"timestamp\", amount, currency, transaction_type, "
                "counterparty_country, memo, received_at, ingest_seq")

_FACT_COLS = (_LEDGER_COLS + ", client_name, account_type, jurisdiction, risk_rating, kyc_status, "
              "usd_rate, amount_usd, is_large_transaction, is_high_risk_counterparty, "
              "is_high_risk_jurisdiction_account")

_SUMMARY_COLS = ("account_id, client_name, account_type, jurisdiction, risk_rating, kyc_status, "
                 "transaction_count, total_volume_usd, avg_transaction_usd, max_transaction_usd, "
                 "large_transaction_count, high_risk_counterparty_count, compliance_priority")

CLEAN_TRANSACTIONS_SQL = _BASE + f"SELECT {_LEDGER_COLS} FROM clean"

QUARANTINED_ROWS_SQL = _BASE + f"SELECT {_LEDGER_COLS}, reason FROM tagged WHERE reason IS NOT NULL"

QUARANTINE_LOG_SQL = _BASE + "SELECT reason, \"count\" FROM qlog"

ORPHAN_TRANSACTIONS_SQL = _BASE + f"""
SELECT {_LEDGER_COLS} FROM ledger l
WHERE NOT EXISTS (SELECT 1 FROM account_register r WHERE r.account_id IS NOT DISTINCT FROM l.account_id)
"""

UNKNOWN_CURRENCY_TRANSACTIONS_SQL = _BASE + f"""
SELECT {_LEDGER_COLS} FROM ledger l
WHERE NOT EXISTS (SELECT 1 FROM fx_rates f WHERE f.currency IS NOT DISTINCT FROM l.currency)
"""

FACT_TRANSACTIONS_SQL = _BASE + f"SELECT {_FACT_COLS} FROM fact"

FLAGGED_TRANSACTIONS_SQL = _BASE + f"""
SELECT {_FACT_COLS} FROM fact WHERE is_large_transaction OR is_high_risk_counterparty
"""

ACCOUNT_SUMMARY_SQL = _BASE + f"""
SELECT {_SUMMARY_COLS} FROM summary ORDER BY total_volume_usd DESC, account_id
"""

HIGH_PRIORITY_ACCOUNTS_SQL = _BASE + f"""
SELECT {_SUMMARY_COLS} FROM summary WHERE compliance_priority = 'HIGH'
ORDER BY total_volume_usd DESC, account_id
"""

PRIORITY_SCORES_SQL = _BASE + """
SELECT account_id, CAST(large_rate AS DOUBLE) AS large_rate, CAST(high_risk_rate AS DOUBLE) AS high_risk_rate,
       CAST(rating_points AS INTEGER) AS rating_points, CAST(large_points AS INTEGER) AS large_points,
       CAST(high_risk_points AS INTEGER) AS high_risk_points, CAST(kyc_points AS INTEGER) AS kyc_points,
       CAST(rating_points + large_points + high_risk_points + kyc_points AS INTEGER) AS compliance_score,
       CASE WHEN rating_points + large_points + high_risk_points + kyc_points <= 0 THEN 'LOW'
            WHEN rating_points + large_points + high_risk_points + kyc_points <= 2 THEN 'MEDIUM'
            ELSE 'HIGH' END AS compliance_priority
FROM scores
"""

PRIORITY_BAND_COUNTS_SQL = _BASE + """
SELECT compliance_priority, count(*) AS account_count,
       count(*) / (SELECT count(*) FROM summary) AS share
FROM summary GROUP BY compliance_priority
"""

PRIORITY_CUTOFF_SWEEP_SQL = _BASE + """
SELECT rate_cutoff,
       CASE WHEN pts <= 0 THEN 'LOW' WHEN pts <= 2 THEN 'MEDIUM' ELSE 'HIGH' END AS compliance_priority,
       count(*) AS account_count
FROM (SELECT c.rate_cutoff,
             rating_points + kyc_points
             + CASE WHEN large_transaction_count / greatest(transaction_count, 1) >= c.rate_cutoff
                    THEN 2 ELSE 0 END
             + CASE WHEN high_risk_counterparty_count / greatest(transaction_count, 1) >= c.rate_cutoff
                    THEN 2 ELSE 0 END AS pts
      FROM scores, (VALUES (0.05e0), (0.10e0), (0.15e0), (0.20e0), (0.25e0), (0.30e0)) c(rate_cutoff))
GROUP BY ALL
"""

TOP_ACCOUNTS_SQL = _BASE + """
SELECT account_id, client_name, risk_rating, total_volume_usd, compliance_priority
FROM summary ORDER BY total_volume_usd DESC, account_id LIMIT 5
"""

JURISDICTION_EXPOSURE_SQL = _BASE + """
SELECT jurisdiction, account_count, total_volume_usd, large_transaction_count
FROM exposure ORDER BY total_volume_usd DESC NULLS LAST, jurisdiction NULLS LAST
"""

HEADLINE_COUNTS_SQL = _BASE + """
SELECT (SELECT count(*) FROM account_register) AS accounts_reported,
       (SELECT count(*) FROM fact) AS transactions_compiled,
       (SELECT CAST(COALESCE(sum("count"), 0) AS BIGINT) FROM qlog) AS rows_quarantined,
       (SELECT count(*) FROM summary WHERE compliance_priority = 'HIGH') AS high_priority_accounts,
       (SELECT count(*) FROM flags) AS structuring_flags
"""

EXECUTIVE_KPIS_SQL = _BASE + """
SELECT (SELECT count(*) FROM account_register) AS accounts_reported,
       (SELECT count(*) FROM fact) AS transactions_compiled,
       (SELECT CAST(COALESCE(sum("count"), 0) AS BIGINT) FROM qlog) AS rows_quarantined,
       (SELECT count(*) FROM summary WHERE compliance_priority = 'HIGH') AS high_priority_accounts,
       (SELECT count(*) FROM flags) AS structuring_flags,
       (SELECT COALESCE(sum(cents), 0) / 100.0 FROM fact) AS total_volume_usd
"""

REVIEW_QUEUE_SQL = _BASE + """,
scored AS (
    SELECT account_id, total_volume_usd,
           CAST(rating_points + large_points + high_risk_points + kyc_points AS INTEGER) AS compliance_score
    FROM scores
),
best AS (
    SELECT account_id, max(compliance_score) AS compliance_score, max(total_volume_usd) AS total_volume_usd
    FROM scored GROUP BY account_id
)
SELECT b.account_id,
       CASE WHEN b.compliance_score <= 0 THEN 'LOW' WHEN b.compliance_score <= 2 THEN 'MEDIUM'
            ELSE 'HIGH' END AS compliance_priority,
       b.compliance_score, b.total_volume_usd, f.account_id IS NOT NULL AS structuring_flagged,
       f.window_end, f.transactions_in_window
FROM best b LEFT JOIN flags f ON f.account_id = b.account_id
WHERE b.compliance_score >= 3 OR f.account_id IS NOT NULL
"""

ROLLING_ACTIVITY_SQL = _BASE + """
SELECT transaction_id, account_id, "timestamp", amount_usd, window_count,
       window_cents / 100.0 AS window_total_usd
FROM windows
"""

STRUCTURING_HITS_SQL = _BASE + """
SELECT account_id, window_end, transactions_in_window, total_amount_usd, transaction_id FROM hits
"""

STRUCTURING_FLAGS_SQL = _BASE + """
SELECT account_id, window_end, transactions_in_window, total_amount_usd FROM flags
"""

STRUCTURING_FLAGS_TOTAL_RULE_SQL = _BASE + """
SELECT account_id, window_end, transactions_in_window, total_amount_usd
FROM hits WHERE window_cents >= 1000000
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY window_end) = 1
"""

STRUCTURING_THRESHOLD_SWEEP_SQL = _BASE + """,
cand AS (
    SELECT account_id, epoch_us("timestamp") AS t FROM fact
    WHERE amount_usd < 10000 AND "timestamp" IS NOT NULL AND account_id IS NOT NULL
),
counted AS (
    SELECT g.window_days, c.account_id,
           (SELECT count(*) FROM cand o
            WHERE o.account_id = c.account_id AND o.t <= c.t
              AND o.t > c.t - g.window_days * 86400000000) AS n
    FROM cand c, (VALUES (1), (2), (3), (7)) g(window_days)
)
SELECT CAST(window_days AS INTEGER) AS window_days, CAST(k.min_count AS INTEGER) AS min_count,
       count(DISTINCT CASE WHEN n >= k.min_count THEN account_id END) AS flagged_accounts,
       CAST(count_if(n >= k.min_count) AS BIGINT) AS hit_rows
FROM counted, (VALUES (3), (4), (5)) k(min_count)
GROUP BY ALL
"""


def _report_sql(ledger_relation: str) -> str:
    """The ten default checks over the register, ``ledger_relation`` and the FX feed."""
    return _BASE + """,
reg AS (
    SELECT count(*) AS n, count(DISTINCT struct_pack(account_id)) AS d,
           count_if(risk_rating IS NULL OR risk_rating NOT IN ('LOW', 'MEDIUM', 'HIGH')) AS bad_rating,
           count_if(kyc_status IS NULL) AS kyc_nulls
    FROM account_register
),
led AS (
    SELECT count(*) AS n, count(DISTINCT struct_pack(transaction_id)) AS d,
           count_if(NOT EXISTS (SELECT 1 FROM account_register r
                                WHERE r.account_id IS NOT DISTINCT FROM l.account_id)) AS orphans,
           count_if(NOT EXISTS (SELECT 1 FROM fx_rates f
                                WHERE f.currency IS NOT DISTINCT FROM l.currency)) AS unknown,
           count_if(amount < 0.01) AS low
    FROM """ + ledger_relation + """ l
),
report AS (
    SELECT 1 AS check_no, 'required_columns[accounts]' AS name, 'CRITICAL' AS severity, true AS passed,
           CAST(0 AS BIGINT) AS failing_count, 'all required columns present' AS detail,
           CAST(NULL AS DOUBLE) AS null_rate
    UNION ALL SELECT 2, 'required_columns[transactions]', 'CRITICAL', true, 0, 'all required columns present', NULL
    UNION ALL SELECT 3, 'required_columns[fx_rates]', 'CRITICAL', true, 0, 'all required columns present', NULL
    UNION ALL SELECT 4, 'accounts.account_id uniqueness', 'CRITICAL', n - d = 0, n - d,
                     printf('%d duplicate values in ''account_id''', n - d), NULL FROM reg
    UNION ALL SELECT 5, 'transactions.transaction_id uniqueness', 'CRITICAL', n - d = 0, n - d,
                     printf('%d duplicate values in ''transaction_id''', n - d), NULL FROM led
    UNION ALL SELECT 6, 'referential_integrity[transactions.account_id -> accounts.account_id]', 'CRITICAL',
                     orphans = 0, orphans, printf('%d transactions reference a nonexistent account_id', orphans),
                     NULL FROM led
    UNION ALL SELECT 7, 'referential_integrity[transactions.currency -> fx_rates.currency]', 'CRITICAL',
                     unknown = 0, unknown, printf('%d transactions use a currency with no FX rate on file', unknown),
                     NULL FROM led
    UNION ALL SELECT 8, 'range_check[transactions.amount]', 'CRITICAL', low = 0, low,
                     printf('%d transactions have amount < 0.01', low), NULL FROM led
    UNION ALL SELECT 9, 'accounts.risk_rating domain', 'CRITICAL', bad_rating = 0, bad_rating,
                     printf('%d rows have a ''risk_rating'' value outside [''LOW'', ''MEDIUM'', ''HIGH'']', bad_rating),
                     NULL FROM reg
    UNION ALL SELECT 10, 'accounts.kyc_status null rate', 'WARNING',
                     COALESCE(kyc_nulls / n <= 0.02, false), kyc_nulls,
                     printf('null rate %s (threshold 2.00%%)',
                            CASE WHEN n = 0 THEN 'nan%' ELSE printf('%.2f%%', 100.0 * kyc_nulls / n) END),
                     CASE WHEN n = 0 THEN NULL ELSE kyc_nulls / n END
              FROM reg
)
"""


_REPORT_COLS = "check_no, name, severity, passed, failing_count, detail"

VALIDATION_REPORT_SQL = _report_sql("ledger") + f"SELECT {_REPORT_COLS} FROM report ORDER BY check_no"

REVALIDATION_GATE_SQL = _report_sql("clean") + f"SELECT {_REPORT_COLS} FROM report ORDER BY check_no"

VALIDATION_VERDICT_SQL = _report_sql("ledger") + """
SELECT count_if(severity = 'CRITICAL' AND NOT passed) = 0 AS is_valid,
       COALESCE(list(name ORDER BY check_no) FILTER (WHERE severity = 'CRITICAL' AND NOT passed), [])
           AS critical_failures,
       COALESCE(list(name ORDER BY check_no) FILTER (WHERE severity = 'WARNING' AND NOT passed), [])
           AS warnings
FROM report
"""

VALIDATION_SUMMARY_TEXT_SQL = _report_sql("ledger") + """
SELECT check_no, name, severity,
       CASE WHEN passed THEN 'PASS' ELSE printf('FAIL (%d rows)', failing_count) END AS status,
       detail,
       CASE WHEN (SELECT count_if(severity = 'CRITICAL' AND NOT passed) FROM report) = 0
            THEN 'VALID -- pipeline may proceed' ELSE 'INVALID -- pipeline halted' END AS verdict
FROM report ORDER BY check_no
"""

CHECK_REQUIRED_COLUMNS_SQL = _report_sql("ledger") + f"SELECT {_REPORT_COLS} FROM report WHERE check_no <= 3"

CHECK_KEY_UNIQUENESS_SQL = _report_sql("ledger") + f"SELECT {_REPORT_COLS} FROM report WHERE check_no IN (4, 5)"

CHECK_ACCOUNT_REFS_SQL = _report_sql("ledger") + f"SELECT {_REPORT_COLS} FROM report WHERE check_no = 6"

CHECK_CURRENCY_REFS_SQL = _report_sql("ledger") + f"SELECT {_REPORT_COLS} FROM report WHERE check_no = 7"

CHECK_AMOUNT_RANGE_SQL = _report_sql("ledger") + f"SELECT {_REPORT_COLS} FROM report WHERE check_no = 8"

CHECK_RISK_RATING_DOMAIN_SQL = _report_sql("ledger") + f"SELECT {_REPORT_COLS} FROM report WHERE check_no = 9"

CHECK_KYC_NULL_RATE_SQL = (_report_sql("ledger")
                           + f"SELECT {_REPORT_COLS}, null_rate FROM report WHERE check_no = 10")

CHECK_FX_CURRENCY_UNIQUENESS_SQL = """
SELECT 'fx_rates.currency uniqueness' AS name, 'CRITICAL' AS severity,
       count(*) - count(DISTINCT struct_pack(currency)) = 0 AS passed,
       count(*) - count(DISTINCT struct_pack(currency)) AS failing_count,
       printf('%d duplicate values in ''currency''', count(*) - count(DISTINCT struct_pack(currency))) AS detail
FROM fx_rates
"""

LEDGER_LOAD_SQL = _BASE + f"SELECT {_LEDGER_COLS} FROM ledger"

REGISTER_LOAD_SQL = """
SELECT account_id, client_name, account_type, jurisdiction, risk_rating, onboarding_date, kyc_status
FROM account_register
"""

FACT_LOOKUP_BY_ACCOUNT_TIME_SQL = _BASE + f"""
SELECT {_FACT_COLS} FROM fact
WHERE account_id = 'ACC-100007'
  AND "timestamp" >= TIMESTAMP '2024-03-01 00:00:00' AND "timestamp" < TIMESTAMP '2024-04-01 00:00:00'
"""

WAREHOUSE_PUBLISH_SQL = _BASE + """
SELECT 'dim_accounts' AS table_name, (SELECT count(*) FROM account_register) AS row_count
UNION ALL SELECT 'fact_transactions', (SELECT count(*) FROM fact)
UNION ALL SELECT 'account_summary', (SELECT count(*) FROM summary)
UNION ALL SELECT 'structuring_flags', (SELECT count(*) FROM flags)
"""

REPORT_EXPORTS_SQL = _BASE + """
SELECT 'account_summary' AS export_name, (SELECT count(*) FROM summary) AS row_count
UNION ALL SELECT 'flagged_transactions',
                 (SELECT count(*) FROM fact WHERE is_large_transaction OR is_high_risk_counterparty)
UNION ALL SELECT 'jurisdiction_exposure', (SELECT count(*) FROM exposure)
UNION ALL SELECT 'structuring_flags', (SELECT count(*) FROM flags)
UNION ALL SELECT 'executive_kpis', 1
"""

RECONCILIATION_CONTROLS_SQL = _BASE + """,
v AS (
    SELECT (SELECT count(*) FROM ledger_entries) AS ledger_rows,
           (SELECT count(*) FROM clean) AS clean_rows,
           (SELECT count(*) FROM tagged WHERE reason IS NOT NULL) AS quarantined_rows,
           (SELECT count(*) FROM fact) AS fact_rows,
           (SELECT COALESCE(sum(cents), 0) FROM fact) AS fact_cents,
           (SELECT count_if(is_large_transaction) FROM fact) AS fact_large,
           (SELECT COALESCE(sum(transaction_count), 0) FROM summary) AS summary_count,
           (SELECT COALESCE(sum(CAST(round_even(total_volume_usd * 100, 0) AS BIGINT)), 0) FROM summary)
               AS summary_cents,
           (SELECT COALESCE(sum(CAST(round_even(total_volume_usd * 100, 0) AS BIGINT)), 0) FROM exposure)
               AS exposure_cents,
           (SELECT COALESCE(sum(large_transaction_count), 0) FROM exposure) AS exposure_large
)
SELECT 'ledger_split' AS control, CAST(ledger_rows AS DOUBLE) AS left_value,
       CAST(clean_rows + quarantined_rows AS DOUBLE) AS right_value,
       ledger_rows = clean_rows + quarantined_rows AS passed FROM v
UNION ALL SELECT 'fact_rows', fact_rows, clean_rows, fact_rows = clean_rows FROM v
UNION ALL SELECT 'summary_count', summary_count, fact_rows, summary_count = fact_rows FROM v
UNION ALL SELECT 'summary_volume', summary_cents / 100.0, fact_cents / 100.0, summary_cents = fact_cents FROM v
UNION ALL SELECT 'exposure_volume', exposure_cents / 100.0, fact_cents / 100.0, exposure_cents = fact_cents FROM v
UNION ALL SELECT 'exposure_large', exposure_large, fact_large, exposure_large = fact_large FROM v
"""

SOURCES_LOAD_OR_GENERATE_SQL = """
SELECT 'account_register' AS source, (SELECT count(*) FROM account_register) AS row_count, false AS generated
UNION ALL SELECT 'ledger_entries', (SELECT count(*) FROM ledger_entries), false
UNION ALL SELECT 'fx_rates', (SELECT count(*) FROM fx_rates), false
"""

QUARANTINE_TREND_SQL = _BASE + """
SELECT CAST(received_at AS DATE) AS delivery_date, reason, count(*) AS "rows"
FROM tagged WHERE reason IS NOT NULL
GROUP BY ALL ORDER BY delivery_date, reason
"""

STRUCTURING_BY_JURISDICTION_SQL = _BASE + """
SELECT s.jurisdiction, s.risk_rating, count(*) AS accounts,
       count(f.account_id) AS flagged_accounts,
       count(f.account_id) / count(*) AS flagged_share
FROM summary s LEFT JOIN flags f ON f.account_id = s.account_id
GROUP BY ALL
ORDER BY flagged_accounts DESC, s.jurisdiction NULLS LAST, s.risk_rating NULLS LAST
"""

# Payments in the window of at least one hit, with the start of the chain of windows they belong to.
_EVIDENCE = _BASE + """,
evidence AS (
    SELECT w.*, (SELECT min(epoch_us(h.window_end)) FROM hits h
                 WHERE h.account_id = w.account_id AND h.window_end >= w."timestamp") AS next_hit
    FROM windows w
    WHERE EXISTS (SELECT 1 FROM hits h WHERE h.account_id = w.account_id AND h.window_end >= w."timestamp"
                  AND epoch_us(h.window_end) - epoch_us(w."timestamp") < 86400000000)
)
"""

STRUCTURING_EPISODES_SQL = _EVIDENCE + """,
begun AS (
    SELECT *, CASE WHEN next_hit - lag(epoch_us("timestamp")) OVER (PARTITION BY account_id ORDER BY "timestamp") < 86400000000
                   THEN 0 ELSE 1 END AS begins
    FROM evidence
),
numbered AS (
    SELECT *, sum(begins) OVER (PARTITION BY account_id ORDER BY "timestamp") AS episode FROM begun
)
SELECT account_id, min("timestamp") AS episode_start, max("timestamp") AS episode_end, count(*) AS payment_count,
       CAST(sum(CAST(round_even(amount_usd * 100, 0) AS BIGINT)) AS BIGINT) / 100.0 AS total_amount_usd
FROM numbered GROUP BY account_id, episode
"""

CASE_FILES_SQL = _EVIDENCE + """,
queue AS (
    SELECT account_id, max(compliance_priority) AS compliance_priority FROM summary GROUP BY account_id
    HAVING max(compliance_priority) = 'HIGH' OR account_id IN (SELECT account_id FROM flags)
),
against AS (
    SELECT f.account_id, f.transaction_id, f."timestamp", f.amount_usd, f.counterparty_country, f.is_large_transaction,
           f.is_high_risk_counterparty, f.transaction_id IN (SELECT transaction_id FROM evidence) AS in_structuring_window
    FROM fact f
)
SELECT q.account_id, q.compliance_priority, a.transaction_id, a."timestamp", a.amount_usd, a.counterparty_country,
       a.is_large_transaction, a.is_high_risk_counterparty, a.in_structuring_window
FROM queue q LEFT JOIN against a ON a.account_id = q.account_id
     AND (a.is_large_transaction OR a.is_high_risk_counterparty OR a.in_structuring_window)
"""

PRIORITY_HISTORY_SQL = _BASE + """,
monthly AS (
    SELECT account_id, risk_rating, kyc_status, CAST(date_trunc('month', "timestamp") AS DATE) AS month, count(*) AS n,
           count_if(is_large_transaction) AS large, count_if(is_high_risk_counterparty) AS risky
    FROM fact WHERE "timestamp" IS NOT NULL AND account_id IS NOT NULL GROUP BY ALL
),
totals AS (
    SELECT account_id, risk_rating, kyc_status, month, CAST(sum(n) OVER w AS BIGINT) AS transaction_count,
           sum(large) OVER w AS large, sum(risky) OVER w AS risky
    FROM monthly WINDOW w AS (PARTITION BY account_id, risk_rating, kyc_status ORDER BY month)
),
scored AS (
    SELECT *, CAST((CASE WHEN risk_rating = 'HIGH' THEN 3 ELSE 0 END) + (CASE WHEN large / transaction_count >= 0.15 THEN 2 ELSE 0 END)
              + (CASE WHEN risky / transaction_count >= 0.15 THEN 2 ELSE 0 END)
              + (CASE WHEN kyc_status IS NOT DISTINCT FROM 'VERIFIED' THEN 0 ELSE 1 END) AS INTEGER) AS compliance_score
    FROM totals
),
banded AS (
    SELECT *, CASE WHEN compliance_score <= 0 THEN 'LOW' WHEN compliance_score <= 2 THEN 'MEDIUM' ELSE 'HIGH' END AS compliance_priority
    FROM scored
)
SELECT account_id, month, transaction_count, compliance_score, compliance_priority,
       lag(compliance_priority) OVER (PARTITION BY account_id, risk_rating, kyc_status ORDER BY month) AS previous_priority
FROM banded
QUALIFY previous_priority IS NULL OR previous_priority <> compliance_priority
"""


CLIENT_STRUCTURING_SQL = _BASE + """,
payments AS (
    SELECT trim(regexp_replace(lower(client_name), '\\s+', ' ', 'g')) AS client_name, account_id, "timestamp", cents
    FROM fact WHERE amount_usd < 10000 AND "timestamp" IS NOT NULL AND account_id IS NOT NULL AND trim(client_name) <> ''
),
per_account AS (
    SELECT e.client_name, e."timestamp" AS window_end, p.account_id, count(*) AS n, sum(p.cents) AS cents
    FROM (SELECT DISTINCT client_name, "timestamp" FROM payments) e JOIN payments p ON p.client_name = e.client_name
         AND p."timestamp" <= e."timestamp" AND p."timestamp" > e."timestamp" - INTERVAL 1 DAY
    GROUP BY ALL
)
SELECT client_name, window_end, count(*) AS account_count, CAST(sum(n) AS BIGINT) AS transactions_in_window,
       sum(cents) / 100.0 AS total_amount_usd
FROM per_account GROUP BY client_name, window_end HAVING sum(n) >= 3 AND max(n) < 3
QUALIFY row_number() OVER (PARTITION BY client_name ORDER BY window_end) = 1
"""

# Quarantines the ledger anew for each month, with the rows delivered before its close.
MONTH_CLOSE_RESTATEMENT_SQL = _BASE + """,
months AS (
    SELECT DISTINCT CAST(date_trunc('month', "timestamp") AS DATE) AS month FROM early WHERE "timestamp" IS NOT NULL
),
at_close AS (
    SELECT m.month, e.* FROM months m JOIN early e ON e.received_at < m.month + INTERVAL 1 MONTH
    WHERE e.early_reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY m.month, e.transaction_id ORDER BY e.ingest_seq) = 1
),
rows_of_both AS (
    SELECT true AS reported, account_id, currency, amount, month FROM at_close WHERE date_trunc('month', "timestamp") = month
    UNION ALL
    SELECT false, account_id, currency, amount, date_trunc('month', "timestamp") FROM clean WHERE "timestamp" IS NOT NULL
),
priced AS (
    SELECT b.*, r.jurisdiction, CAST(round_even(b.amount * CASE WHEN isnan(f.usd_rate) THEN NULL ELSE f.usd_rate END * 100, 0) AS BIGINT) AS cents
    FROM rows_of_both b LEFT JOIN account_register r ON b.account_id IS NOT DISTINCT FROM r.account_id
    LEFT JOIN fx_rates f ON b.currency IS NOT DISTINCT FROM f.currency
)
SELECT CAST(month AS DATE) AS month, jurisdiction,
       count_if(reported) AS reported_count, count_if(NOT reported) AS restated_count,
       COALESCE(sum(cents) FILTER (reported), 0) / 100.0 AS reported_volume_usd,
       COALESCE(sum(cents) FILTER (NOT reported), 0) / 100.0 AS restated_volume_usd,
       count_if(reported AND cents >= 1000000) AS reported_large_count,
       count_if(NOT reported AND cents >= 1000000) AS restated_large_count,
       count(DISTINCT account_id) FILTER (reported) AS reported_account_count,
       count(DISTINCT account_id) FILTER (NOT reported) AS restated_account_count
FROM priced GROUP BY ALL
"""


def _run_state(name: str, rows: str) -> str:
    """CTEs ``<name>_summary`` and ``<name>_flags``: the shared definitions over a ledger of ``rows`` only."""
    return (f"{name} AS MATERIALIZED (" + _BASE.replace("FROM ledger_entries", f"FROM ledger_entries WHERE {rows}")
            + "SELECT account_id, s.compliance_priority, s.total_volume_usd, f.account_id IS NOT NULL AS flagged "
              "FROM summary s LEFT JOIN flags f USING (account_id))")


RUN_CHANGES_SQL = ("WITH " + _run_state("before", "received_at < TIMESTAMP '2024-12-01 00:00:00'") + ", " + _run_state("after", "true") + """
SELECT account_id, b.compliance_priority AS priority_before, a.compliance_priority AS priority_after,
       COALESCE(b.flagged, false) AS flagged_before, COALESCE(a.flagged, false) AS flagged_after,
       b.total_volume_usd AS volume_before_usd, a.total_volume_usd AS volume_after_usd
FROM before b FULL JOIN after a USING (account_id)
WHERE b.compliance_priority IS DISTINCT FROM a.compliance_priority OR COALESCE(b.flagged, false) <> COALESCE(a.flagged, false)
""")

QUARANTINE_REPAIR_SQL = _BASE + """,
bad AS (SELECT *, row_number() OVER () AS rid FROM tagged WHERE reason IS NOT NULL),
repaired AS (
    SELECT b.*,
           CASE WHEN account_id NOT IN (SELECT account_id FROM account_register WHERE account_id IS NOT NULL)
                 AND upper(trim(account_id, ' ')) IN (SELECT account_id FROM account_register)
                THEN upper(trim(account_id, ' ')) ELSE account_id END AS repaired_account_id,
           CASE WHEN currency NOT IN (SELECT currency FROM fx_rates WHERE currency IS NOT NULL)
                 AND upper(trim(currency, ' ')) IN (SELECT currency FROM fx_rates)
                THEN upper(trim(currency, ' ')) ELSE currency END AS repaired_currency
    FROM bad b
),
judged AS (
    SELECT *, CASE WHEN NOT EXISTS (SELECT 1 FROM account_register r WHERE r.account_id IS NOT DISTINCT FROM repaired_account_id)
                        THEN 'orphan_account_reference'
                   WHEN NOT EXISTS (SELECT 1 FROM fx_rates f WHERE f.currency IS NOT DISTINCT FROM repaired_currency) THEN 'unknown_currency'
                   WHEN amount < 0.01 THEN 'non_positive_amount' END AS early
    FROM repaired
)
SELECT transaction_id, ingest_seq, account_id, currency, repaired_account_id, repaired_currency, reason,
       COALESCE(early, CASE WHEN transaction_id IN (SELECT transaction_id FROM clean)
                              OR row_number() OVER (PARTITION BY transaction_id, early IS NULL ORDER BY ingest_seq, rid) > 1
                            THEN 'duplicate_transaction_id' END) AS remaining_reason
FROM judged
"""

MISSING_TRANSACTIONS_SQL = """
WITH numbers AS (
    SELECT CAST(substr(transaction_id, 5) AS BIGINT) AS number, min("timestamp") AS earliest, max("timestamp") AS latest
    FROM ledger_entries WHERE regexp_full_match(transaction_id, 'TXN-[0-9]{1,18}') GROUP BY 1
),
steps AS (
    SELECT *, lead(number) OVER w AS next, lead(latest) OVER w AS until FROM numbers WINDOW w AS (ORDER BY number)
)
SELECT number + 1 AS first_missing, next - 1 AS last_missing, next - number - 1 AS missing_count,
       earliest AS search_from, until AS search_to
FROM steps WHERE next > number + 1
"""

SOURCE_QUARANTINE_RUN_SQL = """
WITH good_register AS (
    SELECT * FROM (SELECT DISTINCT * FROM account_register WHERE risk_rating IN ('LOW', 'MEDIUM', 'HIGH'))
    QUALIFY count(*) OVER (PARTITION BY account_id) = 1
),
good_fx AS (
    SELECT * FROM (SELECT DISTINCT * FROM fx_rates) QUALIFY count(*) OVER (PARTITION BY currency) = 1
),
""" + _BASE.replace("\nWITH ", "", 1).replace("account_register", "good_register").replace("fx_rates", "good_fx") + f"SELECT {_SUMMARY_COLS} FROM summary"
