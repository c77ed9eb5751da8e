"""Declared schemas of the three sources and the reporting tables.

Every column is nullable so that bad data reaches the checks instead of
failing the read.  ``REQUIRED`` lists the columns later steps cannot do
without; the schema check reports any that are absent.
"""

from __future__ import annotations

from pyspark.sql import types as T

REGISTER_SCHEMA = T.StructType([
    T.StructField("account_id", T.StringType()),
    T.StructField("client_name", T.StringType()),
    T.StructField("account_type", T.StringType()),
    T.StructField("jurisdiction", T.StringType()),
    T.StructField("risk_rating", T.StringType()),
    T.StructField("onboarding_date", T.DateType()),
    T.StructField("kyc_status", T.StringType()),
])

LEDGER_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("counterparty_country", T.StringType()),
    T.StructField("memo", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("ingest_seq", T.LongType()),
])

FX_SCHEMA = T.StructType([
    T.StructField("currency", T.StringType()),
    T.StructField("usd_rate", T.DoubleType()),
    T.StructField("as_of_date", T.DateType()),
])

# Columns of a generated ledger (the synthetic source has no memo or delivery data).
GENERATED_LEDGER_SCHEMA = T.StructType(LEDGER_SCHEMA.fields[:7])

# Required columns per source, in the order the schema check reports them.
REQUIRED = {
    "accounts": ["account_id", "client_name", "risk_rating", "jurisdiction"],
    "transactions": ["transaction_id", "account_id", "amount", "currency", "timestamp"],
    "fx_rates": ["currency", "usd_rate"],
}

LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]
REGISTER_COLUMNS = [f.name for f in REGISTER_SCHEMA.fields]

# Register attributes carried onto each fact row.
ACCOUNT_CONTEXT = ["client_name", "account_type", "jurisdiction", "risk_rating", "kyc_status"]

FACT_SCHEMA = T.StructType(LEDGER_SCHEMA.fields + [
    T.StructField("client_name", T.StringType()),
    T.StructField("account_type", T.StringType()),
    T.StructField("jurisdiction", T.StringType()),
    T.StructField("risk_rating", T.StringType()),
    T.StructField("kyc_status", T.StringType()),
    T.StructField("usd_rate", T.DoubleType()),
    T.StructField("amount_usd", T.DoubleType()),
    T.StructField("is_large_transaction", T.BooleanType()),
    T.StructField("is_high_risk_counterparty", T.BooleanType()),
    T.StructField("is_high_risk_jurisdiction_account", T.BooleanType()),
])
FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]

SUMMARY_SCHEMA = T.StructType([
    T.StructField("account_id", T.StringType()),
    T.StructField("client_name", T.StringType()),
    T.StructField("account_type", T.StringType()),
    T.StructField("jurisdiction", T.StringType()),
    T.StructField("risk_rating", T.StringType()),
    T.StructField("kyc_status", T.StringType()),
    T.StructField("transaction_count", T.LongType()),
    T.StructField("total_volume_usd", T.DoubleType()),
    T.StructField("avg_transaction_usd", T.DoubleType()),
    T.StructField("max_transaction_usd", T.DoubleType()),
    T.StructField("large_transaction_count", T.LongType()),
    T.StructField("high_risk_counterparty_count", T.LongType()),
    T.StructField("compliance_priority", T.StringType()),
])

FLAGS_SCHEMA = T.StructType([
    T.StructField("account_id", T.StringType()),
    T.StructField("window_end", T.TimestampNTZType()),
    T.StructField("transactions_in_window", T.LongType()),
    T.StructField("total_amount_usd", T.DoubleType()),
])

EXPOSURE_SCHEMA = T.StructType([
    T.StructField("jurisdiction", T.StringType()),
    T.StructField("account_count", T.LongType()),
    T.StructField("total_volume_usd", T.DoubleType()),
    T.StructField("large_transaction_count", T.LongType()),
])

REPORT_SCHEMA = T.StructType([
    T.StructField("check_no", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("passed", T.BooleanType()),
    T.StructField("failing_count", T.LongType()),
    T.StructField("detail", T.StringType()),
])

HEADLINE_SCHEMA = T.StructType([
    T.StructField("accounts_reported", T.LongType()),
    T.StructField("transactions_compiled", T.LongType()),
    T.StructField("rows_quarantined", T.LongType()),
    T.StructField("high_priority_accounts", T.LongType()),
    T.StructField("structuring_flags", T.LongType()),
])
