"""Declared schemas of the raw input tables.

Readers never infer types: a column that is missing or has another type fails
the read up front instead of surfacing as a wrong answer later.
"""

from __future__ import annotations

from pyspark.sql import types as T

TRACES = T.StructType([
    T.StructField("block_time", T.TimestampType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("tx_hash", T.StringType()),
    T.StructField("tx_index", T.IntegerType()),
    T.StructField("trace_address", T.StringType()),
    T.StructField("from", T.StringType()),
    T.StructField("to", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("call_type", T.StringType()),
    T.StructField("success", T.BooleanType()),
    T.StructField("tx_success", T.BooleanType()),
    T.StructField("ingested_at", T.TimestampType()),
])

ADDRESS_LABELS = T.StructType([
    T.StructField("address", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("chain", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])

BLOCK_TIMES = T.StructType([
    T.StructField("number", T.LongType()),
    T.StructField("unix_ts", T.LongType()),
    T.StructField("hash", T.StringType()),
])

BLOCK_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("requested_number", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

KLINE_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("interval", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("request_limit", T.IntegerType()),
    T.StructField("end_time_ms", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

QUERY_EXECUTIONS = T.StructType([
    T.StructField("execution_id", T.StringType()),
    T.StructField("query_id", T.LongType()),
    T.StructField("state", T.StringType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("ended_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

CHAIN_TRACES = T.StructType([
    T.StructField("chain", T.StringType()),
    T.StructField("block_time", T.TimestampType()),
    T.StructField("tx_hash", T.StringType()),
    T.StructField("trace_address", T.StringType()),
    T.StructField("from", T.StringType()),
    T.StructField("to", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("success", T.BooleanType()),
    T.StructField("ingested_at", T.TimestampType()),
])

RAW_TABLES = {
    "traces": TRACES,
    "chain_traces": CHAIN_TRACES,
    "address_labels": ADDRESS_LABELS,
    "block_times": BLOCK_TIMES,
    "block_responses": BLOCK_RESPONSES,
    "kline_pages": KLINE_PAGES,
    "query_executions": QUERY_EXECUTIONS,
}

# Output schemas of the daily fact tables and the analysis table, in column order.
FLOWS_COLUMNS = ["day", "eth_inflow", "eth_outflow", "netflow_eth"]
PRICE_COLUMNS = ["day", "price_usd", "daily_return", "rolling_vol_7d"]
NETWORK_COLUMNS = [
    "day", "sample_block_number", "block_tx_count", "block_gas_used", "block_gas_limit",
    "block_gas_used_ratio", "block_base_fee_gwei",
]
VIEW_COLUMNS = FLOWS_COLUMNS + [
    "sample_block_number", "block_tx_count", "block_gas_used_ratio", "block_base_fee_gwei",
    "price_usd", "daily_return", "rolling_vol_7d",
]
ANALYSIS_COLUMNS = VIEW_COLUMNS + ["next_day_return", "fee_spike"]
