"""Trace ingestion and data-quality jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.columns import day_of, is_wei_text, normalize_address, wei_value
from flowlens.sources import tables
from flowlens.sources.store import TableStore

CLEAN_COLUMNS = ["tx_hash", "trace_address", "block_number", "block_time", "day", "from_address",
                 "to_address", "value_wei", "value_ok", "call_type", "success", "tx_success"]


def clean_with_raw_value(traces: DataFrame) -> DataFrame:
    """Typed traces, one row per (tx_hash, trace_address), keeping the raw value text.

    Copies of a trace are equal rows, so a distinct over whole rows drops them,
    at the full width of the shuffle.
    """
    return traces.select(
        "tx_hash", "trace_address", "block_number", "block_time", day_of("block_time").alias("day"),
        normalize_address("from").alias("from_address"), normalize_address("to").alias("to_address"),
        wei_value("value").alias("value_wei"), "call_type", "success", "tx_success", F.col("value").alias("raw_value"),
    ).distinct().withColumn("value_ok", F.col("value_wei").isNotNull())


def trace_ingest_clean(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Clean, typed, deduplicated traces written partitioned by day; traces with a
    bad value also go to a quarantine table with their raw text."""
    store = store or TableStore.for_input(spark, data_dir)
    clean = clean_with_raw_value(tables.traces(spark, data_dir))
    store.replace("traces_quarantine",
                  clean.where(~F.col("value_ok")).select("tx_hash", "trace_address", "day", "raw_value"))
    # by day for the write, but a large day is split over as many tasks as its size asks for
    out = store.replace("traces_clean", clean.select(*CLEAN_COLUMNS).hint("rebalance", "day"), partition_by="day")
    return out.select(*CLEAN_COLUMNS)


def trace_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: delivered rows, distinct traces, repeats and per-trace quality counts."""
    t = tables.traces(spark, data_dir)
    per_trace = t.groupBy(day_of("block_time").alias("day"), "tx_hash", "trace_address").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(~is_wei_text("value")).alias("bad_value"),
        F.max(F.col("to").isNull()).alias("null_to"),
        F.max(~F.coalesce(F.col("success"), F.lit(False))).alias("failed"),
        F.max(F.col("from").rlike("[A-Z]") | F.coalesce(F.col("to").rlike("[A-Z]"), F.lit(False))).alias("mixed"),
    )

    def n(c):
        return F.sum(F.col(c).cast("int")).cast("bigint")

    return per_trace.groupBy("day").agg(
        F.sum("copies").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_traces"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("n_repeats"),
        n("bad_value").alias("n_bad_value"), n("null_to").alias("n_null_to"),
        n("failed").alias("n_failed"), n("mixed").alias("n_mixed_case"),
    )


def late_trace_report(spark: SparkSession, data_dir: str, late_after_s: int = 3600) -> DataFrame:
    """Per day: distinct traces, those arriving more than ``late_after_s`` after
    their block, and the greatest delay in whole seconds."""
    t = tables.traces(spark, data_dir)
    arrivals = t.groupBy(day_of("block_time").alias("day"), "tx_hash", "trace_address", "block_time") \
        .agg(F.min("ingested_at").alias("arrival"))
    delay_us = F.unix_micros("arrival") - F.unix_micros("block_time")
    return arrivals.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_traces"),
        F.sum(F.when(delay_us > late_after_s * 1_000_000, 1).otherwise(0)).cast("bigint").alias("n_late"),
        F.floor(F.max(delay_us) / F.lit(1_000_000)).cast("bigint").alias("max_delay_s"),
    )
