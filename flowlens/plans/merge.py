"""Merge deliveries of traces into the daily flows table.

A delivery is the set of traces whose ``ingested_at`` falls on one UTC date.
Only deliveries that are new, or have grown since they were applied, are read:

1. their counted exchange transfers are reduced to one row each, and those that
   another applied delivery already holds are dropped;
2. the rest is stored per delivery, as are its exact sums per day;
3. a day's flows are the sum over all deliveries, a few small rows per day; days
   whose flows changed are written anew, and the others keep their rows.

The log of applied deliveries says how many traces each had, so a rerun applies
nothing twice and misses nothing that landed later on the same date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.functions.columns import EXCHANGE_TERMS, day_of
from flowlens.jobs.common import exchange_set
from flowlens.operators import transfers as X
from flowlens.plans.backfill import SCHEMA, delivered, set_fingerprint
from flowlens.session import new_run_id
from flowlens.sources import tables
from flowlens.sources.store import TableStore

TABLE = "exchange_flows_merged"
TRANSFERS = "exchange_flows_merged_transfers"
SUMS = "exchange_flows_merged_sums"

_PARTS = ["_in_hi", "_in_lo", "_out_hi", "_out_lo"]
_TRANSFERS = T.StructType([
    T.StructField("delivery", T.DateType()), T.StructField("day", T.DateType()), T.StructField("tx_hash", T.StringType()),
    T.StructField("trace_address", T.StringType()), T.StructField("direction", T.StringType()),
    T.StructField("value_wei", T.DecimalType(38, 0)),
])
_SUMS = T.StructType([T.StructField("delivery", T.DateType()), T.StructField("day", T.DateType()),
                      *[T.StructField(c, T.DecimalType(38, 0)) for c in _PARTS]])


def delivered_transfers(traces: DataFrame, cex: DataFrame, deliveries: list[dt.date]) -> DataFrame:
    """Counted exchange transfers of the given deliveries, once each, under the first of these that has it.

    The bounds on ``ingested_at``, in whose order traces are stored, reach the scan.
    """
    start = dt.datetime.combine(min(deliveries), dt.time(), dt.timezone.utc)
    end = dt.datetime.combine(max(deliveries) + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    new = (traces.where((F.col("ingested_at") >= F.lit(start)) & (F.col("ingested_at") < F.lit(end)))
           .withColumn("delivery", day_of("ingested_at")).where(F.col("delivery").isin(deliveries)))
    flagged = X.flag_exchange_endpoints(X.counted_candidates(new, extra=["delivery"]), cex)
    return (flagged.where(F.col("to_cex") != F.col("from_cex"))
            .groupBy(day_of("block_time").alias("day"), "tx_hash", "trace_address",
                     F.when(F.col("to_cex"), F.lit("in")).otherwise(F.lit("out")).alias("direction"), "value_wei")
            .agg(F.min("delivery").alias("delivery")).select(*_TRANSFERS.fieldNames()))


def exchange_flows_merge_upsert(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                                terms=EXCHANGE_TERMS) -> DataFrame:
    """Apply every delivery that is new or has grown; return the table."""
    store = store or TableStore.for_input(spark, data_dir)
    traces = tables.traces(spark, data_dir)
    cex = exchange_set(spark, data_dir, terms=terms)
    applied = {r["part"]: r["covers"] for r in store.committed_partitions(SUMS).collect()}
    covers = delivered(traces, "ingested_at", set_fingerprint(cex))
    pending = sorted(d for d in covers if applied.get(d.isoformat()) != covers[d])
    if pending:
        attempt = new_run_id()
        new = delivered_transfers(traces, cex, pending)
        known = store.read_partitions(TRANSFERS, "delivery", _TRANSFERS).where(~F.col("delivery").isin(pending))
        store.write_partitions(TRANSFERS, new.join(known, ["day", "tx_hash", "trace_address"], "left_anti"), "delivery", attempt)
        store.commit_partitions(TRANSFERS, pending, attempt)
        written = store.read_partitions(TRANSFERS, "delivery", _TRANSFERS).where(F.col("delivery").isin(pending))
        store.write_partitions(SUMS, written.groupBy("delivery", "day").agg(*X.flow_sum_columns()), "delivery", attempt)
        store.commit_partitions(SUMS, pending, attempt, covers)
    sums = store.read_partitions(SUMS, "delivery", _SUMS).groupBy("day").agg(*[F.sum(c).alias(c) for c in _PARTS])
    flows = X.finish_flows(sums, ["day"]).select(*SCHEMA.fieldNames())
    return write_changed_days(store, TABLE, flows, SCHEMA)


def write_changed_days(store: TableStore, name: str, rows: DataFrame, schema: T.StructType) -> DataFrame:
    """Bring a table with one row per day to ``rows``, writing only the days that differ; return the table."""
    table = store.read_partitions(name, "day", schema)
    changed = rows.exceptAll(table)
    gone = table.join(rows, "day", "left_anti")
    days = [r["day"] for r in changed.select("day").union(gone.select("day")).collect()]
    if days:
        attempt = new_run_id()
        store.write_partitions(name, changed, "day", attempt)
        store.commit_partitions(name, days, attempt)
    return store.read_partitions(name, "day", schema)
