"""Keep the analysis table of the whole history current as its inputs are delivered.

Traces are merged into the daily flows by ``merge``.  Block responses and candle
pages are handled alike: each UTC date of ``fetched_at`` is a delivery, and only
deliveries that are new or have grown are read.  Of their large bodies a few
numbers per block and candle are stored.  From these and the flows the analysis
rows are made anew, one per day, so that a late block or a revised price reaches
every return, volatility and fee spike that depends on it; of the stored table
only the days that differ are written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens import schemas
from flowlens.functions.columns import day_of
from flowlens.jobs import network, prices
from flowlens.operators import blocks, candles
from flowlens.plans import merge, warehouse
from flowlens.session import checkpoint_root, new_run_id
from flowlens.sources import tables
from flowlens.sources.store import TableStore

TABLE = "liquidity_analysis_current"
BLOCKS, CANDLES = "liquidity_refresh_blocks", "liquidity_refresh_candles"


def apply_deliveries(store: TableStore, name: str, source: DataFrame, reduce: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Store ``reduce`` of each delivery of ``source`` that is new or has grown; return those of all deliveries.

    ``reduce`` keeps ``fetched_at``.  A stop before the record leaves the delivery to the next run.
    """
    applied = {r["part"]: r["covers"] for r in store.committed_partitions(name).collect()}
    landed = {r["d"]: f"{r['count']} rows" for r in source.groupBy(day_of("fetched_at").alias("d")).count().collect()}
    pending = sorted(d for d in landed if applied.get(d.isoformat()) != landed[d])
    if pending:
        start = dt.datetime.combine(pending[0], dt.time(), dt.timezone.utc)
        end = dt.datetime.combine(pending[-1] + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
        new = source.where((F.col("fetched_at") >= F.lit(start)) & (F.col("fetched_at") < F.lit(end))
                           & day_of("fetched_at").isin(pending))
        attempt = new_run_id()
        store.write_partitions(name, reduce(new).withColumn("delivery", day_of("fetched_at")), "delivery", attempt)
        store.commit_partitions(name, pending, attempt, landed)
    schema = T.StructType([*reduce(source).schema.fields, T.StructField("delivery", T.DateType())])
    return store.read_partitions(name, "delivery", schema)


def liquidity_incremental_refresh(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Apply everything delivered since the last run and return the analysis table.

    Days whose prices or blocks have not arrived yet have NULL there.  A run
    without new deliveries changes nothing.
    """
    store = store or TableStore.for_input(spark, data_dir)
    checkpoint_root(spark)
    flows = merge.exchange_flows_merge_upsert(spark, data_dir, store)
    decoded = apply_deliveries(store, BLOCKS, tables.block_responses(spark, data_dir),
                               lambda rows: blocks.decode_responses(rows).where("reason is null"))
    closes = apply_deliveries(store, CANDLES, tables.kline_pages(spark, data_dir).where(F.col("symbol") == prices.MAIN_SYMBOL),
                              candles.explode_candles)
    sample = network.sample_blocks(flows.select("day"), tables.block_times(spark, data_dir))
    metrics = blocks.valid_block_metrics(decoded)
    sampled = sample.join(metrics, sample["block_number"] == metrics["number"]).select(*network.network_columns())
    view = spark.sql(warehouse.VIEW_SQL, flows=flows, network=sampled, price=prices.price_series(closes))
    # one row per day, compared with the stored table and then written
    current = warehouse.add_features(view).checkpoint()
    return merge.write_changed_days(store, TABLE, current, current.schema).select(*schemas.ANALYSIS_COLUMNS)
