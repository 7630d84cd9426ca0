"""Streaming jobs over landed traces, block responses and candle pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens import schemas
from flowlens.functions.columns import day_of
from flowlens.jobs.common import exchange_set
from flowlens.operators import blocks as B
from flowlens.operators import candles as C
from flowlens.operators import transfers as X
from flowlens.plans.backfill import SCHEMA as FLOWS_SCHEMA
from flowlens.session import new_run_id
from flowlens.sources import tables
from flowlens.sources.store import TableStore
from flowlens.streaming.common import read_stream, run_available, start, stream_id

TRACE_COLUMNS = ["block_time", "block_number", "tx_hash", "tx_index", "trace_address", "from", "to", "value",
                 "call_type", "success", "tx_success", "ingested_at"]


def trace_dedup_stream(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Forward each delivered trace once.

    Deduplication state is keyed by (tx_hash, trace_address) and kept for the
    life of the stream, because a repeat may arrive at any later point.  The Parquet file sink plus checkpoint make output exactly once.
    """
    store = store or TableStore.for_input(spark, data_dir)
    job = stream_id("trace_dedup_stream", data_dir, store.root)
    sink = f"{store.root}/streams/{job}"
    once = read_stream(spark, data_dir, "traces").dropDuplicates(["tx_hash", "trace_address"])
    run_available(start(once.writeStream.format("parquet").option("path", f"{sink}/traces"), sink))
    return spark.read.schema(schemas.TRACES).parquet(f"{sink}/traces").select(*TRACE_COLUMNS)


def exchange_flows_stream(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Daily exchange flows kept up to date from streamed traces, late rows included.

    Counted exchange transfers are deduplicated in state (only those: state
    holds exchange transfers, not every trace), then summed per day in state
    with exact decimal parts; each micro-batch's updated days are upserted into
    the flows table.  No watermark drops a late row: the per-day state is one
    row per day.
    """
    store = store or TableStore.for_input(spark, data_dir)
    job = stream_id("exchange_flows_stream", data_dir, store.root)
    table = f"streams/{job}/flows"
    cex = exchange_set(spark, data_dir)
    t = X.flag_exchange_endpoints(X.counted_candidates(read_stream(spark, data_dir, "traces")), cex)
    inbound = F.col("to_cex") & ~F.col("from_cex")
    outbound = F.col("from_cex") & ~F.col("to_cex")
    t = (t.where(inbound | outbound)
         .select("tx_hash", "trace_address", day_of("block_time").alias("day"),
                 F.when(inbound, F.lit("in")).otherwise(F.lit("out")).alias("direction"), "value_wei")
         .dropDuplicates(["tx_hash", "trace_address"]))
    daily = X.flows_by(t, "day")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        attempt = f"b{batch_id:08d}_{new_run_id()}"
        rows = batch.select(*FLOWS_SCHEMA.fieldNames()).cache()
        days = [r["day"].isoformat() for r in rows.select("day").collect()]
        if days:
            store.write_partitions(table, rows, "day", attempt)
            store.commit_partitions(table, days, attempt)
        rows.unpersist()

    run_available(start(daily.writeStream.outputMode("update").foreachBatch(upsert), f"{store.root}/streams/{job}"))
    return store.read_partitions(table, "day", FLOWS_SCHEMA)


def block_metrics_stream(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Decode block responses as they land; each block once, rejects to their own sink."""
    store = store or TableStore.for_input(spark, data_dir)
    job = stream_id("block_metrics_stream", data_dir, store.root)
    decoded = B.decode_responses(read_stream(spark, data_dir, "block_responses"))
    valid = (decoded.where(F.col("reason").isNull())
             .select(F.col("requested_number").alias("number"), *B.METRIC_COLUMNS)
             .dropDuplicates(["number"]))
    metrics = B.with_block_time(valid, tables.block_times(spark, data_dir))
    sink = f"{store.root}/streams/{job}/metrics"
    rejects_sink = f"{store.root}/streams/{job}/rejects"
    rejected = decoded.where(F.col("reason").isNotNull()).select("response_id", "requested_number", "reason")
    queries = [start(rows.writeStream.format("parquet").option("path", f"{folder}/rows"), folder)
               for rows, folder in ((metrics, sink), (rejected, rejects_sink))]
    for query in queries:
        run_available(query)
    return spark.read.parquet(f"{sink}/rows").select("number", "block_time", *B.METRIC_COLUMNS)


CLOSE_SCHEMA_COLUMNS = ["symbol", "day", "price_usd", "page_no", "fetched_at", "page_id", "position"]


def candle_close_upsert_stream(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Keep the daily close per (symbol, day) up to date as candle pages land.

    Each micro-batch's good pages are exploded; for every symbol they touch,
    the batch's candles and the symbol's current rows compete per day and
    the candle from the lowest page_no, then the earliest fetched_at, wins -
    whatever order the pages landed in.  Touched symbols are rewritten as a
    new committed partition; error pages go to a rejects folder.
    """
    from pyspark.sql import types as T
    store = store or TableStore.for_input(spark, data_dir)
    job = stream_id("candle_close_upsert_stream", data_dir, store.root)
    table = f"streams/{job}/closes"
    schema = T.StructType([
        T.StructField("symbol", T.StringType()), T.StructField("day", T.DateType()),
        T.StructField("price_usd", T.DoubleType()), T.StructField("page_no", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()), T.StructField("page_id", T.LongType()),
        T.StructField("position", T.IntegerType()),
    ])

    def merge(batch: DataFrame, batch_id: int) -> None:
        attempt = f"b{batch_id:08d}_{new_run_id()}"
        batch = batch.cache()
        # a batch that is tried again replaces its own rejects: readers take the latest attempt of each batch
        store.write_partitions(f"streams/{job}/rejects", C.page_rejects(batch).withColumn("batch", F.lit(batch_id)), "batch", attempt)
        store.commit_partitions(f"streams/{job}/rejects", [batch_id], attempt)
        new = C.explode_candles(batch).where(F.col("day").isNotNull()).select(
            "symbol", "day", F.col("close").alias("price_usd"), "page_no", "fetched_at", "page_id", "position")
        symbols = [r["symbol"] for r in new.select("symbol").distinct().collect()]
        if symbols:
            current = store.read_partitions(table, "symbol", schema).where(F.col("symbol").isin(symbols))
            order = F.struct("page_no", "fetched_at", "page_id", "position")
            best = (new.unionByName(current).groupBy("symbol", "day")
                    .agg(F.min(F.struct(order.alias("o"), F.col("price_usd").alias("p"))).alias("m"))
                    .select("symbol", "day", F.col("m.p").alias("price_usd"), "m.o.*"))
            store.write_partitions(table, best.select(*CLOSE_SCHEMA_COLUMNS), "symbol", attempt)
            store.commit_partitions(table, symbols, attempt)
        batch.unpersist()

    run_available(start(read_stream(spark, data_dir, "kline_pages").writeStream.foreachBatch(merge), f"{store.root}/streams/{job}"))
    return store.read_partitions(table, "symbol", schema).select("symbol", "day", "price_usd")
