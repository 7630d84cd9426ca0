"""Network load jobs: block decoding, the noon sample per day, daily and hourly load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.columns import day_of, hour_of
from flowlens.functions.stats import quantile
from flowlens.jobs import flows as flow_jobs
from flowlens.operators import asof, blocks
from flowlens.operators import series as S
from flowlens.sources import tables
from flowlens.session import checkpoint_root
from flowlens.sources.store import TableStore

DEFAULT_HOUR = 12


def trace_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every UTC date from the earliest to the latest day of trace block_time."""
    t = tables.traces(spark, data_dir)
    bounds = t.agg(F.min("block_time").alias("lo"), F.max("block_time").alias("hi"))
    return bounds.select(F.explode(F.sequence(F.to_date("lo"), F.to_date("hi"))).alias("day"))


def sample_blocks(calendar: DataFrame, block_times: DataFrame, hour: int = DEFAULT_HOUR) -> DataFrame:
    """Per calendar day, the latest block at or before hour:00 UTC (highest number on ties)."""
    out = asof.asof_daily(calendar, block_times, "unix_ts", "number", hour * 3600)
    return out.select("day", F.timestamp_seconds("anchor_s").alias("anchor_ts"),
                      F.col("number").alias("block_number"), F.col("unix_ts").alias("block_unix_ts"))


def noon_block_asof(spark: SparkSession, data_dir: str, hour: int = DEFAULT_HOUR) -> DataFrame:
    return sample_blocks(trace_calendar(spark, data_dir), tables.block_times(spark, data_dir), hour)


def block_metrics_all_df(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(metrics per valid block, block numbers without a valid response)."""
    decoded = blocks.decode_responses(tables.block_responses(spark, data_dir))
    valid = blocks.valid_block_metrics(decoded)
    metrics = blocks.with_block_time(valid, tables.block_times(spark, data_dir))
    rejected = (decoded.groupBy("requested_number")
                .agg(F.max(F.col("reason").isNull()).alias("_any_valid"),
                     F.array_sort(F.collect_set("reason")).alias("reasons"))
                .where(~F.col("_any_valid"))
                .select(F.col("requested_number").alias("number"), "reasons"))
    return metrics, rejected


def block_metrics_all(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Decode every landed block response; blocks with no valid response go to a rejects table."""
    store = store or TableStore.for_input(spark, data_dir)
    metrics, rejected = block_metrics_all_df(spark, data_dir)
    store.replace("block_metrics_rejects", rejected)
    return store.replace("block_metrics", metrics)


def block_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed block responses that cannot be decoded, with a reason."""
    return blocks.block_rejects(tables.block_responses(spark, data_dir))


def network_columns() -> list[Column]:
    """The network row of a day, from its sampled block and that block's metrics."""
    return [F.col("day"), F.col("block_number").alias("sample_block_number"),
            F.col("tx_count").alias("block_tx_count"), F.col("gas_used").alias("block_gas_used"),
            F.col("gas_limit").alias("block_gas_limit"), F.col("gas_used_ratio").alias("block_gas_used_ratio"),
            F.col("base_fee_gwei").alias("block_base_fee_gwei")]


def network_sample(calendar: DataFrame, block_times: DataFrame, responses: DataFrame,
                   hour: int = DEFAULT_HOUR) -> tuple[DataFrame, DataFrame]:
    """(network row per calendar day, rejected days with their block number).

    Only the responses of sampled blocks are read: their numbers, one per day,
    are a filter that reaches the scan.
    """
    checkpoint_root(calendar.sparkSession)
    # One row per day, read twice (the response filter and the final join):
    # checkpointed so the calendar - and the flows behind it - run once.
    sample = sample_blocks(calendar, block_times, hour).checkpoint()
    wanted = [r["block_number"] for r in sample.select("block_number").collect() if r["block_number"] is not None]
    decoded = blocks.decode_responses(responses.where(F.col("requested_number").isin(wanted)))
    metrics = blocks.valid_block_metrics(decoded)
    joined = sample.join(metrics, sample["block_number"] == metrics["number"], "left").checkpoint()
    good = joined.where(F.col("number").isNotNull()).select(*network_columns())
    bad = joined.where(F.col("number").isNull()).select("day", "block_number")
    return good, bad


def build_network_fact(spark: SparkSession, data_dir: str, calendar: DataFrame, store: TableStore,
                       hour: int = DEFAULT_HOUR, table: str = "fact_eth_network_sample") -> DataFrame:
    if calendar.isEmpty():
        raise RuntimeError("the flow calendar is empty: no day to sample")
    good, bad = network_sample(calendar, tables.block_times(spark, data_dir),
                               tables.block_responses(spark, data_dir), hour)
    out = store.replace(table, good)
    store.replace(table + "_rejects", bad)
    if out.isEmpty():
        raise RuntimeError("no sampled day has a decodable block")
    return out


def network_sample_daily(spark: SparkSession, data_dir: str, hour: int = DEFAULT_HOUR,
                         store: TableStore | None = None) -> DataFrame:
    """One sampled block per flow day (trailing-window flows), decoded into network metrics."""
    store = store or TableStore.for_input(spark, data_dir)
    calendar = flow_jobs.daily_flows_df(spark, data_dir).select("day")
    return build_network_fact(spark, data_dir, calendar, store, hour)


def network_daily_all_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily load over every decoded block.  A day holds a bounded number of
    blocks (about 7,200 on the chain), so its exact median is computed in place."""
    m, _ = block_metrics_all_df(spark, data_dir)
    return (m.withColumn("day", day_of("block_time")).groupBy("day").agg(
        F.count(F.lit(1)).alias("n_blocks"), F.sum("tx_count").alias("total_tx"),
        F.avg("base_fee_gwei").alias("mean_base_fee_gwei"), F.max("base_fee_gwei").alias("max_base_fee_gwei"),
        quantile("base_fee_gwei", 0.5).alias("p50_base_fee_gwei"),
        F.avg("gas_used_ratio").alias("mean_gas_used_ratio")))


def network_hourly_all_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    m, _ = block_metrics_all_df(spark, data_dir)
    return (m.withColumn("hour", hour_of("block_time")).groupBy("hour").agg(
        F.count(F.lit(1)).alias("n_blocks"), F.sum("tx_count").alias("total_tx"),
        F.avg("base_fee_gwei").alias("mean_base_fee_gwei"), F.avg("gas_used_ratio").alias("mean_gas_used_ratio")))


def fee_spike_all_blocks_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose all-block mean base fee exceeds 1.25x its 7-row mean (at least 3 rows)."""
    d = network_daily_all_blocks(spark, data_dir).select("day", "mean_base_fee_gwei")
    d = S.add_rolling_mean(d, "mean_base_fee_gwei", "baseline", 7, 3, count_rows=True)
    return S.add_spike(d, "mean_base_fee_gwei", "baseline", "fee_spike")


def calendar_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar day: flows present, an ether price present, a decodable noon block."""
    from flowlens.jobs import prices as price_jobs
    cal = trace_calendar(spark, data_dir)
    flows = flow_jobs.all_days_flows_df(spark, data_dir).select("day", F.lit(True).alias("has_flow"))
    price = (price_jobs.main_price(spark, data_dir).where(F.col("price_usd").isNotNull())
             .select("day", F.lit(True).alias("has_price")))
    sampled, _ = network_sample(cal, tables.block_times(spark, data_dir), tables.block_responses(spark, data_dir))
    net = sampled.select("day", F.lit(True).alias("has_network"))
    out = cal.join(flows, "day", "left").join(price, "day", "left").join(net, "day", "left")
    return out.select("day", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("has_flow", "has_price", "has_network")])
