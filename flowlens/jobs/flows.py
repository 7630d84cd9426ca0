"""Exchange flow jobs over traces and address labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.functions.columns import EXCHANGE_TERMS, eth_from_parts, hour_of, week_start, wei_high, wei_low
from flowlens.jobs.common import exchange_set, transfers
from flowlens.operators import labels as L
from flowlens.operators import transfers as X
from flowlens.sources import tables
from flowlens.sources.store import TableStore

DEFAULT_AS_OF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
DEFAULT_DAYS = 30

# Daily exchange flows over the trailing window ending 2026-01-01 00:00 UTC.
DAILY_EXCHANGE_FLOWS_SQL = """
WITH cex AS (
  SELECT DISTINCT lower(address) AS addr FROM address_labels
  WHERE address IS NOT NULL AND regexp_matches(lower(replace(name, chr(304), 'i' || chr(775))),
    'binance|kraken|coinbase|okx|kucoin|bybit|gate|huobi|htx|bitfinex|bitstamp|gemini|mexc')
),
t AS (
  SELECT DISTINCT tx_hash, trace_address, block_time, lower("from") AS f, lower("to") AS r,
         CAST(value AS DECIMAL(38,0)) AS wei
  FROM traces
  WHERE success AND "from" IS NOT NULL AND "to" IS NOT NULL
    AND regexp_full_match(value, '[0-9]{1,38}')
    AND block_time >= TIMESTAMPTZ '2025-12-02 00:00:00+00' AND block_time <= TIMESTAMPTZ '2026-01-01 00:00:00+00'
),
x AS (
  SELECT CAST(timezone('UTC', block_time) AS DATE) AS day,
         CASE WHEN r IN (SELECT addr FROM cex) THEN 'in' ELSE 'out' END AS dir, wei
  FROM t
  WHERE (r IN (SELECT addr FROM cex)) <> (f IN (SELECT addr FROM cex))
)
SELECT day,
       COALESCE(CAST(SUM(CASE WHEN dir = 'in' THEN wei END) AS DOUBLE), 0) / 1e18 AS eth_inflow,
       COALESCE(CAST(SUM(CASE WHEN dir = 'out' THEN wei END) AS DOUBLE), 0) / 1e18 AS eth_outflow,
       COALESCE(CAST(SUM(CASE WHEN dir = 'in' THEN wei END) AS DOUBLE), 0) / 1e18
     - COALESCE(CAST(SUM(CASE WHEN dir = 'out' THEN wei END) AS DOUBLE), 0) / 1e18 AS netflow_eth
FROM x GROUP BY day
"""


def window_bounds(as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS):
    return as_of - dt.timedelta(days=days), as_of


def daily_flows_df(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS,
                   terms=EXCHANGE_TERMS) -> DataFrame:
    """The trailing-window daily flows as a lazy DataFrame (no table written)."""
    start, end = window_bounds(as_of, days)
    return X.daily_flows(tables.traces(spark, data_dir), exchange_set(spark, data_dir, terms=terms), start, end)


def exchange_flows_daily(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS,
                         store: TableStore | None = None, terms=EXCHANGE_TERMS) -> DataFrame:
    """Daily ether inflow, outflow and netflow of exchanges over ``days`` days ending at ``as_of``.

    ``terms`` are the exchange names looked for in the labels.  Replaces the fact table ``fact_cex_eth_flows`` and returns it.
    """
    store = store or TableStore.for_input(spark, data_dir)
    return store.replace("fact_cex_eth_flows", daily_flows_df(spark, data_dir, as_of, days, terms))


def all_days_flows_df(spark: SparkSession, data_dir: str, terms=EXCHANGE_TERMS) -> DataFrame:
    """Daily flows over the whole trace history (no time window)."""
    return X.daily_flows(tables.traces(spark, data_dir), exchange_set(spark, data_dir, terms=terms))


def exchange_flows_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly exchange flows over the whole history; hours add up to their day."""
    t = transfers(spark, data_dir).withColumn("hour", hour_of("block_time"))
    return X.flows_by(t, "hour")


def exchange_flows_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly (Monday start) exchange flows with the number of active days."""
    t = transfers(spark, data_dir).withColumn("week_start", week_start("day"))
    grouped = t.groupBy("week_start").agg(*X.flow_sum_columns(), F.countDistinct("day").cast("int").alias("n_days"))
    return X.finish_flows(grouped, ["week_start", "n_days"]).select(
        "week_start", "eth_inflow", "eth_outflow", "netflow_eth", "n_days")


def flow_parts_by_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact sums of each day and exchange brand (brand of the exchange-side address), in whole ether and remainders."""
    brands = L.address_exchange(tables.address_labels(spark, data_dir))
    # summed per wallet first: a hot wallet meets its brand as one row a day
    per_wallet = transfers(spark, data_dir).groupBy("day", F.col("exchange_address").alias("address")).agg(*X.flow_sum_columns())
    parts = ["_in_hi", "_in_lo", "_out_hi", "_out_lo"]
    return per_wallet.join(brands, "address").groupBy("day", "exchange").agg(*[F.sum(c).alias(c) for c in parts])


def exchange_flows_by_exchange_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily flows per exchange brand."""
    return X.finish_flows(flow_parts_by_exchange(spark, data_dir), ["day", "exchange"])


def exchange_share_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each brand's share of the day's exchange inflow and outflow."""
    f = exchange_flows_by_exchange_daily(spark, data_dir)
    w = Window.partitionBy("day")
    return f.select(
        "day", "exchange",
        F.try_divide(F.col("eth_inflow"), F.when(F.sum("eth_inflow").over(w) != 0, F.sum("eth_inflow").over(w)))
        .alias("inflow_share"),
        F.try_divide(F.col("eth_outflow"), F.when(F.sum("eth_outflow").over(w) != 0, F.sum("eth_outflow").over(w)))
        .alias("outflow_share"),
    )


def exchange_internal_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily count and volume of transfers between two exchange wallets."""
    t = X.internal_transfers(tables.traces(spark, data_dir), exchange_set(spark, data_dir))
    return t.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_transfers"),
        eth_from_parts(F.sum(wei_high("value_wei")), F.sum(wei_low("value_wei"))).alias("eth_volume"),
    )


def exchange_wallet_flows_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily flows per exchange wallet.  The hot wallet is one of the group keys,
    but partial aggregation collapses its rows map-side before the shuffle."""
    t = transfers(spark, data_dir)
    grouped = t.groupBy("day", "exchange_address").agg(*X.flow_sum_columns(), F.count(F.lit(1)).alias("n_transfers"))
    flows = X.finish_flows(grouped, ["day", "exchange_address", "n_transfers"])
    return flows.select("day", "exchange_address", "eth_inflow", "eth_outflow", "netflow_eth", "n_transfers")


def exchange_transfers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every counted transfer into or out of an exchange wallet."""
    return transfers(spark, data_dir, keep_value_wei=False)


def exchange_reserve_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of daily netflow over the whole history."""
    f = all_days_flows_df(spark, data_dir)
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return f.select("day", "netflow_eth", F.sum("netflow_eth").over(w).alias("cumulative_netflow_eth"))
