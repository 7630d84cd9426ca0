"""Exchange flows and the ether price: stress windows, lead and lag, and an out-of-sample test of forecasts.

All of it works on tables with one row per day (and exchange), which the
calendar bounds however many transfers there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.functions.columns import eth_from_parts, wei_high, wei_low
from flowlens.functions.stats import pearson
from flowlens.jobs import flows as flow_jobs
from flowlens.jobs import prices
from flowlens.plans import warehouse
from flowlens.session import checkpoint_root

FORECAST_FEATURES = ["netflow_eth", "daily_return", "block_base_fee_gwei", "block_tx_count", "block_gas_used_ratio"]


def exchange_liquidity_stress(spark: SparkSession, data_dir: str, horizons=(1, 7, 30)) -> DataFrame:
    """The worst net outflow of each exchange, and of 'all' together, over any ``horizons`` days in a row.

    Days without a transfer count as 0.  Windows lie inside the days that have
    flows at all and are compared by exact amounts, the earliest winning a tie.
    The price change runs from the day before the window to its last day.
    """
    checkpoint_root(spark)
    zero = F.lit(0).cast("decimal(38,0)")
    net = [(F.coalesce(f"_out_{part}", zero) - F.coalesce(f"_in_{part}", zero)).alias(part) for part in ("hi", "lo")]
    daily = (flow_jobs.flow_parts_by_exchange(spark, data_dir)
             .select("day", F.explode(F.array("exchange", F.lit("all"))).alias("exchange"), *net)
             .groupBy("exchange", "day").agg(F.sum("hi").alias("hi"), F.sum("lo").alias("lo")).checkpoint())
    everything = Window.partitionBy()
    calendar = (daily.groupBy("exchange").agg(F.min("day").alias("low"), F.max("day").alias("high"))
                .select("exchange", F.min("low").over(everything).alias("first_day"), F.max("high").over(everything).alias("last_day"))
                .withColumn("day", F.explode(F.sequence("first_day", "last_day"))))
    filled = calendar.join(daily, ["exchange", "day"], "left")

    def window_sum(days: int):
        """The window that ends on the row's day, ordered by amount and then by the earlier day."""
        rows = Window.partitionBy("exchange").orderBy("day").rowsBetween(1 - days, 0)
        high, low = (F.coalesce(F.sum(part).over(rows), zero).cast("decimal(38,0)") for part in ("hi", "lo"))
        complete = F.datediff("day", "first_day") + 1 >= days
        return F.when(complete, F.struct(
            F.lit(days).alias("horizon_days"), (high + wei_high(low)).cast("decimal(38,0)").alias("whole"),
            wei_low(low).alias("rest"), (-F.unix_date("day")).alias("earlier"), F.col("day").alias("end_day")))

    sums = filled.select("exchange", F.array(*[window_sum(h) for h in dict.fromkeys(horizons)]).alias("sums"))
    worst = (sums.select("exchange", F.explode(F.array_compact("sums")).alias("w"))
             .groupBy("exchange", "w.horizon_days").agg(F.max("w").alias("w"))
             .select("exchange", "horizon_days", eth_from_parts("w.whole", "w.rest").alias("net_outflow_eth"),
                     F.date_sub("w.end_day", F.col("horizon_days") - 1).alias("start_day"), "w.end_day"))
    price = prices.main_price(spark, data_dir).select("day", "price_usd").checkpoint()
    before = price.select(F.date_add("day", 1).alias("start_day"), F.col("price_usd").alias("_before"))
    after = price.select(F.col("day").alias("end_day"), F.col("price_usd").alias("_after"))
    return (worst.join(before, "start_day", "left").join(after, "end_day", "left")
            .select("exchange", "horizon_days", "net_outflow_eth", "start_day", "end_day",
                    (F.try_divide("_after", "_before") - 1).alias("price_change")))


def netflow_price_lead_lag_daily(spark: SparkSession, data_dir: str, window_days: int = 90, max_lag: int = 5) -> DataFrame:
    """Correlation of netflow with price changes ``lag`` days later, over the ``window_days`` up to each day.

    At a positive lag the flow comes first.  No row uses a later day than its
    own: a pair counts from its later day on, for as long as its earlier day is
    inside the window.
    """
    checkpoint_root(spark)
    flows = flow_jobs.all_days_flows_df(spark, data_dir).select("day", "netflow_eth").checkpoint()
    returns = prices.main_price(spark, data_dir).select(F.col("day").alias("return_day"), "daily_return")
    lags = F.explode(F.sequence(F.lit(-max_lag), F.lit(max_lag))).alias("lag")
    pairs = (flows.select(F.col("day").alias("flow_day"), "netflow_eth", lags)
             .withColumn("return_day", F.date_add("flow_day", F.col("lag"))).join(returns, "return_day")
             .where("netflow_eth is not null and daily_return is not null")
             .withColumn("first", F.greatest("flow_day", "return_day"))
             .withColumn("last", F.date_add(F.least("flow_day", "return_day"), window_days - 1)).where("first <= last"))
    found = (pairs.select("lag", "netflow_eth", "daily_return", F.explode(F.sequence("first", "last")).alias("day"))
             .groupBy("day", "lag").agg(pearson("netflow_eth", "daily_return", 3).alias("corr"), F.count(F.lit(1)).alias("n_pairs")))
    return (flows.select("day", lags).join(found, ["day", "lag"], "left")
            .select("day", "lag", "corr", F.coalesce("n_pairs", F.lit(0)).cast("long").alias("n_pairs")))


def least_squares_forecast(features: np.ndarray, target: np.ndarray, row: np.ndarray) -> float | None:
    """Fit ``target`` on ``features`` with an intercept and apply the fit to ``row``; None if the fit is not unique.

    Features are centred and brought to one length first, so their units do not matter.
    """
    if len(target) <= features.shape[1] or (np.ptp(features, axis=0) == 0).any():
        return None
    centre = features.mean(axis=0)
    length = np.linalg.norm(features - centre, axis=0)
    slopes, _, rank, _ = np.linalg.lstsq((features - centre) / length, target - target.mean(), rcond=1e-10)
    return float(target.mean() + ((row - centre) / length) @ slopes) if rank == features.shape[1] else None


def next_day_return_backtest(spark: SparkSession, data_dir: str, min_rows: int = 30, built: DataFrame | None = None) -> DataFrame:
    """Forecast each next day's ether return from flows and network load, learning from earlier days only.

    ``baseline`` is the mean return so far, which a useful forecast has to beat.
    The last day has no ``actual`` yet: its ``predicted`` is the forecast.
    ``built`` is an analysis table over the whole history, if there is one already.
    """
    rows = built if built is not None else warehouse.analysis_rows(spark, data_dir, flow_jobs.all_days_flows_df(spark, data_dir))
    features = F.array(*[F.col(c).cast("double") for c in FORECAST_FEATURES])
    known = F.when(F.col("actual").isNotNull(), F.struct("features", "actual"))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    trained = (rows.dropna(subset=FORECAST_FEATURES).select("day", features.alias("features"), F.col("next_day_return").alias("actual"))
               .withColumn("known", F.collect_list(known).over(earlier)).where(F.size("known") >= min_rows)
               .select("day", "features", "actual", F.col("known.features").alias("xs"), F.col("known.actual").alias("ys"))
               .repartition("day"))

    def forecasts(batches):
        for batch in batches:
            ys = [np.asarray(y, dtype=float) for y in batch["ys"]]
            predicted = [least_squares_forecast(np.array(list(xs), dtype=float).reshape(len(y), -1), y, np.asarray(row, dtype=float))
                         for xs, y, row in zip(batch["xs"], ys, batch["features"])]
            yield pd.DataFrame({"day": batch["day"], "n_train": [len(y) for y in ys], "predicted": pd.array(predicted, dtype="Float64"),
                                "baseline": pd.array([y.mean() if len(y) else None for y in ys], dtype="Float64"),
                                "actual": batch["actual"].astype("Float64")})

    return trained.mapInPandas(forecasts, "day date, n_train long, predicted double, baseline double, actual double")


def netflow_around_price_moves(spark: SparkSession, data_dir: str, min_move: float = 0.05, span: int = 7) -> DataFrame:
    """Mean exchange flows on the days before and after strong moves of the ether price.

    A day counts for every move it is near; days without flows are left out.
    ``unusual_netflow`` compares with the mean netflow of all days.
    """
    checkpoint_root(spark)
    flows = flow_jobs.all_days_flows_df(spark, data_dir).checkpoint()       # one row per day, read twice
    change = F.col("daily_return")
    moves = prices.main_price(spark, data_dir).where(F.abs(change) >= min_move).select(
        F.col("day").alias("moved_on"), F.when(change > 0, "up").otherwise("down").alias("direction"),
        F.explode(F.sequence(F.lit(-span), F.lit(span))).alias("offset_days"))
    near = moves.join(flows, F.date_add("moved_on", F.col("offset_days")) == F.col("day")).groupBy("direction", "offset_days").agg(
        F.count(F.lit(1)).alias("n_moves"), F.avg("eth_inflow").alias("mean_inflow"), F.avg("eth_outflow").alias("mean_outflow"),
        F.avg("netflow_eth").alias("mean_netflow"))
    usual = flows.agg(F.avg("netflow_eth")).first()[0]
    return near.withColumn("unusual_netflow", F.col("mean_netflow") - F.lit(usual).cast("double"))
