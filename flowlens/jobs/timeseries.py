"""Time-series analytics over the daily flow and price tables.

All inputs here are daily tables (one row per day), so ordered windows
without a partition key are bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.functions.stats import ols, pearson
from flowlens.jobs import flows as flow_jobs
from flowlens.jobs import prices as price_jobs
from flowlens.plans import warehouse as W


def next_day_return_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS of next-day return on netflow over the whole-history analysis rows."""
    a = W.analysis_rows(spark, data_dir, flows=flow_jobs.all_days_flows_df(spark, data_dir))
    a = a.where(F.col("netflow_eth").isNotNull() & F.col("next_day_return").isNotNull())
    n, slope, intercept, r2 = ols("next_day_return", "netflow_eth", 3)
    return a.agg(n.cast("bigint").alias("n"), slope.alias("slope"), intercept.alias("intercept"), r2.alias("r2"))


def netflow_ar1_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """AR(1) with intercept on daily netflow, and the one-step forecast."""
    f = flow_jobs.all_days_flows_df(spark, data_dir).select("day", "netflow_eth")
    f = f.withColumn("_prev", F.lag("netflow_eth").over(Window.orderBy("day")))
    n, phi, c, _ = ols("netflow_eth", "_prev", 3)
    agg = f.agg(n.cast("bigint").alias("n_pairs"), phi.alias("phi"), c.alias("c"),
                F.max_by("netflow_eth", "day").alias("_last"))
    return agg.select("n_pairs", "phi", "c", (F.col("c") + F.col("phi") * F.col("_last")).alias("forecast"))


def netflow_rolling_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """7- and 30-calendar-day rolling sums of netflow (a RANGE frame over day numbers)."""
    f = flow_jobs.all_days_flows_df(spark, data_dir).withColumn("_d", F.unix_date("day"))
    w = Window.orderBy("_d")
    return f.select("day", F.sum("netflow_eth").over(w.rangeBetween(-6, 0)).alias("netflow_7d"),
                    F.sum("netflow_eth").over(w.rangeBetween(-29, 0)).alias("netflow_30d"))


def flow_zscore_anomalies(spark: SparkSession, data_dir: str, w: int = 30, z_min: float = 3.0) -> DataFrame:
    """z-score of each day's netflow against the w rows before it."""
    f = flow_jobs.all_days_flows_df(spark, data_dir).select("day", "netflow_eth")
    win = Window.orderBy("day").rowsBetween(-w, -1)
    mean, std, cnt = F.avg("netflow_eth").over(win), F.stddev_samp("netflow_eth").over(win), F.count("netflow_eth").over(win)
    f = f.withColumn("zscore", F.when((cnt == w) & (std > 0), (F.col("netflow_eth") - mean) / std))
    return f.select("day", "netflow_eth", "zscore",
                    F.coalesce(F.abs("zscore") > z_min, F.lit(False)).alias("anomaly"))


def rolling_netflow_return_correlation(spark: SparkSession, data_dir: str, w: int = 30) -> DataFrame:
    """Correlation of netflow and same-day return over the last w common days."""
    f = flow_jobs.all_days_flows_df(spark, data_dir).select("day", "netflow_eth")
    p = price_jobs.main_price(spark, data_dir).select("day", "daily_return")
    j = f.join(p, "day")
    win = Window.orderBy("day").rowsBetween(-(w - 1), 0)
    both = F.col("netflow_eth").isNotNull() & F.col("daily_return").isNotNull()
    x = F.when(both, F.col("netflow_eth"))
    y = F.when(both, F.col("daily_return"))
    n = F.count(x).over(win)
    # population moments by Welford updates: exactly 0 spread for a constant side
    sx, sy = F.stddev_pop(x).over(win), F.stddev_pop(y).over(win)
    corr = F.when((F.count(F.lit(1)).over(win) == w) & (n >= 3) & (sx > 0) & (sy > 0),
                  F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.covar_pop(x, y).over(win) / (sx * sy))))
    return j.select("day", corr.alias("corr"), n.cast("int").alias("n_pairs"))


def lagged_netflow_return_correlation(spark: SparkSession, data_dir: str, max_lag: int = 5) -> DataFrame:
    """Correlation of netflow on day d with the return on day d + lag, lag in [-max_lag, max_lag]."""
    f = flow_jobs.all_days_flows_df(spark, data_dir).select("day", "netflow_eth")
    p = price_jobs.main_price(spark, data_dir).select(F.col("day").alias("_rday"), "daily_return")
    lags = f.withColumn("lag", F.explode(F.sequence(F.lit(-max_lag), F.lit(max_lag))))
    j = lags.join(p, F.date_add("day", F.col("lag")) == F.col("_rday"))
    j = j.where(F.col("netflow_eth").isNotNull() & F.col("daily_return").isNotNull())
    stats = j.groupBy("lag").agg(pearson("netflow_eth", "daily_return", 3).alias("corr"),
                                 F.count(F.lit(1)).alias("n_pairs"))
    grid = spark.range(-max_lag, max_lag + 1).select(F.col("id").cast("int").alias("lag"))
    return grid.join(stats, "lag", "left").select(
        "lag", "corr", F.coalesce("n_pairs", F.lit(0)).cast("bigint").alias("n_pairs"))
