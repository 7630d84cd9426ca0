"""Report jobs over the analysis table.

Each takes an analysis table that is already built as ``built``; without one it
computes the rows from the raw tables.  Build once to run many reports.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators import reports as R
from flowlens.plans import warehouse as W
from flowlens.sources import tables
from flowlens.sources.store import TableStore


def _rows(spark: SparkSession, data_dir: str, built: DataFrame | None) -> DataFrame:
    return built if built is not None else W.analysis_rows(spark, data_dir)


def liquidity_healthcheck(spark: SparkSession, data_dir: str, built: DataFrame | None = None) -> DataFrame:
    return R.healthcheck(built if built is not None else W.view_df(spark, data_dir))


def netflow_correlations(spark: SparkSession, data_dir: str, built: DataFrame | None = None) -> DataFrame:
    return R.correlations(_rows(spark, data_dir, built))


def liquidity_describe(spark: SparkSession, data_dir: str, built: DataFrame | None = None) -> DataFrame:
    return R.describe(_rows(spark, data_dir, built))


def netflow_regimes(spark: SparkSession, data_dir: str, p: float = 0.2, built: DataFrame | None = None) -> DataFrame:
    return R.regimes(_rows(spark, data_dir, built), p)


def regime_means(spark: SparkSession, data_dir: str, built: DataFrame | None = None) -> DataFrame:
    return R.regime_means(_rows(spark, data_dir, built),
                          {"mean_base_fee_gwei": "block_base_fee_gwei", "mean_tx_count": "block_tx_count"})


def netflow_price_regime_returns(spark: SparkSession, data_dir: str, built: DataFrame | None = None) -> DataFrame:
    return R.regime_means(_rows(spark, data_dir, built),
                          {"mean_daily_return": "daily_return", "mean_next_day_return": "next_day_return"})


def liquidity_histograms(spark: SparkSession, data_dir: str, built: DataFrame | None = None) -> DataFrame:
    return R.histograms(_rows(spark, data_dir, built))


def top_outflow_days(spark: SparkSession, data_dir: str, n: int = 15, built: DataFrame | None = None) -> DataFrame:
    return R.top_days(_rows(spark, data_dir, built), n, ascending=True)


def top_inflow_days(spark: SparkSession, data_dir: str, n: int = 15, built: DataFrame | None = None) -> DataFrame:
    return R.top_days(_rows(spark, data_dir, built), n, ascending=False)


def fee_spike_days(spark: SparkSession, data_dir: str, built: DataFrame | None = None) -> DataFrame:
    return R.spike_days(_rows(spark, data_dir, built))


def netflow_scatter_pairs(spark: SparkSession, data_dir: str, built: DataFrame | None = None) -> DataFrame:
    return R.scatter_pairs(_rows(spark, data_dir, built))


def netflow_price_overlay(spark: SparkSession, data_dir: str, built: DataFrame | None = None) -> DataFrame:
    return R.overlay(_rows(spark, data_dir, built))


# The reports of a full run and the columns that tell the rows of each apart.
SUITE = {
    liquidity_healthcheck: [],
    top_outflow_days: ["rank"],
    top_inflow_days: ["rank"],
    netflow_correlations: ["metric"],
    fee_spike_days: ["day"],
    liquidity_describe: ["metric"],
    liquidity_histograms: ["metric", "bin"],
    regime_means: ["regime"],
}


def report_values(report: DataFrame, name: str, keys: list[str]) -> DataFrame:
    """One row per row and column of a report: (report, item, metric, value, value_day)."""
    def entry(column: str, kind: str):
        is_day = kind == "date"
        return F.struct(F.lit(column).alias("metric"), (F.lit(None) if is_day else F.col(column)).cast("double").alias("value"),
                        (F.col(column) if is_day else F.lit(None)).cast("date").alias("value_day"))

    entries = F.array(*[entry(column, kind) for column, kind in report.dtypes if column not in keys])
    return (report.select(F.lit(name).alias("report"), F.concat_ws("/", *[F.col(k).cast("string") for k in keys]).alias("item"),
                          F.explode(entries).alias("e")).select("report", "item", "e.*"))


def liquidity_report_suite(spark: SparkSession, data_dir: str, built: DataFrame | None = None,
                           store: TableStore | None = None) -> DataFrame:
    """Build the analysis table once, or take ``built``, and run every report on it.

    The table is exported as CSV and each report becomes a table of its own;
    returned are all their values in one long table.  Fails if the analysis
    table is empty.
    """
    store = store or TableStore.for_input(spark, data_dir)
    if built is None:
        built = W.build_analysis(spark, data_dir, store)
    else:
        tables.require_rows(built, "the analysis table")
        store.write_csv("cex_eth_liquidity_full", built.orderBy("day"))
    written = [report_values(store.replace(f"report_{job.__name__}", job(spark, data_dir, built=built)), job.__name__, keys)
               for job, keys in SUITE.items()]
    return reduce(DataFrame.union, written)
