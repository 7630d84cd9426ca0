"""The liquidity warehouse: three daily fact tables, one view, the analysis table.

Build order (each step a lazy plan, materialized once as a table):

  traces + labels  -> fact_cex_eth_flows        (one row per flow day)
  kline pages      -> fact_eth_price            (main pair, full history)
  blocks           -> fact_eth_network_sample   (noon block of each flow day)
  facts            -> view v_cex_eth_macro_with_network (flows left join network, price)
  view             -> analysis table (next-day return, fee spike) and its CSV export

All three facts are keyed by day, so the view's joins are joins of daily
tables: small, and broadcast by the planner.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens import schemas
from flowlens.jobs import flows as flow_jobs
from flowlens.jobs import network as net_jobs
from flowlens.jobs import prices as price_jobs
from flowlens.operators import candles as C
from flowlens.operators import series as S
from flowlens.sources import tables
from flowlens.session import checkpoint_root
from flowlens.sources.store import TableStore

log = logging.getLogger(__name__)

FLOWS_TABLE = "fact_cex_eth_flows"
PRICE_TABLE = "fact_eth_price"
NETWORK_TABLE = "fact_eth_network_sample"
VIEW_NAME = "v_cex_eth_macro_with_network"

# The liquidity view over three daily tables, or DataFrames, named in braces.
VIEW_SQL = (f"SELECT {', '.join(schemas.VIEW_COLUMNS)} FROM {{flows}} "
            "LEFT JOIN {network} USING (day) LEFT JOIN {price} USING (day)")

INPUTS = ["traces", "address_labels", "block_times", "block_responses", "kline_pages"]


def validate_inputs(spark: SparkSession, data_dir: str) -> None:
    """Check every input's schema and required columns before anything is written."""
    for name in INPUTS:
        tables.read_raw(spark, data_dir, name)


def load_view(spark: SparkSession, name: str) -> DataFrame:
    """Read a published view for analysis: fail if empty, make metrics numeric.

    Row order is not a property of a DataFrame; consumers order by day where
    order matters (windows, exports).
    """
    from flowlens.operators.reports import coerce_numeric
    return coerce_numeric(tables.require_rows(spark.table(name), f"view {name}"))


def build_view(spark: SparkSession, data_dir: str, store: TableStore, flows: DataFrame | None = None,
               suffix: str = "") -> DataFrame:
    """Replace the three facts and publish the view; returns the view.

    ``flows`` defaults to the trailing-window daily flows; ``suffix`` names a
    parallel set of tables (for the whole-history build).
    """
    flows_df = flows if flows is not None else flow_jobs.daily_flows_df(spark, data_dir)
    f = store.replace(FLOWS_TABLE + suffix, flows_df.select(*schemas.FLOWS_COLUMNS))
    pages = tables.kline_pages(spark, data_dir)
    store.replace("kline_page_rejects" + suffix, C.page_rejects(pages))
    p = store.replace(PRICE_TABLE + suffix,
                      price_jobs.price_series(C.explode_candles(pages))
                      .where(F.col("symbol") == price_jobs.MAIN_SYMBOL).select(*schemas.PRICE_COLUMNS))
    n = net_jobs.build_network_fact(spark, data_dir, f.select("day"), store, table=NETWORK_TABLE + suffix)
    return publish_facts(store, suffix)


def publish_facts(store: TableStore, suffix: str = "") -> DataFrame:
    """Publish the view over the store's three fact tables and record its row count."""
    view = store.publish_view(VIEW_NAME + suffix, VIEW_SQL.format(
        flows=store.catalog_name(FLOWS_TABLE + suffix), network=store.catalog_name(NETWORK_TABLE + suffix),
        price=store.catalog_name(PRICE_TABLE + suffix)))
    n_rows = view.count()
    log.info("view %s has %d rows", VIEW_NAME + suffix, n_rows)
    store.replace("liquidity_view_report" + suffix, store.spark.createDataFrame(
        [(VIEW_NAME + suffix, n_rows)], "view string, n_rows bigint"), register=False)
    return view


def add_features(view: DataFrame) -> DataFrame:
    """Next-day return (next row in day order) and the base-fee spike flag."""
    df = view.withColumn("next_day_return", F.lead("daily_return").over(Window.orderBy("day")))
    df = S.add_rolling_mean(df, "block_base_fee_gwei", "_fee_mean", 7, 3)
    df = S.add_spike(df, "block_base_fee_gwei", "_fee_mean", "fee_spike")
    return df.select(*schemas.ANALYSIS_COLUMNS)


def build_analysis(spark: SparkSession, data_dir: str, store: TableStore, flows: DataFrame | None = None,
                   suffix: str = "", export_csv: bool = True, partition_by_month: bool = False) -> DataFrame:
    return write_analysis(build_view(spark, data_dir, store, flows, suffix), store, suffix, export_csv, partition_by_month)


def write_analysis(view: DataFrame, store: TableStore, suffix: str = "", export_csv: bool = True,
                   partition_by_month: bool = False) -> DataFrame:
    """Add the features to the view's rows, replace the analysis table and export it."""
    tables.require_rows(view, "the liquidity view")
    features = add_features(view)
    if partition_by_month:
        out = store.replace("liquidity_analysis" + suffix,
                            features.withColumn("month", F.date_format("day", "yyyy-MM")), partition_by="month")
        out = out.select(*schemas.ANALYSIS_COLUMNS)
    else:
        out = store.replace("liquidity_analysis" + suffix, features)
    if export_csv:
        # one row per day, bounded by the calendar: exported as a single ordered file
        store.write_csv("cex_eth_liquidity_full" + suffix, out.orderBy("day"))
    return out


def liquidity_view_build(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    return build_view(spark, data_dir, store or TableStore.for_input(spark, data_dir))


def liquidity_features(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    return build_analysis(spark, data_dir, store or TableStore.for_input(spark, data_dir))


def liquidity_full_build(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Whole chain from raw tables to the analysis table, safe to rerun.

    Inputs are validated first; every output is a new committed version, so a
    stop part way leaves the previous versions in place and a rerun simply
    publishes complete new ones.
    """
    validate_inputs(spark, data_dir)
    return build_analysis(spark, data_dir, store or TableStore.for_input(spark, data_dir))


def liquidity_features_history(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """The analysis table over every flow day of the input, partitioned by month."""
    from flowlens.plans import backfill
    store = store or TableStore.for_input(spark, data_dir)
    flows = backfill.exchange_flows_backfill(spark, data_dir, store=store)
    return build_analysis(spark, data_dir, store, flows=flows, suffix="_history", export_csv=False,
                          partition_by_month=True)


def view_df(spark: SparkSession, data_dir: str, flows: DataFrame | None = None) -> DataFrame:
    """The view as one lazy plan, writing nothing.

    The daily flows feed both the view rows and the sampling calendar, so
    they are checkpointed (one row per day) and the traces are scanned once.
    """
    checkpoint_root(spark)
    f = (flows if flows is not None else flow_jobs.daily_flows_df(spark, data_dir)).checkpoint()
    price = price_jobs.main_price(spark, data_dir)
    network, _ = net_jobs.network_sample(f.select("day"), tables.block_times(spark, data_dir),
                                         tables.block_responses(spark, data_dir))
    return spark.sql(VIEW_SQL, flows=f, network=network, price=price)


def analysis_rows(spark: SparkSession, data_dir: str, flows: DataFrame | None = None) -> DataFrame:
    """The analysis rows with defaults as a lazy plan, for the reports."""
    return add_features(view_df(spark, data_dir, flows))
