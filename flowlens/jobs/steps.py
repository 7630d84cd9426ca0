"""Each building block of the library applied on its own to the raw tables.

The named jobs elsewhere compose these steps; here every step can be run and
inspected by itself, over the whole input.  Steps that write (facts, view,
CSV, raw archive) go through the same table store as the jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens import schemas
from flowlens.functions import columns as C
from flowlens.functions.stats import pearson, quantile as exact_quantile
from flowlens.jobs import flows as flow_jobs
from flowlens.jobs import network as net_jobs
from flowlens.jobs import prices as price_jobs
from flowlens.jobs import results as result_jobs
from flowlens.jobs.common import exchange_set
from flowlens.operators import blocks as B
from flowlens.operators import candles as K
from flowlens.operators import reports as R
from flowlens.operators import series as S
from flowlens.operators import transfers as X
from flowlens.operators.joins import flag_members
from flowlens.plans import warehouse as W
from flowlens.sources import files, tables
from flowlens.sources.store import TableStore
from flowlens.sources.payloads import BLOCK_ENVELOPE, BLOCK_RESULT


def _store(spark, data_dir):
    return TableStore.for_input(spark, data_dir)


# -- scans, sources and sinks ---------------------------------------------------------------
def scan_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.traces(spark, data_dir).select("block_time", "from", "to", "value", "success")


def scan_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.address_labels(spark, data_dir).select("address", "name")


def read_result_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return result_jobs.flow_results_df(spark, data_dir)


def read_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.explode_candles(tables.kline_pages(spark, data_dir)).select("symbol", "page_no", "position", "day", "close")


def read_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.decode_responses(tables.block_responses(spark, data_dir))


def write_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the analysis table as CSV and read the file back with declared types."""
    store = _store(spark, data_dir)
    rows = W.analysis_rows(spark, data_dir)
    path = store.write_csv("analysis_export", rows.orderBy("day"))
    return files.read_csv(spark, path, rows.schema)


def read_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the analysis rows anew and read the file with inferred types."""
    return files.read_csv(spark, _store(spark, data_dir).write_csv("analysis_export", W.analysis_rows(spark, data_dir).orderBy("day")))


def archive_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    ex = tables.query_executions(spark, data_dir)
    return _store(spark, data_dir).replace("query_results_raw", ex.select("execution_id", "query_id", "state", "submitted_at", "body"))


def fact_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store(spark, data_dir).replace(W.PRICE_TABLE, price_jobs.main_price(spark, data_dir))


def load_view(spark: SparkSession, data_dir: str) -> DataFrame:
    W.liquidity_view_build(spark, data_dir)
    return W.load_view(spark, _store(spark, data_dir).catalog_name(W.VIEW_NAME))


# -- projections, filters and predicates ---------------------------------------------------
def successful_only(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.traces(spark, data_dir).where(F.col("success"))


def trailing_window(spark: SparkSession, data_dir: str) -> DataFrame:
    start, end = flow_jobs.window_bounds()
    return tables.traces(spark, data_dir).where(
        (F.col("block_time") >= F.lit(start)) & (F.col("block_time") <= F.lit(end)))


def resolve_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return result_jobs.flow_results_df(spark, data_dir).select("execution_id", "row_no", "day")


def netflow(spark: SparkSession, data_dir: str) -> DataFrame:
    return result_jobs.flow_results_df(spark, data_dir).select("execution_id", "row_no", "netflow_eth")


def valid_days(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = result_jobs.flow_results_df(spark, data_dir).select("execution_id", "row_no", "day")
    return R.valid_days(rows)


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.coerce_numeric(W.view_df(spark, data_dir))


def select_present(spark: SparkSession, data_dir: str) -> DataFrame:
    a = W.analysis_rows(spark, data_dir)
    return a.select(*R.present(a, R.TOP_COLUMNS + ["no_such_column"]))


def block_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return net_jobs.block_metrics_all_df(spark, data_dir)[0]


def split_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled flow days whose block cannot be decoded."""
    calendar = flow_jobs.daily_flows_df(spark, data_dir).select("day")
    return net_jobs.network_sample(calendar, tables.block_times(spark, data_dir),
                                   tables.block_responses(spark, data_dir))[1]


def require_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """The traces, after the reader has checked stored columns and types, if there are any rows."""
    return tables.require_rows(tables.traces(spark, data_dir), "traces")


# -- joins -----------------------------------------------------------------------------------
def member_semi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    cand = X.counted_candidates(tables.traces(spark, data_dir))
    return flag_members(cand, "to_address", exchange_set(spark, data_dir), "address", "_member").where("_member").drop("_member")


def member_anti_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted transfers into exchanges whose sender is outside the set (both endpoints non-null)."""
    inbound = member_semi_join(spark, data_dir)
    return flag_members(inbound, "from_address", exchange_set(spark, data_dir), "address", "_member").where("not _member").drop("_member")


def _one_side(spark, data_dir, direction):
    start, end = flow_jobs.window_bounds()
    t = tables.traces(spark, data_dir).where(
        (F.col("block_time") >= F.lit(start)) & (F.col("block_time") <= F.lit(end)))
    x = X.exchange_transfers(t, exchange_set(spark, data_dir), keep_value_wei=True)
    name = "eth_inflow" if direction == "in" else "eth_outflow"
    return (x.where(F.col("direction") == direction).groupBy("day")
            .agg(C.eth_from_parts(F.sum(C.wei_high("value_wei")), F.sum(C.wei_low("value_wei"))).alias(name)))


def daily_outflow(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one_side(spark, data_dir, "out")


def daily_inflow(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one_side(spark, data_dir, "in")


def merge_daily_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outflow and inflow joined on day, a missing side filled with 0."""
    j = daily_outflow(spark, data_dir).join(daily_inflow(spark, data_dir), "day", "full")
    return j.select("day", fill_missing_expr("eth_inflow").alias("eth_inflow"),
                    fill_missing_expr("eth_outflow").alias("eth_outflow"),
                    (fill_missing_expr("eth_inflow") - fill_missing_expr("eth_outflow")).alias("netflow_eth"))


def fill_missing_expr(c):
    return F.coalesce(F.col(c), F.lit(0.0))


def join_network(spark: SparkSession, data_dir: str) -> DataFrame:
    f = flow_jobs.daily_flows_df(spark, data_dir)
    n, _ = net_jobs.network_sample(f.select("day"), tables.block_times(spark, data_dir),
                                   tables.block_responses(spark, data_dir))
    return f.join(n, "day", "left")


def join_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return flow_jobs.daily_flows_df(spark, data_dir).join(price_jobs.main_price(spark, data_dir), "day", "left")


def lookup_block(spark: SparkSession, data_dir: str) -> DataFrame:
    calendar = flow_jobs.daily_flows_df(spark, data_dir).select("day")
    return net_jobs.network_sample(calendar, tables.block_times(spark, data_dir),
                                   tables.block_responses(spark, data_dir))[0]


# -- aggregations ------------------------------------------------------------------------------
def dedupe_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.daily_closes(K.explode_candles(tables.kline_pages(spark, data_dir)))


def distinct_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return flow_jobs.daily_flows_df(spark, data_dir).select("day").distinct()


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.view_df(spark, data_dir).agg(F.count(F.lit(1)).alias("n"))


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.view_df(spark, data_dir).agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))


def pearson_netflow_return(spark: SparkSession, data_dir: str) -> DataFrame:
    a = W.analysis_rows(spark, data_dir)
    return a.agg(pearson("netflow_eth", "daily_return").alias("corr"))


def quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    a = R.nan_as_null(W.analysis_rows(spark, data_dir))
    return a.agg(exact_quantile("netflow_eth", 0.2).alias("netflow_p20"))


# -- windows ------------------------------------------------------------------------------------
def daily_return(spark: SparkSession, data_dir: str) -> DataFrame:
    closes = K.daily_closes(K.explode_candles(tables.kline_pages(spark, data_dir)))
    return S.add_returns(closes, keys=["symbol"])


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.add_rolling_std(daily_return(spark, data_dir), "daily_return", "rolling_vol_7d", 7, keys=["symbol"])


def next_day_return(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.analysis_rows(spark, data_dir).select("day", "daily_return", "next_day_return")


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    v = W.view_df(spark, data_dir).select("day", "block_base_fee_gwei")
    return S.add_rolling_mean(v, "block_base_fee_gwei", "fee_mean_7", 7, 3)


def fee_spike(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.analysis_rows(spark, data_dir).select("day", "block_base_fee_gwei", "fee_spike")


# -- sorts, limits, set operations --------------------------------------------------------------
def order_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.analysis_rows(spark, data_dir).orderBy(F.col("day").asc_nulls_last())


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.preview(W.analysis_rows(spark, data_dir))


def union_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = tables.kline_pages(spark, data_dir)
    return K.union_pages(*[pages.where(F.col("page_no") == i) for i in (0, 1)],
                         pages.where(F.col("page_no") > 1))


# -- scalar functions ---------------------------------------------------------------------------
def normalize_address(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables.traces(spark, data_dir)
    return t.select("tx_hash", "trace_address", C.normalize_address("from").alias("from_address"),
                    C.normalize_address("to").alias("to_address"))


def truncate_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.traces(spark, data_dir).select("tx_hash", "trace_address", "block_time",
                                                 C.day_of("block_time").alias("day"))


def epoch_to_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.explode_candles(tables.kline_pages(spark, data_dir)).select("page_id", "position", "open_time_ms", "day")


def parse_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolve_day(spark, data_dir)


def noon_anchor(spark: SparkSession, data_dir: str, hour: int = 12) -> DataFrame:
    cal = net_jobs.trace_calendar(spark, data_dir)
    return cal.select("day", (F.unix_date("day").cast("long") * 86400 + hour * 3600).alias("anchor_s"))


def wei_to_eth(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables.traces(spark, data_dir)
    return t.select("tx_hash", "trace_address", "value", C.wei_to_eth(C.wei_value("value")).alias("value_eth"))


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_daily_flows(spark, data_dir)


def payload_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw block fields by key from each response body (NULL where absent)."""
    r = tables.block_responses(spark, data_dir)
    env = F.from_json("body", BLOCK_ENVELOPE)
    res = F.from_json(env["result"], BLOCK_RESULT)
    return r.select("response_id", "requested_number", res["gasUsed"].alias("gasUsed"),
                    res["gasLimit"].alias("gasLimit"), res["baseFeePerGas"].alias("baseFeePerGas"))


def hex_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    p = payload_field(spark, data_dir)
    return p.select("response_id", "gasUsed", C.hex_quantity("gasUsed").alias("gas_used"),
                    "gasLimit", C.hex_quantity("gasLimit").alias("gas_limit"))


def tx_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_blocks(spark, data_dir).select("response_id", "tx_count")


def gas_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_blocks(spark, data_dir).select("response_id", "gas_used", "gas_limit", "gas_used_ratio")


def wei_to_gwei(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_blocks(spark, data_dir).select("response_id", "base_fee_gwei")


def round_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.correlations(W.analysis_rows(spark, data_dir)).select("metric", "corr", "corr_4dp")


# -- end-to-end -----------------------------------------------------------------------------------
def liquidity_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.view_df(spark, data_dir)
