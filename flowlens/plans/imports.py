"""The warehouse from files: daily CSV tables that a user supplies, or raw answers as they were downloaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens import schemas
from flowlens.jobs import network as N
from flowlens.jobs import prices as P
from flowlens.jobs import results as R
from flowlens.operators import blocks as B
from flowlens.operators import candles as C
from flowlens.plans import warehouse as W
from flowlens.sources import files, tables
from flowlens.sources.store import TableStore


def _daily(columns: list[str]) -> T.StructType:
    whole = {"sample_block_number", "block_tx_count", "block_gas_used", "block_gas_limit"}
    return T.StructType([T.StructField(c, T.DateType() if c == "day" else T.LongType() if c in whole else T.DoubleType()) for c in columns])


def liquidity_from_csv(spark: SparkSession, flows_path: str, price_path: str, network_path: str,
                       store: TableStore | None = None) -> DataFrame:
    """Replace the three facts by the rows of CSV files, then build the view and the analysis table from them.

    Rows without a readable day go to a table of rejects for each file.
    """
    store = store or TableStore.for_input(spark, flows_path)
    read = [(table, *files.read_daily_csv(spark, path, _daily(columns))) for table, path, columns in (
        (W.FLOWS_TABLE, flows_path, schemas.FLOWS_COLUMNS), (W.PRICE_TABLE, price_path, schemas.PRICE_COLUMNS),
        (W.NETWORK_TABLE, network_path, schemas.NETWORK_COLUMNS))]      # all are checked before a table is replaced
    for table, daily, rejects in read:
        store.replace(table, daily)
        store.replace(f"{table}_rejects", rejects)
    return W.write_analysis(W.publish_facts(store), store)


# What the paths of answer files say about them, as folders named column=value.
FLOW_ANSWER = T.StructType().add("execution_id", "string").add("query_id", "long").add("state", "string").add("submitted_at", "timestamp")
CANDLE_ANSWER = T.StructType().add("page_id", "long").add("symbol", "string").add("page_no", "integer").add("fetched_at", "timestamp").add("http_status", "integer")
BLOCK_ANSWER = T.StructType().add("response_id", "long").add("requested_number", "long").add("fetched_at", "timestamp")


def liquidity_from_answers(spark: SparkSession, flows_folder: str, candles_folder: str, blocks_folder: str, block_times: DataFrame,
                           store: TableStore | None = None) -> DataFrame:
    """Build the analysis table from folders of raw answers: flow results, candle pages and blocks.

    Of several executions with a day, the one submitted last counts.  Every answer
    is archived with the path of its file, and the tables are built from the
    archive; answers without usable content are listed as rejects and do not
    stop the job.
    """
    store = store or TableStore.for_input(spark, flows_folder)
    archive = None
    for kind, folder, columns in (("flows", flows_folder, FLOW_ANSWER), ("candles", candles_folder, CANDLE_ANSWER), ("blocks", blocks_folder, BLOCK_ANSWER)):
        part = (files.read_answer_files(spark, folder, columns)
                .select(F.lit(kind).alias("kind"), "file_path", "body", *columns.fieldNames()))
        archive = part if archive is None else archive.unionByName(part, allowMissingColumns=True)
    # opening many small files takes longer than all that follows: they are read here only
    archive = store.replace("answers_raw", archive.hint("rebalance"))
    candles, blocks = archive.where("kind = 'candles'"), archive.where("kind = 'blocks'")

    executions = R.parse_answers(archive.where("kind = 'flows'"))
    bad_blocks = B.block_rejects(blocks).select("response_id").distinct()
    store.replace("answers_rejects", executions.where("answer.result.rows is null").select("kind", "file_path")
                  .union(C.page_rejects(candles).select("kind", "file_path"))
                  .union(blocks.join(bad_blocks, "response_id", "left_semi").select("kind", "file_path")))

    latest = F.max_by(F.struct("eth_inflow", "eth_outflow", "netflow_eth"), F.struct("submitted_at", "execution_id", "row_no"))
    flows = (R.normalize_rows(executions, keep=("submitted_at",)).where("day is not null")
             .groupBy("day").agg(latest.alias("row")).select("day", "row.*"))
    flows = tables.require_rows(store.replace(W.FLOWS_TABLE, flows), "the set of days with flow results")
    prices = P.price_series(C.explode_candles(candles)).where(F.col("symbol") == P.MAIN_SYMBOL)
    store.replace(W.PRICE_TABLE, prices.select(*schemas.PRICE_COLUMNS))
    sampled, missing = N.network_sample(flows.select("day"), block_times, blocks)
    store.replace(W.NETWORK_TABLE, sampled)
    store.replace(f"{W.NETWORK_TABLE}_rejects", missing)
    return W.write_analysis(W.publish_facts(store), store)
