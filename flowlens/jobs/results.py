"""Landed answers of the remote daily-flow query: normalization, stats, reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.jobs import flows as flow_jobs
from flowlens.sources import tables
from flowlens.sources.payloads import QUERY_ANSWER, is_json_object, python_repr_to_json
from flowlens.sources.store import TableStore

DAY_KEYS = ("day", "date", "block_date")


def parse_answers(executions: DataFrame) -> DataFrame:
    """Parse each body as JSON when it is well-formed JSON, else as a Python dict
    repr; adds ``answer``.  (A lenient parse of a repr would return a partial
    record - ``result`` present, its fields NULL - so the choice is made on
    strict well-formedness.)"""
    direct = F.from_json("body", QUERY_ANSWER)
    repaired = F.from_json(python_repr_to_json("body"), QUERY_ANSWER)
    return executions.withColumn("answer", F.when(is_json_object("body"), direct).otherwise(repaired))


def normalize_rows(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of result.rows with day, inflow, outflow and netflow, and the columns to ``keep``."""
    # amounts in dollars do not mix with ether
    names = F.filter("answer.result.metadata.column_names", lambda n: ~n.endswith("_usd"))
    in_name = F.get(F.filter(names, lambda n: n.contains("inflow")), 0)
    out_name = F.get(F.filter(names, lambda n: n.contains("outflow")), 0)
    rows = parsed.where(F.col("answer.result.rows").isNotNull()).select(
        "execution_id", *keep, in_name.alias("_in"), out_name.alias("_out"),
        F.posexplode("answer.result.rows").alias("row_no", "m"))
    # the first key present decides, even when its value is null
    day_text = F.when(F.map_contains_key("m", DAY_KEYS[0]), F.col("m")[DAY_KEYS[0]])
    for k in DAY_KEYS[1:]:
        day_text = day_text.when(F.map_contains_key("m", k), F.col("m")[k])
    inflow = F.col("m")["eth_inflow"].try_cast("double")
    outflow = F.col("m")["eth_outflow"].try_cast("double")
    net = F.try_element_at("m", F.col("_in")).try_cast("double") - F.try_element_at("m", F.col("_out")).try_cast("double")
    return rows.select(
        "execution_id", *keep, F.col("row_no").cast("int").alias("row_no"),
        F.try_to_date(F.substring(day_text, 1, 10), "yyyy-MM-dd").alias("day"),
        inflow.alias("eth_inflow"), outflow.alias("eth_outflow"),
        F.when(F.col("_in").isNotNull() & F.col("_out").isNotNull(), net).alias("netflow_eth"),
    )


def flow_results_df(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_rows(parse_answers(tables.query_executions(spark, data_dir)))


def flow_results_ingest(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Normalize landed answers into daily flow rows; archive raw bodies and list
    executions whose answer has no result.rows as rejects."""
    store = store or TableStore.for_input(spark, data_dir)
    ex = tables.query_executions(spark, data_dir)
    store.replace("query_results_raw", ex.select("execution_id", "query_id", "state", "submitted_at", "body"))
    parsed = parse_answers(ex)
    store.replace("query_results_rejects",
                  parsed.where(F.col("answer.result.rows").isNull()).select("execution_id", "query_id", "state"))
    return store.replace("query_results_daily", normalize_rows(parsed))


def query_execution_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    ex = tables.query_executions(spark, data_dir)

    def secs(a, b):
        return (F.unix_micros(a) - F.unix_micros(b)) / F.lit(1e6)

    def count_state(s):
        return F.sum(F.when(F.col("state") == s, 1).otherwise(0)).cast("bigint")

    return ex.groupBy("query_id").agg(
        F.count(F.lit(1)).alias("n_executions"),
        count_state("QUERY_STATE_COMPLETED").alias("n_completed"),
        count_state("QUERY_STATE_FAILED").alias("n_failed"),
        count_state("QUERY_STATE_EXECUTING").alias("n_executing"),
        F.avg(secs("started_at", "submitted_at")).alias("mean_queue_s"),
        F.avg(F.when(F.col("ended_at").isNotNull(), secs("ended_at", "started_at"))).alias("mean_run_s"),
    )


def flow_results_vs_traces_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day on either side: the latest remote netflow against the local one."""
    ex = tables.query_executions(spark, data_dir).select("execution_id", "submitted_at")
    remote = (flow_results_df(spark, data_dir).where(F.col("day").isNotNull()).join(ex, "execution_id")
              .groupBy("day").agg(F.max_by("netflow_eth", F.struct("submitted_at", "execution_id", "row_no"))
                                  .alias("remote_netflow")))
    local = flow_jobs.all_days_flows_df(spark, data_dir).select("day", F.col("netflow_eth").alias("local_netflow"))
    j = remote.join(local, "day", "full")
    return j.select("day", "remote_netflow", "local_netflow",
                    (F.col("local_netflow") - F.col("remote_netflow")).alias("diff"))
