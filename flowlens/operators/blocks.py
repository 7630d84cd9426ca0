"""Block responses decoded into per-block network metrics, with rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.columns import hex_quantity
from flowlens.sources.payloads import BLOCK_ENVELOPE, BLOCK_RESULT, is_json_object

METRIC_COLUMNS = ["tx_count", "gas_used", "gas_limit", "gas_used_ratio", "base_fee_gwei"]


def decode_responses(responses: DataFrame) -> DataFrame:
    """One row per response: the decoded metrics and ``reason`` (NULL when valid).

    A response is valid when its body is a JSON object whose ``result`` is an
    object with gasUsed and gasLimit as ``0x`` + 1..16 hex digits worth at most
    2^63-1, and baseFeePerGas absent, null (both 0) or valid the same way.
    """
    env = F.from_json("body", BLOCK_ENVELOPE)
    df = responses.select(
        "response_id", "requested_number", "fetched_at",
        is_json_object("body").alias("_is_json"),
        env["result"].alias("_result_text"),
    )
    r = F.from_json("_result_text", BLOCK_RESULT)
    df = df.withColumn("_r", F.when(F.ltrim(F.col("_result_text")).startswith("{"), r))
    gas_used = hex_quantity("_r.gasUsed")
    gas_limit = hex_quantity("_r.gasLimit")
    fee_text = F.col("_r.baseFeePerGas")
    base_fee = F.when(fee_text.isNull(), F.lit(0).cast("bigint")).otherwise(hex_quantity(fee_text))
    reason = (
        F.when(~F.col("_is_json"), F.lit("not_json"))
        .when(F.col("_r").isNull(), F.lit("no_result_object"))
        .when(gas_used.isNull(), F.lit("bad_gas_used"))
        .when(gas_limit.isNull(), F.lit("bad_gas_limit"))
        .when(base_fee.isNull(), F.lit("bad_base_fee"))
    )
    return df.select(
        "response_id", "requested_number", "fetched_at", reason.alias("reason"),
        F.coalesce(F.array_size("_r.transactions"), F.lit(0)).cast("bigint").alias("tx_count"),
        gas_used.alias("gas_used"), gas_limit.alias("gas_limit"),
        F.when(gas_limit == 0, F.lit(0.0)).otherwise(gas_used / gas_limit).alias("gas_used_ratio"),
        (base_fee / F.lit(1e9)).alias("base_fee_gwei"),
    )


def block_rejects(responses: DataFrame) -> DataFrame:
    return decode_responses(responses).where(F.col("reason").isNotNull()) \
        .select("response_id", "requested_number", "reason")


def valid_block_metrics(decoded: DataFrame) -> DataFrame:
    """One row per block number with a valid response.

    Repeated valid responses of a block agree, so a whole-row distinct over
    the metrics keeps one (a hash aggregate, no buffers).
    """
    return (decoded.where(F.col("reason").isNull())
            .select(F.col("requested_number").alias("number"), *METRIC_COLUMNS)
            .distinct())


def with_block_time(metrics: DataFrame, block_times: DataFrame) -> DataFrame:
    bt = block_times.select("number", F.timestamp_seconds("unix_ts").alias("block_time"))
    return metrics.join(bt, "number", "left").select("number", "block_time", *METRIC_COLUMNS)
