"""Transfers into and out of exchanges, and the flow aggregates built on them.

Plan shape of the flagship flow job at scale:

  traces scan (only the needed columns; time bounds pushed to Parquet)
    -> filter success / endpoints / valid wei            (map side)
    -> flag endpoints against the broadcast exchange set  (map side, no shuffle)
    -> keep transfers with exactly one exchange endpoint  (map side)
    -> drop repeated deliveries by (tx_hash, trace_address)   one shuffle of the
                                                              surviving narrow rows
    -> group by day with partial aggregation              tiny shuffle

Hot exchange wallets never become shuffle keys: membership is a broadcast
hash join, and the dedup key is the transaction, not the address.

Repeated deliveries of a trace are identical rows, so removing them with a
whole-row ``distinct`` over the narrow projection gives the same result as
keeping one row per (tx_hash, trace_address) - and runs as a buffer-free hash
aggregate instead of a sort-based one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.columns import (
    day_of, eth_from_parts, is_wei_text, normalize_address, wei_high, wei_low, wei_to_eth, wei_value,
)
from flowlens.operators.joins import flag_members

TRACE_KEY = ["tx_hash", "trace_address"]


def counted_candidates(traces: DataFrame, extra=()) -> DataFrame:
    """Traces that can count as transfers: success true, both endpoints present,
    value valid.  Narrow projection with lower-cased endpoints (plus ``extra``)."""
    return (
        traces.where(F.col("success") & F.col("from").isNotNull() & F.col("to").isNotNull()
                     & is_wei_text("value"))
        .select(
            "tx_hash", "trace_address", "block_time",
            normalize_address("from").alias("from_address"),
            normalize_address("to").alias("to_address"),
            wei_value("value").alias("value_wei"), *extra,
        )
    )


def flag_exchange_endpoints(candidates: DataFrame, exchange_set: DataFrame) -> DataFrame:
    """Add ``from_cex`` and ``to_cex`` flags via two broadcast membership joins."""
    out = flag_members(candidates, "from_address", exchange_set, "address", "from_cex")
    return flag_members(out, "to_address", exchange_set, "address", "to_cex")


def exchange_transfers(traces: DataFrame, exchange_set: DataFrame, keep_value_wei: bool = False, extra=()) -> DataFrame:
    """Every counted transfer with exactly one exchange endpoint.

    Columns: tx_hash, trace_address, block_time, day, direction ('in' when the
    receiver is an exchange, 'out' when the sender is), exchange_address,
    counterparty, value_eth (and value_wei when asked), and ``extra`` ones.  A trace delivered
    more than once counts once.
    """
    flagged = flag_exchange_endpoints(counted_candidates(traces, extra), exchange_set)
    inbound = F.col("to_cex") & ~F.col("from_cex")
    outbound = F.col("from_cex") & ~F.col("to_cex")
    out = (
        flagged.where(inbound | outbound)
        .select(
            "tx_hash", "trace_address", "block_time", day_of("block_time").alias("day"),
            F.when(inbound, F.lit("in")).otherwise(F.lit("out")).alias("direction"),
            F.when(inbound, F.col("to_address")).otherwise(F.col("from_address")).alias("exchange_address"),
            F.when(inbound, F.col("from_address")).otherwise(F.col("to_address")).alias("counterparty"),
            "value_wei", *extra,
        )
        .distinct()
        .withColumn("value_eth", wei_to_eth("value_wei"))
    )
    cols = ["tx_hash", "trace_address", "block_time", "day", "direction", "exchange_address",
            "counterparty", "value_eth", *extra]
    return out.select(*cols, "value_wei") if keep_value_wei else out.select(*cols)


def internal_transfers(traces: DataFrame, exchange_set: DataFrame) -> DataFrame:
    """Counted transfers with both endpoints in the exchange set, self-sends included."""
    flagged = flag_exchange_endpoints(counted_candidates(traces), exchange_set)
    return (
        flagged.where(F.col("from_cex") & F.col("to_cex"))
        .select("tx_hash", "trace_address", "block_time", day_of("block_time").alias("day"),
                "from_address", "to_address", "value_wei")
        .distinct()
    )


def flow_sum_columns(direction_col: str = "direction"):
    """Exact inflow/outflow sums as whole-ether and remainder parts (aggregate columns)."""
    d = F.col(direction_col)
    hi, lo = wei_high("value_wei"), wei_low("value_wei")
    return [
        F.sum(F.when(d == "in", hi)).alias("_in_hi"), F.sum(F.when(d == "in", lo)).alias("_in_lo"),
        F.sum(F.when(d == "out", hi)).alias("_out_hi"), F.sum(F.when(d == "out", lo)).alias("_out_lo"),
    ]


def finish_flows(df: DataFrame, keys) -> DataFrame:
    """Turn summed parts into eth_inflow, eth_outflow (0 for an empty side) and netflow_eth."""
    zero = F.lit(0).cast("decimal(38,0)")
    inflow = eth_from_parts(F.coalesce("_in_hi", zero), F.coalesce("_in_lo", zero))
    outflow = eth_from_parts(F.coalesce("_out_hi", zero), F.coalesce("_out_lo", zero))
    return (
        df.select(*keys, inflow.alias("eth_inflow"), outflow.alias("eth_outflow"))
        .withColumn("netflow_eth", F.col("eth_inflow") - F.col("eth_outflow"))
    )


def flows_by(transfers: DataFrame, *keys) -> DataFrame:
    """Inflow, outflow and netflow in ether per key (for instance day, hour,
    (day, exchange)).  Needs ``value_wei``; sums are exact before the final
    conversion to double.  A key appears when it has at least one transfer,
    even of zero value."""
    grouped = transfers.groupBy(*keys).agg(*flow_sum_columns())
    return finish_flows(grouped, keys)


def daily_flows(traces: DataFrame, exchange_set: DataFrame, start=None, end=None) -> DataFrame:
    """Daily exchange inflow, outflow and netflow.

    ``start``/``end`` (inclusive instants) bound block_time; the bounds are
    applied to the scan so Parquet row groups outside them are skipped.
    """
    if start is not None:
        traces = traces.where(F.col("block_time") >= F.lit(start).cast("timestamp"))
    if end is not None:
        traces = traces.where(F.col("block_time") <= F.lit(end).cast("timestamp"))
    transfers = exchange_transfers(traces, exchange_set, keep_value_wei=True)
    return flows_by(transfers, "day")
