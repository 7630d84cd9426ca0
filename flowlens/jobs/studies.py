"""Studies of how exchange flows depend on the chain, on late deliveries and on the chosen exchange names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.functions.columns import (
    EXCHANGE_TERMS, day_of, eth_from_parts, exchange_term, normalize_address, wei_high, wei_low,
)
from flowlens.jobs.common import exchange_set
from flowlens.operators import transfers as X
from flowlens.operators.joins import look_up
from flowlens.sources import tables


def _on_chain(address: Column) -> Column:
    """An address together with its chain: the same address may belong to different owners on two chains."""
    return F.concat("chain", F.lit("|"), address)


def _direction() -> Column:
    """'in' or 'out' for a transfer with one exchange endpoint, else NULL."""
    return F.when(F.col("to_cex") & ~F.col("from_cex"), "in").when(F.col("from_cex") & ~F.col("to_cex"), "out")


def exchange_flows_by_chain_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily exchange inflow, outflow and netflow per chain.

    An address counts as an exchange only on the chains on which a label names
    it.  A transfer counts once per chain, however often it was delivered.
    """
    members = (tables.address_labels(spark, data_dir)
               .where(exchange_term("name").isNotNull() & F.col("address").isNotNull())
               .select(_on_chain(normalize_address("address")).alias("address")).distinct())
    candidates = (X.counted_candidates(tables.chain_traces(spark, data_dir), ["chain"])
                  .withColumn("from_address", _on_chain(F.col("from_address")))
                  .withColumn("to_address", _on_chain(F.col("to_address"))))
    moved = (X.flag_exchange_endpoints(candidates, members).withColumn("direction", _direction())
             .where("direction is not null")
             .select("chain", "tx_hash", "trace_address", day_of("block_time").alias("day"), "direction", "value_wei").distinct())
    return X.flows_by(moved, "chain", "day")


def flow_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's flows as they were known after every delivery date that changed them.

    A transfer is known from the date of its first delivery.  Rows are summed
    per day and date first, so the running totals only see that small table.
    """
    candidates = X.counted_candidates(tables.traces(spark, data_dir), ["ingested_at"])
    first = (X.flag_exchange_endpoints(candidates, exchange_set(spark, data_dir)).withColumn("direction", _direction())
             .where("direction is not null")
             .groupBy("tx_hash", "trace_address", day_of("block_time").alias("day"), "direction", "value_wei")
             .agg(F.min("ingested_at").alias("known_at")))
    added = first.groupBy("day", day_of("known_at").alias("known_on")).agg(*X.flow_sum_columns())
    so_far = Window.partitionBy("day").orderBy("known_on").rowsBetween(Window.unboundedPreceding, 0)
    totals = added.select("day", "known_on", *[F.sum(c).over(so_far).cast("decimal(38,0)").alias(c)
                                               for c in ("_in_hi", "_in_lo", "_out_hi", "_out_lo")],
                          (F.col("known_on") == F.max("known_on").over(Window.partitionBy("day"))).alias("is_latest"))
    return X.finish_flows(totals, ["day", "known_on", "is_latest"]).select(
        "day", "known_on", "eth_inflow", "eth_outflow", "netflow_eth", "is_latest")


def exchange_name_impact(spark: SparkSession, data_dir: str, terms=EXCHANGE_TERMS) -> DataFrame:
    """What each exchange name adds to the exchange set and to total flows.

    Compares the flows under all ``terms`` with those under all but one.  Only
    addresses that no other term matches make a difference, so transfers are
    summed per pair of such terms at their ends, and every term is judged on
    that small table.  A change may be negative: without a term, transfers
    between its wallets and other exchanges become flows.
    """
    terms = list(dict.fromkeys(t.lower() for t in terms))
    if not terms:
        raise ValueError("at least one exchange name is needed")
    matched = F.filter(F.array(*[F.lit(t) for t in terms]), lambda term: F.contains(F.lower("name"), term))
    # the only term that an exchange address has, or an empty text if it has several
    owners = (tables.address_labels(spark, data_dir).where("address is not null")
              .select(normalize_address("address").alias("address"), F.explode(matched).alias("term"))
              .groupBy("address").agg(F.min("term").alias("low"), F.max("term").alias("high"))
              .select("address", F.when(F.col("low") == F.col("high"), F.col("low")).otherwise("").alias("only_term")))
    sent = X.counted_candidates(tables.traces(spark, data_dir))
    for end in ("from", "to"):
        sent = look_up(sent, f"{end}_address", owners, "address", F.col("only_term"), f"{end}_term")
    sums = (sent.where("from_term is not null or to_term is not null")
            .select("tx_hash", "trace_address", "from_term", "to_term", "value_wei").distinct()
            .groupBy("from_term", "to_term").agg(F.sum(wei_high("value_wei")).alias("high"), F.sum(wei_low("value_wei")).alias("low")))
    judged = sums.withColumn("term", F.explode(F.array_distinct(F.array_compact(F.array("from_term", "to_term"))))).where("term != ''")

    def flows(receiver: str, sender: str) -> Column:
        """1, 0 or -1: how often the transfers are a flow to ``receiver`` with the term, less without it."""
        with_term = F.col(receiver).isNotNull() & F.col(sender).isNull()
        without = (F.col(receiver).isNotNull() & (F.col(receiver) != F.col("term"))
                   & (F.col(sender).isNull() | (F.col(sender) == F.col("term"))))
        return with_term.cast("int") - F.coalesce(without, F.lit(False)).cast("int")

    def total(sign: Column) -> Column:
        parts = [F.sum(F.when(sign > 0, F.col(c)).when(sign < 0, -F.col(c))) for c in ("high", "low")]
        return F.coalesce(eth_from_parts(*parts), F.lit(0.0))

    inflow, outflow = flows("to_term", "from_term"), flows("from_term", "to_term")
    changes = judged.groupBy("term").agg(total(inflow).alias("inflow_change"), total(outflow).alias("outflow_change"))
    counts = owners.groupBy(F.col("only_term").alias("term")).agg(F.count(F.lit(1)).alias("n_addresses"))
    listed = spark.range(1).select(F.explode(F.array(*[F.lit(t) for t in terms])).alias("term"))
    return (listed.join(counts, "term", "left").join(changes, "term", "left").na.fill(0)
            .withColumn("netflow_change", F.col("inflow_change") - F.col("outflow_change"))
            .select("term", "n_addresses", "inflow_change", "outflow_change", "netflow_change"))


_NO_ETHER = ("delegatecall", "callcode", "staticcall")       # calls whose value is only named, not sent


def exchange_flows_overcount_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily exchange flows beside those of the traces that did move ether.

    A trace moves none if its kind of call never does, its transaction failed, or
    a call above it in the same transaction failed, which undid it.
    """
    traces = tables.traces(spark, data_dir)
    row = ["tx_hash", "trace_address", "day", "direction", "exchange_address", "counterparty", "value_wei"]
    sends = F.coalesce(~F.col("call_type").isin(*_NO_ETHER), F.lit(True)) & F.coalesce("tx_success", F.lit(True))
    sent = (X.exchange_transfers(traces, exchange_set(spark, data_dir), keep_value_wei=True, extra=("call_type", "tx_success"))
            .groupBy(*row).agg(F.bool_or(sends).alias("sends")))
    steps = F.split("trace_address", ",")
    callers = F.transform(F.sequence(F.lit(0), F.size(steps) - 1), lambda n: F.array_join(F.slice(steps, 1, n), ","))
    failed = traces.where("not success").select("tx_hash", F.col("trace_address").alias("caller")).distinct()
    undone = (sent.where("trace_address != ''").select("tx_hash", "trace_address", F.explode(callers).alias("caller"))
              .join(failed, ["tx_hash", "caller"], "left_semi").select("tx_hash", "trace_address", F.lit(True).alias("undone")).distinct())
    parts = (sent.join(undone, ["tx_hash", "trace_address"], "left").withColumn("moved", F.col("sends") & F.col("undone").isNull())
             .groupBy("day", "moved").agg(*X.flow_sum_columns()))

    def flows(rows: DataFrame) -> DataFrame:
        return X.finish_flows(rows.groupBy("day").agg(*[F.sum(c).alias(c) for c in ("_in_hi", "_in_lo", "_out_hi", "_out_lo")]), ["day"])

    moved = flows(parts.where("moved")).select("day", F.col("eth_inflow").alias("_in"), F.col("eth_outflow").alias("_out"))
    return (flows(parts).join(moved, "day", "left")
            .withColumns({"moved_inflow": F.coalesce("_in", F.lit(0.0)), "moved_outflow": F.coalesce("_out", F.lit(0.0))})
            .withColumn("moved_netflow", F.col("moved_inflow") - F.col("moved_outflow")).drop("_in", "_out"))
