"""What customers do with their ether between exchanges: moves from one to another, and deposits on their way in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.columns import EXCHANGE_TERMS, eth_from_parts, normalize_address, wei_high, wei_low
from flowlens.jobs.common import transfers
from flowlens.operators import labels as L
from flowlens.operators import transfers as X
from flowlens.operators.asof import latest_event
from flowlens.operators.graph import connected_components
from flowlens.operators.joins import look_up
from flowlens.operators.quantiles import grouped_quantiles
from flowlens.session import checkpoint_root
from flowlens.sources import tables

_HOUR = 3_600_000_000       # microseconds


def exchange_migration_routes(spark: SparkSession, data_dir: str, within_days: float = 7) -> DataFrame:
    """Ether that customers withdraw from one exchange and deposit at another soon after, per pair of exchanges.

    A deposit belongs to its customer's latest withdrawal, if that is at most
    ``within_days`` old; one withdrawal may serve several deposits.
    """
    brands = L.address_exchange(tables.address_labels(spark, data_dir))
    moved = look_up(transfers(spark, data_dir).where("value_wei > 0"), "exchange_address", brands, "address",
                    F.col("exchange"), "exchange").withColumn("at", F.unix_micros("block_time"))
    # of withdrawals at the same time, the one with the smallest key
    withdrawn = (moved.where("direction = 'out'").groupBy("counterparty", "at")
                 .agg(F.min(F.struct("tx_hash", "trace_address", "exchange")).alias("w"))
                 .select("counterparty", "at", F.col("w.exchange").alias("from_exchange")))
    deposited = moved.where("direction = 'in'").select("counterparty", "at", F.col("exchange").alias("to_exchange"), "value_wei")
    events = latest_event(withdrawn.unionByName(deposited, allowMissingColumns=True),
                          ["counterparty"], "at", "from_exchange", "withdrawal", _HOUR)
    waited = F.col("at") - F.col("withdrawal.at")
    moves = (events.where(F.col("to_exchange").isNotNull() & (waited <= int(within_days * 24 * _HOUR)))
             .select("withdrawal.from_exchange", "to_exchange", "counterparty", "value_wei", (waited / _HOUR).alias("hours"))
             .checkpoint())
    route = ["from_exchange", "to_exchange"]
    totals = moves.groupBy(*route).agg(
        F.count(F.lit(1)).alias("n_moves"), F.countDistinct("counterparty").alias("n_customers"),
        eth_from_parts(F.sum(wei_high("value_wei")), F.sum(wei_low("value_wei"))).alias("eth_deposited"))
    medians = grouped_quantiles(moves, route, "hours", {"median_hours": 0.5}).select(*route, "median_hours")
    return totals.join(medians, route).select(*route, "n_moves", "n_customers", "eth_deposited", "median_hours")


def deposit_addresses(spark: SparkSession, data_dir: str, terms=EXCHANGE_TERMS) -> tuple[DataFrame, DataFrame]:
    """(transfers, customers' deposit addresses with their exchange), on all chains; addresses are written ``chain|address``.

    A deposit address has only ever sent to wallets of one exchange, on its
    chain, and got nothing from any exchange.
    """
    checkpoint_root(spark)

    def on_chain(address):
        return F.concat("chain", F.lit("|"), address)

    wallets = L.address_exchange(tables.address_labels(spark, data_dir).where("address is not null")
                                 .withColumn("address", on_chain(normalize_address("address"))), terms)
    sent = (X.counted_candidates(tables.chain_traces(spark, data_dir), ["chain"]).where("value_wei > 0").distinct()
            .select(on_chain(F.col("from_address")).alias("sender"), on_chain(F.col("to_address")).alias("receiver"),
                    F.unix_micros("block_time").alias("at")))
    for end in ("sender", "receiver"):
        sent = look_up(sent, end, wallets, "address", F.col("exchange"), f"{end}_exchange")
    sent = sent.checkpoint()
    forwarders = (sent.where("sender_exchange is null").groupBy("sender")
                  .agg(F.min("receiver_exchange").alias("exchange"), F.max("receiver_exchange").alias("_other"),
                       F.bool_and(F.col("receiver_exchange").isNotNull()).alias("_only"))
                  .where("_only and exchange = _other").select("sender", "exchange"))
    paid_out_to = sent.where("sender_exchange is not null and receiver_exchange is null").select(F.col("receiver").alias("sender")).distinct()
    addresses = forwarders.join(paid_out_to, "sender", "left_anti").checkpoint()
    return sent, addresses


def deposit_forward_latency(spark: SparkSession, data_dir: str, terms=EXCHANGE_TERMS) -> DataFrame:
    """How long ether waits in customers' deposit addresses before it reaches the exchange's own wallet.

    A deposit's forward is the next transfer out of the address.
    """
    sent, addresses = deposit_addresses(spark, data_dir, terms)
    # time runs backwards here, so that the latest event is the next forward
    outside = sent.where("receiver_exchange is null").select("receiver", (-F.col("at")).alias("at"))
    deposits = look_up(outside, "receiver", addresses, "sender", F.col("exchange"), "exchange") \
        .where("exchange is not null").select(F.col("receiver").alias("address"), "at", "exchange")
    forwards = sent.where("sender_exchange is null and receiver_exchange is not null") \
        .select(F.col("sender").alias("address"), (-F.col("at")).alias("at"), F.lit(True).alias("forward"))
    waits = (latest_event(deposits.unionByName(forwards, allowMissingColumns=True), ["address"], "at", "forward", "next", _HOUR)
             .where("exchange is not null").select("exchange", ((F.col("at") - F.col("next.at")) / 1e6).alias("seconds")).checkpoint())
    counts = waits.groupBy("exchange").agg(F.count(F.lit(1)).alias("n_deposits"), F.count("seconds").alias("n_forwarded"),
                                           F.avg("seconds").alias("mean_s"))
    spread = grouped_quantiles(waits, ["exchange"], "seconds", {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99})
    return counts.join(spread, "exchange", "left").select(
        "exchange", "n_deposits", "n_forwarded", "mean_s", "p50_s", "p90_s", "p99_s", F.col("largest").alias("max_s"))


def depositor_entities(spark: SparkSession, data_dir: str, terms=EXCHANGE_TERMS) -> DataFrame:
    """Depositing addresses grouped into customers.

    An exchange gives a deposit address to one customer, so all who pay into it
    belong together, on whatever chain, and so do those linked through others.
    """
    sent, addresses = deposit_addresses(spark, data_dir, terms)
    place = F.concat(F.lit("into "), F.substring_index("receiver", "|", -1))        # the same address may make deposits too
    deposits = (look_up(sent.where("receiver_exchange is null"), "receiver", addresses, "sender", F.col("exchange"), "exchange")
                .where("exchange is not null")
                .select(F.substring_index("sender", "|", -1).alias("address"), place.alias("place"), "exchange").distinct().checkpoint())
    groups = connected_components(deposits, "address", "place").select(F.col("vertex").alias("address"), "component")
    members = deposits.join(groups, "address")
    entities = members.groupBy("component").agg(F.min("address").alias("entity"), F.countDistinct("address").alias("n_addresses"),
                                                F.array_sort(F.collect_set("exchange")).alias("exchanges"))
    return members.select("address", "component").distinct().join(entities, "component").select("address", "entity", "n_addresses", "exchanges")
