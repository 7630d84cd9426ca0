"""Exchange wallet structure: clusters of wallets and deposit-address discovery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.columns import eth_from_parts, wei_high, wei_low
from flowlens.jobs.common import exchange_set
from flowlens.operators import labels as L
from flowlens.operators import transfers as X
from flowlens.operators.graph import connected_components
from flowlens.operators.joins import broadcast_if_small
from flowlens.session import checkpoint_root
from flowlens.sources import tables


def exchange_wallet_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exchange wallets grouped into clusters connected by transfers between them."""
    t = X.internal_transfers(tables.traces(spark, data_dir), exchange_set(spark, data_dir))
    cc = connected_components(t.select("from_address", "to_address"), "from_address", "to_address")
    return cc.select(F.col("vertex").alias("address"), "component", "size")


def deposit_address_clustering(spark: SparkSession, data_dir: str, min_share: float = 0.9,
                               min_forwards: int = 1, min_sources: int = 1) -> DataFrame:
    """Per-user deposit addresses of exchanges, found by how they forward funds.

    A deposit address is a non-exchange address that (1) sends to the wallets
    of exactly one exchange brand, (2) sends at least ``min_share`` of all the
    ether it sends there, in at least ``min_forwards`` transfers, (3) was paid
    by at least ``min_sources`` distinct non-exchange addresses, the users whose
    deposits it collects, (4) passes on what it was paid: at least ``min_share``
    of it and no more than all, and (5) never receives from an exchange.  An
    ordinary customer fails (4) or (5): they pay in ether of their own, keep some,
    or withdraw.  Each is attributed to that brand; with
    the labelled wallets they form the grown exchange set (``grown_exchange_set``).

    The traces are read once: counted transfers are reduced to an edge list,
    one row per (sender, receiver) pair with exact sums and counts (partial
    aggregation first, so a hot wallet costs nothing), checkpointed, and the
    three tests read that edge list.
    """
    checkpoint_root(spark)
    labels = tables.address_labels(spark, data_dir)
    cex = exchange_set(spark, data_dir)
    counted = X.flag_exchange_endpoints(X.counted_candidates(tables.traces(spark, data_dir)), cex).distinct()
    edges = (counted.groupBy("from_address", "to_address", "from_cex", "to_cex")
             .agg(F.count(F.lit(1)).alias("n"), F.sum(wei_high("value_wei")).alias("_h"),
                  F.sum(wei_low("value_wei")).alias("_l")).checkpoint())
    paid_out = edges.where("from_cex").select(F.col("to_address").alias("from_address")).distinct()
    edges = edges.where(~F.col("from_cex"))
    brands, _ = broadcast_if_small(L.address_exchange(labels))
    forwards = (edges.where(F.col("to_cex")).join(brands, edges["to_address"] == brands["address"])
                .groupBy("from_address").agg(
                    F.countDistinct("exchange").alias("n_brands"), F.min("exchange").alias("exchange"),
                    F.sum("n").alias("n_forwards"), F.sum("_h").alias("_fh"), F.sum("_l").alias("_fl")))
    forwards = forwards.where((F.col("n_brands") == 1) & (F.col("n_forwards") >= min_forwards))
    out_total = edges.groupBy("from_address").agg(F.sum("_h").alias("_th"), F.sum("_l").alias("_tl"))
    sources = (edges.where(~F.col("to_cex"))
               .groupBy(F.col("to_address").alias("from_address")).agg(
                   F.count(F.lit(1)).alias("n_sources"), F.sum("_h").alias("_rh"), F.sum("_l").alias("_rl")))
    j = forwards.join(out_total, "from_address").join(sources, "from_address").join(paid_out, "from_address", "left_anti")
    passed_on = F.try_divide(eth_from_parts("_fh", "_fl"), eth_from_parts("_rh", "_rl"))
    j = j.where(passed_on.between(min_share, 1 + 1e-9))
    fwd_eth = eth_from_parts("_fh", "_fl")
    tot_eth = eth_from_parts("_th", "_tl")
    share = F.try_divide(fwd_eth, tot_eth)
    return (j.select(F.col("from_address").alias("address"), "exchange", F.col("n_forwards").cast("bigint").alias("n_forwards"),
                     fwd_eth.alias("eth_forwarded"), share.alias("forward_share"), "n_sources")
            .where((F.col("forward_share") >= min_share) & (F.col("n_sources") >= min_sources)))


def grown_exchange_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled exchange wallets plus attributed deposit addresses, with their brand."""
    labelled = L.address_exchange(tables.address_labels(spark, data_dir)).withColumn("origin", F.lit("label"))
    found = deposit_address_clustering(spark, data_dir).select("address", "exchange").withColumn(
        "origin", F.lit("deposit"))
    return labelled.unionByName(found)


def grown_exchange_flows_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily flows with the grown exchange set: labelled wallets plus discovered
    deposit addresses.  A user's payment into a deposit address now counts as
    inflow, and the deposit address's forward to the hot wallet becomes an
    internal transfer, so the day's inflow is measured where users pay in."""
    grown = grown_exchange_set(spark, data_dir).select("address").distinct().cache()
    return X.daily_flows(tables.traces(spark, data_dir), grown)
