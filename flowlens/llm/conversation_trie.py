"""The prefix trie of conversations: which openings they share, and what sharing them saves.

A node stands for a sequence of first turns; all conversations that begin with
it are its members.  A model that has read a shared opening once need not read
it again for the other members, which is what ``saved_tokens`` adds up.

A conversation may be very long and an opening very common, so neither is put
into one task: turns are dealt out by ranges of their order, a prefix is known by
128 bits of hashes that are combined range by range, and sums over subtrees come
from tree contraction.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.llm.trees import subtree_totals
from flowlens.operators.joins import look_up
from flowlens.session import checkpoint_root

_KEY = ["depth", "high", "low"]         # a node: its depth and the hash of its turns
_MAX_LOOKUP_ROWS = 500_000              # parents that are broadcast; more are joined by a shuffle


def _up_to_here(placed: DataFrame, order: list[str], combine, names: dict[str, str], join) -> DataFrame:
    """Add a column for each of ``names``: the one it is named for, combined over the conversation's turns up to this one.

    Each range is combined on its own and then joined with what the ranges before it have.
    """
    earlier = Window.partitionBy("conv_id").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = (placed.groupBy("conv_id", "_range").agg(*[combine(value).alias(f"_part_{name}") for value, name in names.items()])
              .select(F.col("conv_id").alias("_conv"), F.col("_range").alias("_at"),
                      *[F.coalesce(combine(f"_part_{name}").over(earlier), F.lit(0)).alias(f"_before_{name}") for name in names.values()]))
    within = Window.partitionBy("conv_id", "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    here = placed.select("*", *[combine(value).over(within).alias(f"_here_{name}") for value, name in names.items()])
    return (here.join(before, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("_range") == F.col("_at")))
            .select(*placed.columns, *[join(F.col(f"_here_{name}"), F.col(f"_before_{name}")).alias(name) for name in names.values()]))


def _hashed_turns(turns: DataFrame) -> DataFrame:
    """turns -> (conv_id, depth, tag_high, tag_low, high, low, size): each turn's hashes, and those of the prefix it ends.

    A prefix's hash is the XOR of its turns' tags, which depend on the turn's
    depth, so the order of turns counts.
    """
    spark = turns.sparkSession
    text, role = (F.coalesce(c, F.lit("")) for c in ("text", "role"))
    rows = turns.select("conv_id", "turn", role.alias("role"), F.octet_length(text).cast("long").alias("size"),
                        F.xxhash64(F.lit(1), role, text).alias("high"), F.xxhash64(F.lit(2), text, role).alias("low"), F.lit(1).cast("long").alias("one"))
    order = ["turn", "role", "high", "low"]
    placed = (rows.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "conv_id", *order)
              .withColumn("_range", F.spark_partition_id()).checkpoint())
    tagged = (_up_to_here(placed, order, F.sum, {"one": "depth"}, lambda a, b: a + b)
              .select("conv_id", "_range", "depth", "size", *[F.xxhash64("depth", part).alias(f"tag_{part}") for part in ("high", "low")]).checkpoint())
    return _up_to_here(tagged, ["depth"], F.bit_xor, {"tag_high": "high", "tag_low": "low"}, lambda a, b: a.bitwiseXOR(b)).drop("_range").checkpoint()


def list_checksums(members: DataFrame, keys: list[str], value: str) -> DataFrame:
    """members(keys, value) -> keys and ``sha256``: the checksum of the values in order, joined by commas.

    A list may be too long for one task's memory.  Ranges of it become texts
    first, and the checksum runs over these, one after the other.
    """
    spark = members.sparkSession
    pieces = (members.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *keys, value)
              .groupBy(*keys, F.spark_partition_id().alias("_range"))
              .agg(F.array_join(F.sort_array(F.collect_list(value)).cast("array<string>"), ",").alias("_piece")))
    schema = ", ".join(f"{k} {dict(members.dtypes)[k]}" for k in keys) + ", sha256 string"

    def checksums(batches):
        open_key = digest = None
        for batch in batches:
            done = []
            for *key, piece in batch.itertuples(index=False, name=None):
                if key != open_key:
                    if digest:
                        done.append((*open_key, digest.hexdigest()))
                    open_key, digest = key, hashlib.sha256(piece.encode())
                else:
                    digest.update(b"," + piece.encode())
            yield pd.DataFrame(done, columns=[*keys, "sha256"])
        if digest:
            yield pd.DataFrame([(*open_key, digest.hexdigest())], columns=[*keys, "sha256"])

    return pieces.repartition(*keys).sortWithinPartitions(*keys, "_range").select(*keys, "_piece").mapInPandas(checksums, schema)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """turns(conv_id, turn, role, text) -> one row per node of the trie.

    Turns are ordered by ``turn``, NULL first; equal ones come in a fixed order
    and each counts.  A NULL role or text is an empty one.  ``conversations``
    (conv_id) may name conversations without any turn: they are members of the
    root only.  Without any conversation there is no node.

    ``conv_id`` is the node's smallest member and names it together with
    ``depth``; ``parent_conv_id`` is the same for its parent.  ``n_leaves`` and
    ``saved_tokens`` (in bytes of text) are sums over the node's subtree, and
    ``ends_sha256`` is a checksum of the conversations that end at the node.
    """
    spark = turns.sparkSession
    checkpoint_root(spark)
    hashed = _hashed_turns(turns)
    # all tags of a conversation together are the hash of the node where it ends
    ends = hashed.groupBy("conv_id").agg(F.count(F.lit(1)).alias("depth"), F.bit_xor("tag_high").alias("high"), F.bit_xor("tag_low").alias("low"))
    if conversations is not None:
        no_turn = F.lit(0).cast("long")
        silent = conversations.select("conv_id").distinct().join(ends.select(F.col("conv_id").alias("_conv")), F.col("conv_id") == F.col("_conv"), "left_anti")
        ends = ends.union(silent.select("conv_id", no_turn, no_turn, no_turn))
    ends = ends.checkpoint()
    above = [F.col(part).bitwiseXOR(F.col(f"tag_{part}")).alias(f"above_{part}") for part in ("high", "low")]
    openings = (hashed.select(*_KEY, *above, "conv_id", "size").groupBy(*_KEY, "above_high", "above_low")
                .agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("size").alias("size")))
    nothing = F.lit(0).cast("long")
    root = (ends.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
            .select(*[nothing.alias(c) for c in [*_KEY, "above_high", "above_low"]], "conv_id", "n_convs", nothing.alias("size")))

    def name(depth: Column, high: str, low: str) -> Column:
        return F.concat_ws(" ", depth, F.col(high), F.col(low))

    nodes = (openings.union(root).withColumn("node", F.monotonically_increasing_id())
             .withColumn("name", name(F.col("depth"), "high", "low"))
             .withColumn("above", F.when(F.col("depth") > 0, name(F.col("depth") - 1, "above_high", "above_low"))).checkpoint())
    children = nodes.where("above is not null").groupBy(F.col("above").alias("_name")).agg(F.count(F.lit(1)).alias("n_children"))
    inner = nodes.join(children, F.col("name") == F.col("_name")).select("name", "n_children", F.struct("node", "conv_id").alias("it")).checkpoint()
    placed = look_up(nodes, "above", inner, "name", F.col("it"), "parent", max_rows=_MAX_LOOKUP_ROWS)
    linked = (placed.join(inner.select(F.col("it.node").alias("_node"), "n_children"), F.col("node") == F.col("_node"), "left")
              .select(*_KEY, "node", "conv_id", "n_convs", F.coalesce("n_children", nothing).alias("n_children"), "size",
                      F.col("parent.node").alias("parent"), F.col("parent.conv_id").alias("parent_conv_id")).checkpoint())
    totals = subtree_totals(linked.select(
        "node", "parent", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens")), ["n_leaves", "saved_tokens"]).withColumnRenamed("node", "_node")
    checksums = list_checksums(ends, _KEY, "conv_id").select(*[F.col(k).alias(f"_{k}") for k in _KEY], "sha256")
    same = (F.col("depth") == F.col("_depth")) & (F.col("high") == F.col("_high")) & (F.col("low") == F.col("_low"))
    return (linked.join(totals, F.col("node") == F.col("_node")).join(checksums, same, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
