"""Sums over all subtrees of a forest by parallel tree contraction.

Walking a tree level by level takes as many joins as it is deep.  Here each
round of joins does two things to the nodes that are left:

* rake: leaves hand their sums to their parents and go;
* compress: of a chain of nodes with one child each, nodes that are not
  neighbours go at once, and the child of each moves up to its parent.

About a third of every chain goes in a round, so the rounds grow with the
logarithm of the depth.  A node that went as a leaf knows its total by then.
One that went from a chain keeps a note of its child and of what to add to the
child's total; at the end these notes are joined with each other until all lead
to a leaf, and give back the totals of the contracted nodes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.session import checkpoint_root, new_run_id


class _Rounds:
    """Writes each round's rows to the shared checkpoint folder and reads them back.

    A checkpoint would keep Spark's size estimate, which every join multiplies:
    after some 15 rounds it has millions of digits and planning takes longer than
    the joins.  Files have a size of their own.
    """

    def __init__(self, frame: DataFrame):
        self._root, self._number = f"{checkpoint_root(frame.sparkSession)}/tree-{new_run_id()}", 0

    def store(self, frame: DataFrame) -> DataFrame:
        self._number += 1
        path = f"{self._root}/{self._number}"
        frame.write.parquet(path)
        return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _contract(alive: DataFrame, values: list[str]) -> DataFrame:
    """One round over alive(round, node, parent, leaf, values, up_...) without the leaves, whose sums their parents get.

    ``up_x`` is what a node adds to its own total of x on the way to its parent:
    the share of the nodes that went from between the two.  A row whose parent
    went in this round names it as ``gone``, with what it has beyond this child
    in ``gone_x``.  The round is a column, so that all rounds run the same compiled code.
    """
    def priority(node: str) -> Column:
        return F.xxhash64("round", node)

    below = alive.where("parent is not null").groupBy(F.col("parent").alias("_of")).agg(
        F.count(F.when(~F.col("leaf"), 1)).alias("_open"), F.min(F.when(~F.col("leaf"), F.col("node"))).alias("_only"),
        *[F.sum(F.when(F.col("leaf"), F.col(v) + F.col(f"up_{v}"))).alias(f"_raked_{v}") for v in values])
    raked = (alive.where(~F.col("leaf")).join(below, F.col("node") == F.col("_of"), "left")
             .select("round", "node", "parent", F.coalesce("_open", F.lit(0)).alias("_open"), "_only",
                     *[(F.col(v) + F.coalesce(f"_raked_{v}", F.lit(0))).alias(v) for v in values], *[f"up_{v}" for v in values]))
    # neighbours never both have the smallest priority around them
    goes = F.coalesce((F.col("_open") == 1) & (priority("node") < priority("parent")) & (priority("node") < priority("_only"))
                      & F.col("parent").isNotNull(), F.lit(False))
    spliced = raked.where(goes).select(
        F.col("_only").alias("_child"), F.col("node").alias("gone"), F.col("parent").alias("_above"),
        *[F.col(v).alias(f"_own_{v}") for v in values], *[F.col(f"up_{v}").alias(f"_its_up_{v}") for v in values])
    zero = F.lit(0).cast("long")
    return raked.where(~goes).join(spliced, F.col("node") == F.col("_child"), "left").select(
        (F.col("round") + 1).alias("round"), "node", F.coalesce("_above", "parent").alias("parent"), (F.col("_open") == 0).alias("leaf"), "gone", *values,
        *[(F.col(f"up_{v}") + F.coalesce(f"_own_{v}", zero) + F.coalesce(f"_its_up_{v}", zero)).alias(f"up_{v}") for v in values],
        *[(F.col(f"up_{v}") + F.coalesce(f"_own_{v}", zero)).alias(f"gone_{v}") for v in values])


def subtree_totals(forest: DataFrame, values: list[str]) -> DataFrame:
    """forest(node long, parent long, values long) -> (node, values): each value summed over the node and all nodes below it.

    Nodes are distinct and not NULL; a root's parent is NULL.  A parent without a
    row of its own is ignored, so its children are roots too.  Nodes that lead
    round in a circle raise a ValueError.
    """
    rounds = _Rounds(forest)
    zero = F.lit(0).cast("long")
    alive = rounds.store(forest.select(
        F.lit(0).alias("round"), "node", "parent", F.lit(False).alias("leaf"),
        *[F.coalesce(v, zero).cast("long").alias(v) for v in values], *[zero.alias(f"up_{v}") for v in values]))
    done, notes = [], []
    while True:
        alive = rounds.store(_contract(alive, values))
        left, leaves, gone = alive.agg(F.count(F.lit(1)), F.count(F.when(F.col("leaf"), 1)), F.count("gone")).first()
        if not left:
            break
        if not leaves:
            raise ValueError("the parents lead round in a circle")
        done.append(alive.where("leaf").select("node", *values))
        if gone:
            notes.append(alive.where("gone is not null").select(
                F.col("gone").alias("node"), F.col("node").alias("child"), *[F.col(f"gone_{v}").alias(v) for v in values]))
    if not done:
        return forest.select("node", *[F.col(v).cast("long").alias(v) for v in values])
    totals = reduce(DataFrame.union, done)
    return totals.union(_expand(reduce(DataFrame.union, notes), totals, values, rounds)) if notes else totals


def _expand(notes: DataFrame, totals: DataFrame, values: list[str], rounds: _Rounds) -> DataFrame:
    """The totals of contracted nodes: notes(node, child, values) say what each has beyond its child's total.

    A child that was contracted itself has a note too; each join with the notes
    follows twice as many of them at once.
    """
    notes = rounds.store(notes)
    while True:
        onward = notes.select(F.col("node").alias("_node"), F.col("child").alias("_child"), *[F.col(v).alias(f"_{v}") for v in values])
        joined = notes.join(onward, F.col("child") == F.col("_node"), "left")
        if joined.where("_node is not null").isEmpty():
            break
        notes = rounds.store(joined.select("node", F.coalesce("_child", "child").alias("child"),
                                           *[(F.col(v) + F.coalesce(f"_{v}", F.lit(0))).alias(v) for v in values]))
    known = totals.select(F.col("node").alias("_node"), *[F.col(v).alias(f"_{v}") for v in values])
    return notes.join(known, F.col("child") == F.col("_node")).select("node", *[(F.col(v) + F.col(f"_{v}")).alias(v) for v in values])
