"""Connected components of an undirected edge list, as repeated DataFrame joins.

Min-label propagation: every vertex starts with the smallest id among itself
and its neighbours; each round, every vertex takes the smallest label among
itself and its neighbours, then jumps to its label's label (a vertex of the
same component), which roughly halves the remaining distance.  Rounds repeat
until no label changes.  Each round is a join and a grouped min - no vertex or
component is ever collected - and the labels are checkpointed every round so
the lineage stays short and a lost executor only costs the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.session import checkpoint_root


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """edges(src, dst) -> (vertex, component, size); component is the smallest id."""
    checkpoint_root(edges.sparkSession)
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(F.col("a") != F.col("b"))
    both = e.union(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("v")).agg(F.least(F.first("a"), F.min("b")).alias("label")).checkpoint()
    changing = not labels.isEmpty()
    while changing:
        offered = both.join(labels, both["a"] == labels["v"]).select(
            F.col("b").alias("v"), "label", F.lit(None).cast(labels.schema["label"].dataType).alias("old"))
        new = (offered.union(labels.select("v", "label", F.col("label").alias("old")))
               .groupBy("v").agg(F.min("label").alias("label"), F.max("old").alias("old")))
        # a vertex that is its own label leads nowhere further, and most labels soon are: few rows are left
        # to jump by, however many vertices carry the same label
        onward = new.where("v != label").select(F.col("v").alias("at"), F.col("label").alias("jump"))
        labels = (new.join(onward, F.col("label") == F.col("at"), "left")
                  .select("v", F.least("label", "jump").alias("label"), "old").checkpoint())
        changing = not labels.where("label != old").isEmpty()
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return (labels.join(sizes.withColumnRenamed("label", "component"), F.col("label") == F.col("component"))
            .select(F.col("v").alias("vertex"), "component", "size"))
