"""Exact grouped quantiles that never hold a whole group in one task.

``percentile`` buffers every value of a group; for a day of exchange
transfers that is unbounded.  Instead:

1. count the rows of each (group, value), so that a value which fills half of a
   group is one row;
2. range-partition these counts by group and value, which spreads a large group
   over many partitions, and checkpoint them, which fixes the partitions;
3. running sums within partitions, completed by the totals of the partitions
   before, tell which ranks of its group each value takes;
4. keep the values at the ranks each quantile needs (floor and ceil of p*(n-1))
   and interpolate linearly between them.

The result equals ``percentile`` (linear interpolation at position p*(n-1),
0-based).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.session import checkpoint_root


def grouped_quantiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float]) -> DataFrame:
    """keys, ``n`` and ``largest`` + one column per name in ``probs`` holding that quantile of ``value``."""
    spark = df.sparkSession
    checkpoint_root(spark)
    counts = (df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
              .groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_count")))
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    located = counts.repartitionByRange(n_parts, *keys, "_v").withColumn("_pid", F.spark_partition_id()).checkpoint()
    per_part = located.groupBy("_pid", *keys).agg(F.sum("_count").alias("_sum"), F.max("_v").alias("_max"))
    earlier = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_pid", *keys, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_pid", *keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (located.withColumn("_end", F.sum("_count").over(within)).join(offsets, ["_pid", *keys])
              .withColumn("_end", F.col("_end") + F.col("_offset")))
    totals = per_part.groupBy(*keys).agg(F.sum("_sum").alias("n"), F.max("_max").alias("largest"))

    def at(rank):
        """The value that takes a 0-based rank."""
        return F.max(F.when((rank < F.col("_end")) & (rank >= F.col("_end") - F.col("_count")), F.col("_v")))

    sides = {name: (F.floor(F.lit(p) * (F.col("n") - 1)), F.ceil(F.lit(p) * (F.col("n") - 1))) for name, p in probs.items()}
    found = ranked.join(totals, keys).groupBy(*keys, "n", "largest").agg(
        *[at(side).alias(f"_{name}_{k}") for name, both in sides.items() for k, side in enumerate(both)])
    return found.select(*keys, "n", "largest", *[
        (F.col(f"_{name}_0") + (F.lit(p) * (F.col("n") - 1) - sides[name][0]) * (F.col(f"_{name}_1") - F.col(f"_{name}_0"))).alias(name)
        for name, p in probs.items()])
