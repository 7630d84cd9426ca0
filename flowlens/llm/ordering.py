"""Exact running totals over a global order, without putting a group into one task.

A window over a whole table, or over one very large source, runs in a single
task.  Here the rows are dealt out by range of the order, so that a large group
spans many partitions; totals of the partitions before it then complete each
partition's own running total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.session import checkpoint_root


def running_total(rows: DataFrame, order: list[str], value: str, total: str, by: list[str] | None = None) -> DataFrame:
    """Add ``total``: the sum of ``value`` up to and including the row, in ``order``, per ``by``.

    ``order`` should tell all rows apart; rows that it does not tell apart get
    an arbitrary order among themselves.  Both ``rows`` and the result should
    be narrow: they are sampled once for the ranges, and written once to the
    checkpoint folder, which fixes each row's partition.
    """
    by = by or []
    spark = rows.sparkSession
    checkpoint_root(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = rows.repartitionByRange(n, *by, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = (placed.groupBy("_range", *by).agg(F.sum(value).alias("_sum"))
              .select(F.col("_range").alias("_range_b"), *[F.col(c).alias(f"{c}_b") for c in by],
                      F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before")))
    match = F.col("_range") == F.col("_range_b")
    for c in by:
        match = match & F.col(c).eqNullSafe(F.col(f"{c}_b"))
    within = (Window.partitionBy("_range", *by).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (placed.withColumn(total, F.sum(value).over(within)).join(before, match)
            .withColumn(total, F.col(total) + F.col("_before")).select(*rows.columns, total))
