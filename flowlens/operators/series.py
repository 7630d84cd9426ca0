"""Row-ordered window features over daily series.

``keys`` names the series (for instance the trading pair); with no keys the
window runs over one partition, which is meant for tables already reduced to
one row per day, never for raw events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _w(keys, order="day"):
    w = Window.orderBy(order)
    return Window.partitionBy(*keys).orderBy(order) if keys else w


def add_returns(df: DataFrame, price: str = "price_usd", keys=(), out: str = "daily_return") -> DataFrame:
    """Simple return f / f_prev - 1 where f is the price carried forward over NULLs.

    NULL on the first row, when f_prev is NULL or 0, or when f is NULL.
    """
    w = _w(keys)
    filled = F.last(F.col(price), ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    df = df.withColumn("_f", filled)
    prev = F.lag("_f").over(w)
    ret = F.when(prev.isNotNull() & (prev != 0) & F.col("_f").isNotNull(), F.col("_f") / prev - 1)
    return df.withColumn(out, ret).drop("_f")


def add_rolling_std(df: DataFrame, value: str, out: str, rows: int = 7, keys=()) -> DataFrame:
    """Sample std over this row and the ``rows - 1`` before it; NULL unless all are non-null."""
    w = _w(keys).rowsBetween(-(rows - 1), 0)
    return df.withColumn(out, F.when(F.count(value).over(w) == rows, F.stddev_samp(value).over(w)))


def add_rolling_mean(df: DataFrame, value: str, out: str, rows: int = 7, min_values: int = 3,
                     keys=(), count_rows: bool = False) -> DataFrame:
    """Mean over this row and the ``rows - 1`` before it, when at least
    ``min_values`` values (or rows, with ``count_rows``) are present."""
    w = _w(keys).rowsBetween(-(rows - 1), 0)
    n = F.count(F.lit(1)).over(w) if count_rows else F.count(value).over(w)
    return df.withColumn(out, F.when(n >= min_values, F.avg(value).over(w)))


def add_spike(df: DataFrame, value: str, baseline: str, out: str, factor: float = 1.25) -> DataFrame:
    """Strictly above ``factor`` x baseline; False when either side is NULL, never NULL."""
    return df.withColumn(out, F.coalesce(F.col(value) > F.col(baseline) * F.lit(factor), F.lit(False)))
