"""Statistics as aggregate expressions.

Pearson correlation and least squares are written with the ``regr_*``
aggregates: they use complete pairs only, give NULL instead of throwing on a
constant column, and merge partial results, so they run as partial/final
aggregates over any partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowlens.functions.columns import col


def pearson(y, x, min_pairs: int = 2) -> Column:
    """Pearson correlation over rows where both are non-null.

    NULL when fewer than ``min_pairs`` pairs or either side is constant.
    """
    y, x = col(y), col(x)
    r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
    return F.when(F.regr_count(y, x) >= min_pairs, r)


def ols(y, x, min_pairs: int = 3):
    """(n, slope, intercept, r2) of y on x with an intercept, as aggregate columns.

    slope, intercept and r2 are NULL with fewer than ``min_pairs`` pairs or a
    constant x.
    """
    y, x = col(y), col(x)
    n = F.regr_count(y, x)
    sxx = F.regr_sxx(y, x)
    slope = F.try_divide(F.regr_sxy(y, x), sxx)
    ok = (n >= min_pairs) & (sxx > 0)
    slope = F.when(ok, slope)
    intercept = F.when(ok, F.regr_avgy(y, x) - slope * F.regr_avgx(y, x))
    r = F.try_divide(F.regr_sxy(y, x), F.sqrt(sxx * F.regr_syy(y, x)))
    r2 = F.when(ok, r * r)
    return n, slope, intercept, r2


def quantile(c, p: float) -> Column:
    """Exact quantile with linear interpolation at position p*(n-1).

    Buffers the group's values, so use it on bounded groups (days, blocks of a
    day); ``flowlens.operators.quantiles`` handles unbounded ones.
    """
    return F.percentile(col(c), F.lit(p))
