"""Join helpers: size-checked broadcast and a salted fallback for hot keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup side, in rows, that is broadcast to every executor.  Address
# sets and daily tables stay far below it; above it the join shuffles.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(small: DataFrame, max_rows: int | None = None) -> tuple[DataFrame, bool]:
    """Return ``(side, broadcast?)``: the side wrapped in a broadcast hint only when
    its row count is proven to be at most ``max_rows`` (default: BROADCAST_MAX_ROWS).

    The count is one action on the (small) lookup side at plan time.
    """
    n = small.count()
    if n <= (BROADCAST_MAX_ROWS if max_rows is None else max_rows):
        return F.broadcast(small), True
    return small, False


def look_up(big: DataFrame, big_key: str, small: DataFrame, small_key: str, value: Column, name: str,
            salt_buckets: int = 64, max_rows: int | None = None) -> DataFrame:
    """Add column ``name``: ``value`` of the row of ``small`` whose key is ``big[big_key]``, else NULL.

    ``small`` must hold each key once.  A small one is broadcast, so the big side
    is not shuffled at all; hot keys (one exchange wallet in a tenth of all
    transfers) then cost nothing.  A large one falls back to a shuffle join, in
    which each hot key is salted and so spread over ``salt_buckets`` tasks instead
    of landing in one.  A key is hot if it has over a thousandth of all rows, so
    there are fewer than a thousand.  A stream is not counted, and its keys are
    not salted: its batches are as small as they are asked to be.
    """
    side, is_broadcast = broadcast_if_small(small.select(F.col(small_key).alias("_key"), value.alias(name)), max_rows)
    if is_broadcast:
        return big.join(side, F.col(big_key) == F.col("_key"), "left").drop("_key")
    hot = []
    if not big.isStreaming:
        often = F.lit(big.count() / 1000)
        hot = [r[0] for r in big.where(F.col(big_key).isNotNull()).groupBy(big_key).count().where(F.col("count") > often).collect()]
    salted = side.withColumn("_side_salt", F.explode(F.sequence(
        F.lit(0), F.when(F.col("_key").isin(hot), salt_buckets - 1).otherwise(0))))
    # a hash of the whole row: deterministic, so a recomputed task after a
    # lost executor routes every row exactly as before
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(salt_buckets)).cast("int")
    probe = big.withColumn("_salt", F.when(F.col(big_key).isin(hot) | F.col(big_key).isNull(), spread).otherwise(0))
    return probe.join(salted, (F.col(big_key) == F.col("_key")) & (F.col("_salt") == F.col("_side_salt")), "left") \
        .drop("_key", "_salt", "_side_salt")


def flag_members(big: DataFrame, big_key: str, members: DataFrame, member_key: str,
                 flag: str, salt_buckets: int = 64, max_rows: int | None = None) -> DataFrame:
    """Add boolean column ``flag``: whether ``big[big_key]`` is in ``members[member_key]``, which holds each key once."""
    out = look_up(big, big_key, members, member_key, F.lit(True), flag, salt_buckets, max_rows)
    return out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
