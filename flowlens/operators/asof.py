"""Backward as-of joins: of a day calendar to timestamped rows, and of rows to the events of their own key.

For each calendar day d, find the row with the greatest timestamp at or
before d + ``offset_s`` seconds (the anchor), the highest ``tiebreak`` on
equal timestamps.  Spark has no as-of join, and an inequality join would be a
nested loop, so:

1. give each row the first anchor at or after it: ``ceil((ts - offset) / 86400)``
   as an epoch day;
2. keep the latest row per anchor day (a grouped max of a struct: partial
   aggregation, no row ever collected);
3. union those per-day winners with the calendar and carry the latest winner
   forward in day order.

Step 3 sees at most one row per day on each side, so its single ordered
window is bounded by the calendar, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.session import checkpoint_root

SECONDS_PER_DAY = 86400


def asof_daily(calendar: DataFrame, rows: DataFrame, ts_s: str, tiebreak: str, offset_s: int,
               payload=()) -> DataFrame:
    """calendar(day) x rows(ts_s epoch seconds, tiebreak, payload...) -> day, anchor_s, winner fields.

    Days before every row get no output row.
    """
    fields = [ts_s, tiebreak, *payload]
    bucket = F.ceil((F.col(ts_s) - F.lit(offset_s)) / F.lit(SECONDS_PER_DAY)).cast("int")
    winners = (rows.select(bucket.alias("_eday"), F.struct(*fields).alias("_w"))
               .groupBy("_eday").agg(F.max("_w").alias("_w")))
    cal = calendar.select(F.unix_date("day").alias("_eday")).distinct().withColumn("_cal", F.lit(True))
    both = winners.join(cal, "_eday", "full")
    w = Window.orderBy("_eday").rowsBetween(Window.unboundedPreceding, 0)
    filled = both.withColumn("_w", F.last("_w", ignorenulls=True).over(w))
    return (filled.where(F.col("_cal") & F.col("_w").isNotNull())
            .select(F.date_from_unix_date("_eday").alias("day"),
                    (F.col("_eday").cast("long") * SECONDS_PER_DAY + offset_s).alias("anchor_s"),
                    *[F.col(f"_w.{f}").alias(f) for f in fields]))


def latest_event(rows: DataFrame, keys: list[str], at: str, event: str, name: str, span: int) -> DataFrame:
    """Add ``name``, a struct of ``at`` and ``event``: the latest event of the same keys at or before the row.

    Rows whose ``event`` is NULL are none themselves; keys hold no NULL.  ``at``
    is a whole number; a negated time finds the next event instead.  A key is cut
    into spans of that length, so one with very many rows is spread over many
    tasks; the last event of each span is handed on to the later ones.
    """
    checkpoint_root(rows.sparkSession)
    found = F.when(F.col(event).isNotNull(), F.struct(at, event))
    placed = rows.withColumn("_span", F.floor(F.col(at) / span)).checkpoint()
    earlier = Window.partitionBy(*keys).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = (placed.groupBy(*keys, "_span").agg(F.max(found).alias("_last"))
                 .select(*keys, "_span", F.max("_last").over(earlier).alias("_before")))
    within = Window.partitionBy(*keys, "_span").orderBy(at).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (placed.withColumn("_own", F.max(found).over(within)).join(handed_on, [*keys, "_span"])
            .select(*rows.columns, F.coalesce("_own", "_before").alias(name)))
