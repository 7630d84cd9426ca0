"""Candle pages exploded into candles, deduplicated into daily closes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.columns import nan_to_null
from flowlens.sources.payloads import CANDLES


def union_pages(*pages: DataFrame) -> DataFrame:
    """Append landed page tables by column name, keeping repeated pages."""
    out = pages[0]
    for p in pages[1:]:
        out = out.unionByName(p)
    return out


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add ``candles`` (array of candle arrays) and ``good``: http 200 and a body
    that is one well-formed JSON array of arrays.  Error objects and cut-off
    text are not good (the strict length check keeps a lenient parse from
    returning the prefix of a cut-off page)."""
    parsed = F.from_json("body", CANDLES)
    ok = (F.col("http_status") == 200) & F.json_array_length("body").isNotNull()
    return pages.withColumn("candles", F.when(ok, parsed)) \
        .withColumn("good", F.col("candles").isNotNull())


def page_rejects(pages: DataFrame) -> DataFrame:
    """Error pages and unparsable bodies, kept with their raw text."""
    return parse_pages(pages).where(~F.col("good")).drop("candles", "good")


def explode_candles(pages: DataFrame) -> DataFrame:
    """One row per candle of each good page (pages landed twice included)."""
    p = parse_pages(pages).where("good")
    c = p.select("page_id", "symbol", "page_no", "fetched_at", F.posexplode("candles").alias("position", "candle"))
    open_ms = F.get("candle", 0).try_cast("bigint")
    close = nan_to_null(F.get("candle", 4).try_cast("double"))
    return c.select(
        "page_id", F.col("position").cast("int").alias("position"), "symbol", "page_no",
        open_ms.alias("open_time_ms"), F.to_date(F.timestamp_millis(open_ms)).alias("day"),
        close.alias("close"), "fetched_at",
    )


def daily_closes(candles: DataFrame) -> DataFrame:
    """One close per (symbol, day): the candle on the lowest page_no wins, then
    the earliest fetched_at (page_id and position make the choice total)."""
    order = F.struct("page_no", "fetched_at", "page_id", "position")
    return (candles.where(F.col("day").isNotNull())
            .groupBy("symbol", "day")
            .agg(F.min_by("close", order).alias("price_usd")))
