"""Price jobs over landed candle pages: candles, daily closes, returns, audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.functions.stats import pearson
from flowlens.operators import candles as C
from flowlens.operators import series as S
from flowlens.sources import tables
from flowlens.sources.store import TableStore

MAIN_SYMBOL = "ETHUSDT"


def candles_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.explode_candles(tables.kline_pages(spark, data_dir)).drop("fetched_at")


def price_series(candles: DataFrame) -> DataFrame:
    """Close, simple return and 7-day rolling volatility per symbol and day."""
    d = C.daily_closes(candles)
    d = S.add_returns(d, "price_usd", keys=["symbol"])
    d = S.add_rolling_std(d, "daily_return", "rolling_vol_7d", 7, keys=["symbol"])
    return d.select("symbol", "day", "price_usd", "daily_return", "rolling_vol_7d")


def price_daily_df(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_series(C.explode_candles(tables.kline_pages(spark, data_dir)))


def main_price(spark: SparkSession, data_dir: str, symbol: str = MAIN_SYMBOL) -> DataFrame:
    """Daily price rows of one symbol: the full history, so returns and
    volatility of the first flow day are defined."""
    return price_daily_df(spark, data_dir).where(F.col("symbol") == symbol).drop("symbol")


def price_daily(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Daily close, return and volatility per trading pair.  Error pages and
    unparsable bodies go to a rejects table; the main pair replaces fact_eth_price."""
    store = store or TableStore.for_input(spark, data_dir)
    pages = tables.kline_pages(spark, data_dir)
    store.replace("kline_page_rejects", C.page_rejects(pages))
    all_pairs = store.replace("price_daily", price_series(C.explode_candles(pages)))
    store.replace("fact_eth_price", all_pairs.where(F.col("symbol") == MAIN_SYMBOL).drop("symbol"))
    return all_pairs


def kline_page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair: pages, error pages, page numbers, candle days, overlaps and revisions."""
    pages = C.parse_pages(tables.kline_pages(spark, data_dir))
    per_symbol = pages.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.sum(F.when(~F.col("good"), 1).otherwise(0)).cast("bigint").alias("n_error_pages"),
        F.countDistinct(F.when(F.col("good"), F.col("page_no"))).alias("n_page_nos"),
    )
    candles = C.explode_candles(tables.kline_pages(spark, data_dir)).where(F.col("day").isNotNull())
    per_day = candles.groupBy("symbol", "day").agg(
        F.countDistinct("page_no").alias("_pages"),
        F.countDistinct(F.coalesce(F.col("close").cast("string"), F.lit("null"))).alias("_closes"),
    )
    days = per_day.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.sum(F.when(F.col("_pages") >= 2, 1).otherwise(0)).cast("bigint").alias("n_overlap_days"),
        F.sum(F.when((F.col("_pages") >= 2) & (F.col("_closes") >= 2), 1).otherwise(0)).cast("bigint")
        .alias("n_revised_days"),
    )
    out = per_symbol.join(days, "symbol", "left")
    return out.select("symbol", "n_pages", "n_error_pages", "n_page_nos",
                      F.coalesce("n_days", F.lit(0)).cast("bigint").alias("n_days"),
                      F.coalesce("n_overlap_days", F.lit(0)).cast("bigint").alias("n_overlap_days"),
                      F.coalesce("n_revised_days", F.lit(0)).cast("bigint").alias("n_revised_days"))


def price_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair: span of its daily history, missing days inside it, the longest gap."""
    p = price_daily_df(spark, data_dir)
    w = Window.partitionBy("symbol").orderBy("day")
    p = p.withColumn("_gap", F.datediff("day", F.lag("day").over(w)) - 1)
    return p.groupBy("symbol").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("n_days"),
        (F.datediff(F.max("day"), F.min("day")) + 1 - F.count(F.lit(1))).cast("bigint").alias("n_missing"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("int").alias("longest_gap"),
        F.sum(F.when(F.col("price_usd").isNull(), 1).otherwise(0)).cast("bigint").alias("n_null_price"),
    )


def symbol_return_correlation(spark: SparkSession, data_dir: str, base: str = MAIN_SYMBOL) -> DataFrame:
    """Correlation of each other pair's daily return with the base pair's, same day."""
    p = price_daily_df(spark, data_dir)
    base_ret = p.where(F.col("symbol") == base).select("day", F.col("daily_return").alias("_base"))
    others = p.where(F.col("symbol") != base).select("symbol", "day", "daily_return")
    j = others.join(base_ret, "day").where(F.col("daily_return").isNotNull() & F.col("_base").isNotNull())
    return (others.select("symbol").distinct()
            .join(j.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_pairs"),
                                          pearson("daily_return", "_base", 3).alias("corr")), "symbol", "left")
            .select("symbol", F.coalesce("n_pairs", F.lit(0)).cast("bigint").alias("n_pairs"), "corr"))


def volatility_leaders_daily(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per day, the k pairs with the highest 7-day volatility (ties by symbol)."""
    p = price_daily_df(spark, data_dir).where(F.col("rolling_vol_7d").isNotNull())
    w = Window.partitionBy("day").orderBy(F.col("rolling_vol_7d").desc(), F.col("symbol").asc())
    return (p.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("day", "rank", "symbol", "rolling_vol_7d"))
