"""Reports over a daily analysis table: health check, statistics, regimes,
histograms, rankings.  Each returns a DataFrame; nothing is collected.

The inputs here are daily tables (one row per day), so windows without a
partition key and exact percentiles are bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.columns import nan_to_null
from flowlens.functions.stats import pearson, quantile
from flowlens.sources.tables import require_rows

HEALTH_METRICS = ["eth_inflow", "eth_outflow", "netflow_eth", "price_usd", "daily_return",
                  "block_tx_count", "block_base_fee_gwei", "block_gas_used_ratio"]
NUMERIC_METRICS = HEALTH_METRICS + ["rolling_vol_7d", "next_day_return", "block_gas_used_ratio"]
CORRELATED = ["daily_return", "next_day_return", "block_base_fee_gwei", "block_tx_count", "block_gas_used_ratio"]
DESCRIBED = ["eth_inflow", "eth_outflow", "netflow_eth", "block_tx_count", "block_base_fee_gwei",
             "block_gas_used_ratio", "daily_return"]
TOP_COLUMNS = ["day", "netflow_eth", "eth_inflow", "eth_outflow", "price_usd", "daily_return",
               "block_base_fee_gwei", "block_tx_count", "block_gas_used_ratio"]


def nan_as_null(df: DataFrame) -> DataFrame:
    """Treat NaN as missing in every double column present."""
    doubles = {f.name for f in df.schema.fields if f.dataType.typeName() == "double"}
    return df.select(*[nan_to_null(c).alias(c) if c in doubles else F.col(c) for c in df.columns])


def present(df: DataFrame, names) -> list[str]:
    """The names of ``names`` that ``df`` has, in order; reports skip absent columns."""
    return [c for c in names if c in df.columns]


def coerce_numeric(df: DataFrame, names=NUMERIC_METRICS) -> DataFrame:
    """Make the named metric columns numeric where present: text and other
    non-numeric values become double (junk becomes NULL), NaN becomes NULL;
    integer and double columns keep their type."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in names and f.dataType.typeName() not in ("long", "integer", "short", "byte"):
            c = nan_to_null(c.try_cast("double"))
        out.append(c.alias(f.name))
    return df.select(*out)


def valid_days(df: DataFrame, column: str = "day") -> DataFrame:
    """Parse ``column`` leniently to a date and drop rows where that fails."""
    return df.withColumn(column, F.col(column).try_cast("date")).where(F.col(column).isNotNull())


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` days."""
    return df.orderBy(F.col("day").asc_nulls_last()).limit(n)


def healthcheck(view: DataFrame) -> DataFrame:
    require_rows(view, "the liquidity view")
    v = nan_as_null(view)
    return v.agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        *[F.count(c).alias(f"nn_{c}") for c in present(v, HEALTH_METRICS)],
    )


def _stack(df: DataFrame, name_col: str, items: list[tuple[str, list]]) -> DataFrame:
    """Unpivot a one-row frame of per-item columns into one row per item."""
    k = len(items[0][1])
    exprs = ", ".join(f"'{n}', " + ", ".join(f"`{c}`" for c in cols) for n, cols in items)
    out_cols = ", ".join([name_col] + [f"_c{i}" for i in range(k)])
    return df.selectExpr(f"stack({len(items)}, {exprs}) as ({out_cols})")


def correlations(analysis: DataFrame, target: str = "netflow_eth", metrics=CORRELATED) -> DataFrame:
    a = nan_as_null(analysis)
    ms = present(a, metrics)
    aggs = []
    for m in ms:
        y, x = F.col(target), F.col(m).cast("double")
        aggs += [pearson(y, x).alias(f"{m}__corr"), F.regr_count(y, x).alias(f"{m}__n")]
    one = a.agg(*aggs)
    st = _stack(one, "metric", [(m, [f"{m}__corr", f"{m}__n"]) for m in ms])
    return st.select("metric", F.col("_c0").alias("corr"), F.bround("_c0", 4).alias("corr_4dp"),
                     F.col("_c1").cast("bigint").alias("n_pairs"))


def describe(analysis: DataFrame, metrics=DESCRIBED) -> DataFrame:
    a = nan_as_null(analysis)
    ms = present(a, metrics)
    long = a.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("v")) for m in ms])).alias("x")) \
        .select("x.metric", "x.v")
    stats = long.groupBy("metric").agg(
        F.count("v").alias("n"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), quantile("v", 0.25).alias("q25"), quantile("v", 0.5).alias("q50"),
        quantile("v", 0.75).alias("q75"), F.max("v").alias("max"))
    return stats.select("metric", "n", "mean", F.when(F.col("n") >= 2, F.col("std")).alias("std"),
                        "min", "q25", "q50", "q75", "max")


def regimes(analysis: DataFrame, p: float = 0.2, value: str = "netflow_eth") -> DataFrame:
    """Outflow days (value <= the p quantile) and normal days; NULL values in neither."""
    a = nan_as_null(analysis).where(F.col(value).isNotNull())
    threshold = a.agg(quantile(value, p).alias("threshold"))
    return (a.select("day", value).crossJoin(F.broadcast(threshold))
            .select("day", value, "threshold",
                    F.when(F.col(value) <= F.col("threshold"), F.lit("outflow")).otherwise(F.lit("normal"))
                    .alias("regime")))


def regime_means(analysis: DataFrame, columns: dict[str, str], p: float = 0.2) -> DataFrame:
    """Days and means of the given columns per regime; ``columns`` maps output name to input."""
    a = nan_as_null(analysis)
    r = regimes(a, p).select("day", "regime")
    j = r.join(a.drop("threshold"), "day")
    return j.groupBy("regime").agg(F.count(F.lit(1)).alias("n_days"),
                                   *[F.avg(F.col(src).cast("double")).alias(out) for out, src in columns.items()])


def histograms(analysis: DataFrame, metrics=("netflow_eth", "block_base_fee_gwei"), bins: int = 20) -> DataFrame:
    """Equal-width bins from min to max (widened by 0.5 when equal), empty bins kept."""
    a = nan_as_null(analysis)
    long = a.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("v")) for m in metrics])).alias("x")) \
        .select("x.metric", "x.v").where(F.col("v").isNotNull())
    rng = long.groupBy("metric").agg(F.min("v").alias("lo0"), F.max("v").alias("hi0"))
    rng = rng.select("metric",
                     F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo0"),
                     F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi0"))
    rng = rng.withColumn("width", (F.col("hi0") - F.col("lo0")) / bins)
    b = F.least(F.floor((F.col("v") - F.col("lo0")) / F.col("width")) + 1, F.lit(bins)).cast("int")
    counts = long.join(F.broadcast(rng), "metric").groupBy("metric", b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = rng.select("metric", "lo0", "width", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (grid.join(counts, ["metric", "bin"], "left")
            .select("metric", "bin", (F.col("lo0") + (F.col("bin") - 1) * F.col("width")).alias("lo"),
                    (F.col("lo0") + F.col("bin") * F.col("width")).alias("hi"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def top_days(analysis: DataFrame, n: int = 15, ascending: bool = True, value: str = "netflow_eth") -> DataFrame:
    """The n days with the lowest (or highest) value; NULLs last, ties by earlier day."""
    a = nan_as_null(analysis)
    order = F.col(value).asc_nulls_last() if ascending else F.col(value).desc_nulls_last()
    w = Window.orderBy(order, F.col("day").asc())
    cols = present(a, TOP_COLUMNS)
    return a.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n).select("rank", *cols)


def spike_days(analysis: DataFrame) -> DataFrame:
    return analysis.where(F.col("fee_spike")).select("day", "block_base_fee_gwei", "netflow_eth", "daily_return")


def scatter_pairs(analysis: DataFrame, x: str = "netflow_eth", ys=("block_base_fee_gwei", "block_tx_count")) -> DataFrame:
    a = nan_as_null(analysis)
    long = a.select("day", F.col(x).alias("x"), F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("y")) for m in ys])).alias("p"))
    return (long.select(F.col("p.metric").alias("metric"), "day", "x", F.col("p.y").alias("y"))
            .where(F.col("x").isNotNull() & F.col("y").isNotNull()))


def overlay(analysis: DataFrame) -> DataFrame:
    a = nan_as_null(analysis)
    return a.select("day", F.date_format("day", "MMM dd").alias("label"), "netflow_eth", "price_usd")
