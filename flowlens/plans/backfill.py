"""Resumable backfill of daily exchange flows over the whole trace history.

Days are processed in batches of ``batch_days``.  Each batch is one scan of
the traces restricted to its block_time range (pushed to Parquet), one flow
aggregation, and one write of a day-partitioned folder of its own; only then
are its days recorded as finished, with the number of traces delivered for each
and a fingerprint of the exchange set.  A restart skips the days for which both
are still the same, and redoes those that late traces or new labels changed;
data of a batch that stopped before its record is never read.  Each day is read from exactly one finished attempt, so the table
holds each day once however often the job ran.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.functions.columns import EXCHANGE_TERMS, day_of
from flowlens.jobs.common import exchange_set
from flowlens.operators import transfers as X
from flowlens.session import new_run_id
from flowlens.sources import tables
from flowlens.sources.store import TableStore

TABLE = "exchange_flows_backfill"
SCHEMA = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("eth_inflow", T.DoubleType()),
    T.StructField("eth_outflow", T.DoubleType()),
    T.StructField("netflow_eth", T.DoubleType()),
])


def _utc(d: dt.date) -> dt.datetime:
    return dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)


def set_fingerprint(exchange_set: DataFrame) -> str:
    """Changes with any address that joins or leaves the exchange set."""
    row = exchange_set.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("address"))).first()
    return f"{row[0]}:{row[1]}"


def delivered(traces: DataFrame, date_column: str, fingerprint: str) -> dict[dt.date, str]:
    """What there is to cover for each UTC date: one small aggregate over one column."""
    counts = traces.groupBy(day_of(date_column).alias("d")).count().collect()
    return {r["d"]: f"{r['count']} traces, exchange set {fingerprint}" for r in counts}


def run_batch(traces: DataFrame, cex: DataFrame, days: list[dt.date]) -> DataFrame:
    start, end = _utc(min(days)), _utc(max(days) + dt.timedelta(days=1))
    t = traces.where((F.col("block_time") >= F.lit(start)) & (F.col("block_time") < F.lit(end)))
    flows = X.daily_flows(t, cex)
    return flows.where(F.col("day").isin(days))


def exchange_flows_backfill(spark: SparkSession, data_dir: str, batch_days: int = 31,
                            store: TableStore | None = None, terms=EXCHANGE_TERMS) -> DataFrame:
    """Compute every day that is missing or has changed, then return the whole table."""
    store = store or TableStore.for_input(spark, data_dir)
    traces = tables.traces(spark, data_dir)
    cex = exchange_set(spark, data_dir, terms=terms)
    finished = {r["part"]: r["covers"] for r in store.committed_partitions(TABLE).collect()}
    covers = delivered(traces, "block_time", set_fingerprint(cex))
    pending = sorted(d for d in covers if finished.get(d.isoformat()) != covers[d])
    for i in range(0, len(pending), batch_days):
        days = pending[i:i + batch_days]
        attempt = new_run_id()
        store.write_partitions(TABLE, run_batch(traces, cex, days), "day", attempt)
        store.commit_partitions(TABLE, days, attempt, covers)
    return store.read_partitions(TABLE, "day", SCHEMA)
