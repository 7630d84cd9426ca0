"""The analysis table kept current over deliveries equals the one made from everything delivered."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from flowlens.jobs import flows
from flowlens.plans import refresh, warehouse
from flowlens.sources import tables

COLUMN = {"traces": "ingested_at", "block_responses": "fetched_at", "kline_pages": "fetched_at"}


def _rows(frame):
    return sorted(map(tuple, frame.collect()))


def _attempts(store, name):
    return {r["part"]: r["attempt"] for r in store.committed_partitions(name).collect()}


def test_each_run_catches_up_with_what_was_delivered(spark, sf0001, tmp_path, store):
    folder = str(tmp_path / "landed")
    for name in ("address_labels", "block_times"):
        tables.read_raw(spark, sf0001, name).write.parquet(f"{folder}/{name}.parquet")

    def land(keep):
        for name, column in COLUMN.items():
            tables.read_raw(spark, sf0001, name).where(keep(F.col(column), name)).write.mode("append").parquet(f"{folder}/{name}.parquet")

    def check():
        got = refresh.liquidity_incremental_refresh(spark, folder, store=store)
        assert _rows(got) == _rows(warehouse.analysis_rows(spark, folder, flows.all_days_flows_df(spark, folder)))
        return _attempts(store, refresh.TABLE)

    late = dt.datetime(2025, 12, 20, 12, tzinfo=dt.timezone.utc)
    # the first run sees half of a delivery date, and no price at all
    land(lambda at, name: (at < late) & (name != "kline_pages"))
    first = check()
    land(lambda at, name: (at >= late) & (name != "kline_pages"))
    second = check()
    assert any(second[day] == attempt for day, attempt in first.items())       # early days stay as they were
    assert check() == second                                                  # nothing new, nothing written
    land(lambda at, name: at.isNotNull() & (name == "kline_pages"))
    check()
