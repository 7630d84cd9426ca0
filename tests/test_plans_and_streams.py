"""Resumable and idempotent builds, merge upsert, streaming jobs against batch."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flowlens.jobs import flows, network, prices
from flowlens.plans import backfill, merge, warehouse
from flowlens.sources.store import TableStore
from flowlens.streaming import jobs as streams


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _stop_at(monkeypatch, store, write: int):
    """Let the store's n-th partitioned write fail, as when a job is stopped."""
    original, calls = store.write_partitions, []

    def failing(*args):
        calls.append(args)
        if len(calls) == write:
            raise KeyboardInterrupt
        original(*args)

    monkeypatch.setattr(store, "write_partitions", failing)


def test_backfill_resumes_after_a_stop_and_reruns_idempotently(spark, sf01, store, monkeypatch):
    whole = flows.all_days_flows_df(spark, sf01)
    with monkeypatch.context() as stopped, pytest.raises(KeyboardInterrupt):
        _stop_at(stopped, store, 3)
        backfill.exchange_flows_backfill(spark, sf01, batch_days=20, store=store)
    part = store.read_partitions(backfill.TABLE, "day", backfill.SCHEMA)
    assert 0 < part.count() < whole.count()
    done = backfill.exchange_flows_backfill(spark, sf01, batch_days=20, store=store)
    again = backfill.exchange_flows_backfill(spark, sf01, batch_days=20, store=store)
    assert _same(done, whole) and _same(again, whole)
    assert done.count() == done.select("day").distinct().count()


def test_traces_that_land_late_are_counted_by_backfill_and_merge(spark, sf01, store, tmp_path):
    """The second half of the traces lands after the first run, on dates and days that it had finished."""
    from flowlens.sources import tables
    landing = str(tmp_path / "landing")
    tables.address_labels(spark, sf01).write.parquet(f"{landing}/address_labels.parquet")
    traces = tables.traces(spark, sf01)
    early = F.pmod(F.xxhash64("tx_hash"), F.lit(2)) == 0
    traces.where(early).write.parquet(f"{landing}/traces.parquet")
    jobs = (backfill.exchange_flows_backfill, merge.exchange_flows_merge_upsert)
    for job in jobs:
        assert _same(job(spark, landing, store=store), flows.all_days_flows_df(spark, landing))
    traces.where(~early).write.mode("append").parquet(f"{landing}/traces.parquet")
    for job in jobs:
        assert _same(job(spark, landing, store=store), flows.all_days_flows_df(spark, sf01))


def test_jobs_may_commit_at_the_same_time(spark, store):
    from concurrent.futures import ThreadPoolExecutor
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda n: store.commit_partitions("t", [n], "a"), range(12)))
    assert store.committed_partitions("t").count() == 12


def test_a_renamed_column_fails_the_next_read_in_the_same_session(spark, tmp_path):
    from flowlens.sources import tables
    from tests.rows import trace, traces_df
    path = f"{tmp_path}/traces.parquet"
    good = traces_df(spark, [trace("0x1", frm="0xa", to="0xb")])
    good.write.parquet(path)
    assert tables.traces(spark, str(tmp_path)).count() == 1
    good.withColumnRenamed("value", "amount").write.mode("overwrite").parquet(path)
    with pytest.raises(ValueError, match="value"):
        tables.traces(spark, str(tmp_path))


def test_backfill_ignores_an_attempt_that_never_committed(spark, sf01, store):
    bogus = flows.all_days_flows_df(spark, sf01).withColumn("eth_inflow", F.lit(-1.0))
    store.write_partitions(backfill.TABLE, bogus, "day", "stopped")
    out = backfill.exchange_flows_backfill(spark, sf01, store=store)
    assert out.where(F.col("eth_inflow") < 0).count() == 0


def test_merge_upsert_equals_the_batch_flows_and_reads_only_new_deliveries(spark, sf01, store):
    from flowlens.jobs.common import exchange_set
    from flowlens.sources import tables
    final = merge.exchange_flows_merge_upsert(spark, sf01, store=store)
    assert _same(final, flows.all_days_flows_df(spark, sf01))
    assert _same(merge.exchange_flows_merge_upsert(spark, sf01, store=store), final)
    one = merge.delivered_transfers(tables.traces(spark, sf01), exchange_set(spark, sf01), [dt.date(2025, 11, 15)])
    assert "GreaterThanOrEqual(ingested_at" in one._jdf.queryExecution().executedPlan().toString()


def test_full_build_twice_gives_the_same_outputs(spark, sf01, store):
    a = warehouse.liquidity_full_build(spark, sf01, store=store)
    b = warehouse.liquidity_full_build(spark, sf01, store=store)
    assert _same(a, b)
    assert a.columns == ["day", "eth_inflow", "eth_outflow", "netflow_eth", "sample_block_number", "block_tx_count",
                         "block_gas_used_ratio", "block_base_fee_gwei", "price_usd", "daily_return", "rolling_vol_7d",
                         "next_day_return", "fee_spike"]
    assert a.count() == a.select("day").distinct().count() == flows.daily_flows_df(spark, sf01).count()
    assert a.where(F.col("fee_spike").isNull()).count() == 0
    view = spark.table(store.catalog_name(warehouse.VIEW_NAME))
    assert _same(view, a.drop("next_day_return", "fee_spike"))
    csv = spark.read.option("header", True).csv(f"{store.root}/cex_eth_liquidity_full.csv")
    assert csv.count() == a.count()


def test_lazy_analysis_equals_the_built_table(spark, sf01, store):
    built = warehouse.liquidity_features(spark, sf01, store=store)
    assert _same(built, warehouse.analysis_rows(spark, sf01))


def test_store_reads_only_committed_versions(spark, tmp_path):
    s = TableStore(spark, str(tmp_path / "s"))
    s.replace("t", spark.range(3))
    spark.range(100).write.parquet(s.path("t", "99999999T999999999999_partial"))
    assert s.read("t").count() == 3


def test_streams_equal_their_batch_jobs_and_resume(spark, sf01, tmp_path):
    s = TableStore(spark, str(tmp_path / "streams"))
    f1 = streams.exchange_flows_stream(spark, sf01, store=s)
    assert _same(f1, flows.all_days_flows_df(spark, sf01))
    assert _same(streams.exchange_flows_stream(spark, sf01, store=s), f1)
    d1 = streams.trace_dedup_stream(spark, sf01, store=s)
    assert d1.count() == d1.select("tx_hash", "trace_address").distinct().count()
    assert streams.trace_dedup_stream(spark, sf01, store=s).count() == d1.count()
    m = streams.block_metrics_stream(spark, sf01, store=s)
    assert _same(m, network.block_metrics_all_df(spark, sf01)[0])
    c = streams.candle_close_upsert_stream(spark, sf01, store=s)
    assert _same(c, prices.price_daily_df(spark, sf01).select("symbol", "day", "price_usd"))


def test_streams_resume_from_checkpoint_as_files_land(spark, sf01, tmp_path):
    """Traces land in two files (split by delivery date, repeats straddling the
    split); each run drains what has landed and resumes from its checkpoint."""
    import pyarrow as pa
    import pyarrow.compute as pc
    import pyarrow.parquet as pq
    landing = tmp_path / "landing"
    landing.mkdir()
    for name in ("address_labels", "block_times"):
        pq.write_table(pq.read_table(f"{sf01}/{name}.parquet"), landing / f"{name}.parquet")
    traces = pq.read_table(f"{sf01}/traces.parquet")
    ingested = traces.column("ingested_at").to_pylist()
    median = sorted(ingested)[len(ingested) // 2]
    at = pa.scalar(median, type=traces.schema.field("ingested_at").type)
    first = traces.filter(pc.less(traces.column("ingested_at"), at))
    rest = traces.filter(pc.greater_equal(traces.column("ingested_at"), at))
    s = TableStore(spark, str(tmp_path / "out"))
    pq.write_table(first, landing / "traces-0001.parquet")
    part = streams.exchange_flows_stream(spark, str(landing), store=s)
    dedup_part = streams.trace_dedup_stream(spark, str(landing), store=s).count()
    assert part.count() > 0
    pq.write_table(rest, landing / "traces-0002.parquet")
    full = streams.exchange_flows_stream(spark, str(landing), store=s)
    assert _same(full, flows.all_days_flows_df(spark, sf01))
    dedup = streams.trace_dedup_stream(spark, str(landing), store=s)
    assert dedup.count() == dedup.select("tx_hash", "trace_address").distinct().count() > dedup_part


def test_streams_read_a_table_stored_as_a_folder(spark, sf01, tmp_path):
    from flowlens.sources import tables
    tables.traces(spark, sf01).repartition(3).write.parquet(f"{tmp_path}/in/traces.parquet")
    out = streams.trace_dedup_stream(spark, f"{tmp_path}/in", store=TableStore(spark, f"{tmp_path}/out"))
    assert out.count() == tables.traces(spark, sf01).select("tx_hash", "trace_address").distinct().count()
