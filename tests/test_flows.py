"""Exchange transfer and flow semantics on made-up traces, plus invariants on sf0.01."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from flowlens.jobs import flows
from flowlens.operators import labels as L
from flowlens.operators import transfers as X
from tests.rows import UTC, addr, label, labels_df, trace, traces_df

CEX1, CEX2, USER1, USER2 = addr(1), addr(2), addr(100), addr(200)


def _cex(spark):
    return L.exchange_address_set(labels_df(spark, [label(CEX1, "Binance 1"), label(CEX2.upper().replace("0X", "0x"),
                                                                                       "Kraken 2")]))


def test_direction_counterparty_and_exclusions(spark):
    rows = [
        trace("0xa", frm=USER1, to=CEX1),                       # in
        trace("0xb", frm=CEX2, to=USER2, value="2000000000000000000"),  # out
        trace("0xc", frm=CEX1, to=CEX2),                        # exchange to exchange: neither side
        trace("0xd", frm=CEX1, to=None),                        # NULL endpoint: dropped
        trace("0xe", frm=USER1, to=USER2),                      # no exchange
        trace("0xf", frm=USER1.upper(), to=CEX1.upper()),       # 0X prefix and upper case
        trace("0xg", frm=USER1, to=CEX1, success=False),
        trace("0xh", frm=USER1, to=CEX1, success=None),
        trace("0xi", frm=USER1, to=CEX1, value="1.5"),
        trace("0xa", frm=USER1, to=CEX1),                       # repeated delivery
    ]
    t = X.exchange_transfers(traces_df(spark, rows), _cex(spark))
    got = sorted((r["tx_hash"], r["direction"], r["exchange_address"], r["counterparty"], r["value_eth"])
                 for r in t.collect())
    assert got == [("0xa", "in", CEX1, USER1, 1.0), ("0xb", "out", CEX2, USER2, 2.0),
                   ("0xf", "in", CEX1, USER1, 1.0)]


def test_daily_flows_window_zero_days_and_big_values(spark):
    as_of = dt.datetime(2025, 12, 10, 0, 0, tzinfo=UTC)
    cut = as_of - dt.timedelta(days=2)
    rows = [
        trace("0x1", frm=USER1, to=CEX1, ts=cut),                                        # at the cutoff: counts
        trace("0x2", frm=USER1, to=CEX1, ts=cut - dt.timedelta(microseconds=1)),         # 1 us before: no
        trace("0x3", frm=USER1, to=CEX1, ts=as_of + dt.timedelta(microseconds=1)),       # after as_of: no
        trace("0x4", frm=USER1, to=CEX1, ts=as_of - dt.timedelta(hours=1), value="10000000000000000000"),
        trace("0x5", frm=USER1, to=CEX1, ts=as_of - dt.timedelta(hours=2), value="1"),
        trace("0x6", frm=CEX1, to=USER1, ts=as_of - dt.timedelta(hours=30), value="0"),  # zero value day
        trace("0x7", frm=USER1, to=CEX1, ts=as_of - dt.timedelta(hours=3), value="abc"),
    ]
    f = X.daily_flows(traces_df(spark, rows), _cex(spark), cut, as_of)
    got = {r["day"]: (r["eth_inflow"], r["eth_outflow"], r["netflow_eth"]) for r in f.collect()}
    # 10^19 wei exceeds a long and still sums exactly; 1 wei is below double resolution next to it
    assert got == {dt.date(2025, 12, 8): (1.0, 0.0, 1.0), dt.date(2025, 12, 9): (10.0, 0.0, 10.0)}


def test_zero_value_transfer_makes_a_day(spark):
    rows = [trace("0x6", frm=CEX1, to=USER1, value="0")]
    f = X.daily_flows(traces_df(spark, rows), _cex(spark))
    assert [(r["eth_inflow"], r["eth_outflow"]) for r in f.collect()] == [(0.0, 0.0)]


def test_sums_do_not_overflow_decimal_38(spark):
    big = "9" * 38
    rows = [trace(f"0x{i}", frm=USER1, to=CEX1, value=big) for i in range(20)]
    f = X.daily_flows(traces_df(spark, rows), _cex(spark)).collect()
    assert abs(f[0]["eth_inflow"] - 20 * (10 ** 38 - 1) / 1e18) / f[0]["eth_inflow"] < 1e-12


def test_empty_exchange_set_fails(spark, tmp_path):
    import pytest
    from flowlens.jobs.common import exchange_set
    d = tmp_path / "raw"
    d.mkdir()
    labels_df(spark, [label(USER1, "Alice")]).write.parquet(str(d / "address_labels.parquet"))
    with pytest.raises(RuntimeError):
        exchange_set(spark, str(d))


def test_one_pass_equals_two_pass_and_partitioning_is_irrelevant(spark, sf01):
    """Flows computed the two-pass way (IN / NOT IN per side, then a full join
    on day) equal the one-pass plan, at any partitioning of the input."""
    from flowlens.jobs.common import exchange_set
    from flowlens.sources import tables
    traces = tables.traces(spark, sf01)
    cex = exchange_set(spark, sf01)
    one = flows.all_days_flows_df(spark, sf01)
    cand = X.counted_candidates(traces).distinct()
    members = [r[0] for r in cex.collect()]
    inn = cand.where(F.col("to_address").isin(members) & ~F.col("from_address").isin(members))
    out = cand.where(F.col("from_address").isin(members) & ~F.col("to_address").isin(members))
    day = F.to_date("block_time")
    a = inn.groupBy(day.alias("day")).agg(F.sum("value_wei").alias("i"))
    b = out.groupBy(day.alias("day")).agg(F.sum("value_wei").alias("o"))
    two = a.join(b, "day", "full").select("day", (F.coalesce("i", F.lit(0)).cast("double") / 1e18).alias("eth_inflow"),
                                          (F.coalesce("o", F.lit(0)).cast("double") / 1e18).alias("eth_outflow"))
    x = {r["day"]: (r["eth_inflow"], r["eth_outflow"]) for r in one.collect()}
    y = {r["day"]: (r["eth_inflow"], r["eth_outflow"]) for r in two.collect()}
    assert x.keys() == y.keys()
    for k in x:
        assert abs(x[k][0] - y[k][0]) <= 1e-9 * max(1, y[k][0]) and abs(x[k][1] - y[k][1]) <= 1e-9 * max(1, y[k][1])
    shuffled = X.daily_flows(traces.repartition(13), cex)
    assert sorted(shuffled.collect()) == sorted(one.collect())


def test_hours_and_wallets_add_up_to_days(spark, sf01):
    days = {r["day"]: r for r in flows.all_days_flows_df(spark, sf01).collect()}
    hours = flows.exchange_flows_hourly(spark, sf01).groupBy(F.to_date("hour").alias("day")) \
        .agg(F.sum("eth_inflow").alias("i"), F.sum("eth_outflow").alias("o")).collect()
    wallets = flows.exchange_flows_by_exchange_daily(spark, sf01).groupBy("day") \
        .agg(F.sum("eth_inflow").alias("i"), F.sum("eth_outflow").alias("o")).collect()
    for agg in (hours, wallets):
        assert {r["day"] for r in agg} == set(days)
        for r in agg:
            assert abs(r["i"] - days[r["day"]]["eth_inflow"]) < 1e-6
            assert abs(r["o"] - days[r["day"]]["eth_outflow"]) < 1e-6


def test_shares_add_up_to_one(spark, sf01):
    s = flows.exchange_share_daily(spark, sf01).groupBy("day").agg(F.sum("inflow_share").alias("s")).collect()
    assert all(r["s"] is None or abs(r["s"] - 1) < 1e-9 for r in s)


def test_flow_plan_is_one_scan_with_broadcast_joins_and_no_python(spark, sf01):
    plan = flows.daily_flows_df(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") - plan.count("address_labels") == 1
    assert "BroadcastHashJoin" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "GreaterThanOrEqual(block_time" in plan


def test_salted_fallback_join_flags_like_the_broadcast(spark, sf01):
    from flowlens.jobs.common import exchange_set
    from flowlens.operators.joins import flag_members
    from flowlens.sources import tables
    cand = X.counted_candidates(tables.traces(spark, sf01))
    cex = exchange_set(spark, sf01)
    fast = flag_members(cand, "to_address", cex, "address", "f").collect()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        salted = flag_members(cand, "to_address", cex, "address", "f", salt_buckets=7, max_rows=0)
        plan = salted._jdf.queryExecution().executedPlan().toString()
        rows = salted.collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" not in plan
    assert sorted(fast) == sorted(rows)


def test_amounts_just_below_a_whole_ether_sum_exactly(spark):
    """The made-up amounts end in 18 nines, where a rounded quotient would gain an ether."""
    from decimal import Decimal

    from flowlens.functions.columns import wei_high, wei_low
    amounts = [10 ** 18 - 1, 2 * 10 ** 18 - 1, 10 ** 38 - 1, 0]
    df = spark.createDataFrame([(Decimal(a),) for a in amounts], "wei decimal(38,0)")
    parts = df.select("wei", wei_high("wei").alias("high"), wei_low("wei").alias("low")).collect()
    assert all(int(r["high"]) * 10 ** 18 + int(r["low"]) == int(r["wei"]) and r["low"] < 10 ** 18 for r in parts)
