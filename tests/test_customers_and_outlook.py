"""Customers' moves between exchanges, and flows against prices, compared with plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest

from flowlens import schemas
from flowlens.jobs import analysis, customers, flows, outlook, prices
from flowlens.operators.asof import latest_event
from tests.rows import T0, addr, label, labels_df, trace, traces_df

BINANCE, KRAKEN, USER, OTHER = addr(1), addr(2), addr(100), addr(101)
PAY_IN, PAY_IN_2, MIXED, PAID = addr(200), addr(201), addr(202), addr(203)
ETH = 10 ** 18


def _save(folder, **frames):
    for name, frame in frames.items():
        frame.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def _labels(spark):
    return labels_df(spark, [label(BINANCE, "Binance 1"), label(KRAKEN, "Kraken")])


def test_latest_event_reaches_over_spans(spark):
    rows = [("a", t, e) for t, e in [(0, "x"), (5, None), (9, "y"), (9, None), (31, None), (55, "z")]] + [("b", 40, None)]
    got = latest_event(spark.createDataFrame(rows, "k string, at long, e string"), ["k"], "at", "e", "found", span=10)
    found = {(r["k"], r["at"], r["e"]): r["found"] and tuple(r["found"]) for r in got.collect()}
    assert found == {("a", 0, "x"): (0, "x"), ("a", 5, None): (0, "x"), ("a", 9, "y"): (9, "y"), ("a", 9, None): (9, "y"),
                     ("a", 31, None): (9, "y"), ("a", 55, "z"): (55, "z"), ("b", 40, None): None}


def test_a_deposit_belongs_to_the_latest_withdrawal(spark, tmp_path):
    def at(hours):
        return T0 + dt.timedelta(hours=hours)

    rows = [trace("0x2", frm=BINANCE, to=USER), trace("0x1", frm=KRAKEN, to=USER),              # same time: 0x1 counts
            trace("0x3", frm=USER, to=BINANCE, ts=at(2)), trace("0x3", frm=USER, to=BINANCE, ts=at(2)),
            trace("0x4", frm=USER, to=BINANCE, ts=at(168), value=str(2 * ETH)),                  # exactly seven days
            trace("0x5", frm=USER, to=BINANCE, ts=at(169)), trace("0x6", frm=OTHER, to=BINANCE, ts=at(3)),
            trace("0x7", frm=BINANCE, to=OTHER, ts=at(4)), trace("0x8", frm=OTHER, to=KRAKEN, ts=at(4)),
            trace("0x9", frm=OTHER, to=KRAKEN, ts=at(5), value="0")]
    folder = _save(tmp_path, traces=traces_df(spark, rows), address_labels=_labels(spark))
    got = sorted(map(tuple, customers.exchange_migration_routes(spark, folder).collect()))
    assert got == [("binance", "kraken", 1, 1, 1.0, 0.0), ("kraken", "binance", 2, 1, 3.0, 85.0)]


def test_latency_counts_deposits_of_true_deposit_addresses(spark, tmp_path):
    def moved(tx, frm, to, seconds, chain="ethereum"):
        time = T0 + dt.timedelta(seconds=seconds)
        return (chain, time, tx, "", frm, to, str(ETH), True, time)

    rows = [moved("0x1", USER, PAY_IN, 0), moved("0x1", USER, PAY_IN, 0), moved("0x2", OTHER, PAY_IN, 60),
            moved("0x3", PAY_IN, BINANCE, 100), moved("0x4", USER, PAY_IN, 5000),                # never forwarded
            moved("0x5", USER, PAY_IN_2, 10), moved("0x6", PAY_IN_2, BINANCE, 10),
            moved("0x7", USER, MIXED, 0), moved("0x8", MIXED, BINANCE, 5), moved("0x9", MIXED, USER, 6),
            moved("0xa", USER, PAID, 0), moved("0xb", PAID, KRAKEN, 5), moved("0xc", KRAKEN, PAID, 6),
            moved("0xd", USER, PAY_IN, 50, chain="base"), moved("0xe", PAY_IN, BINANCE, 60, chain="base")]
    folder = _save(tmp_path, chain_traces=spark.createDataFrame(rows, schemas.CHAIN_TRACES), address_labels=_labels(spark))
    [got] = map(tuple, customers.deposit_forward_latency(spark, folder).collect())
    waits = [100, 40, 0]
    assert got[:3] == ("binance", 4, 3)
    assert got[3:] == pytest.approx([np.mean(waits), *np.quantile(waits, [0.5, 0.9, 0.99]), 100])


def test_stress_is_the_worst_window_of_all(spark, sf0001):
    net, close = defaultdict(float), {r["day"]: r["price_usd"] for r in prices.main_price(spark, sf0001).collect()}
    for r in flows.exchange_flows_by_exchange_daily(spark, sf0001).collect():
        for name in (r["exchange"], "all"):
            net[name, r["day"]] -= r["netflow_eth"]
    first, last = min(d for _, d in net), max(d for _, d in net)
    days = [first + dt.timedelta(days=k) for k in range((last - first).days + 1)]
    got = {(r["exchange"], r["horizon_days"]): r for r in outlook.exchange_liquidity_stress(spark, sf0001, (1, 7, len(days), 1000)).collect()}
    assert set(got) == {(name, h) for name, _ in net for h in (1, 7, len(days))}
    for (name, h), row in got.items():
        sums = [sum(net.get((name, d), 0.0) for d in days[k:k + h]) for k in range(len(days) - h + 1)]
        assert row["net_outflow_eth"] == pytest.approx(max(sums), abs=1e-9)
        assert sums[days.index(row["start_day"])] == pytest.approx(max(sums), abs=1e-9)
        assert (row["end_day"] - row["start_day"]).days == h - 1
        before, after = close.get(row["start_day"] - dt.timedelta(days=1)), close.get(row["end_day"])
        assert row["price_change"] == (pytest.approx(after / before - 1) if before and after else None)


def test_lead_and_lag_use_no_later_day(spark, sf0001):
    netflow = {r["day"]: r["netflow_eth"] for r in flows.all_days_flows_df(spark, sf0001).collect()}
    returns = {r["day"]: r["daily_return"] for r in prices.main_price(spark, sf0001).collect()}
    got = {(r["day"], r["lag"]): r for r in outlook.netflow_price_lead_lag_daily(spark, sf0001, 20, 3).collect()}
    assert set(got) == {(day, lag) for day in netflow for lag in range(-3, 4)}
    for (day, lag), row in got.items():
        window = [day - dt.timedelta(days=k) for k in range(20)]
        pairs = [(netflow[d], returns[e]) for d in window if (e := d + dt.timedelta(days=lag)) in window
                 and netflow.get(d) is not None and returns.get(e) is not None]
        assert row["n_pairs"] == len(pairs)
        if len(pairs) < 3:
            assert row["corr"] is None
        else:
            assert row["corr"] == pytest.approx(np.corrcoef(np.array(pairs).T)[0, 1], abs=1e-9)


def _analysis_table(spark, days):
    """Made-up analysis rows whose next-day return follows the features exactly."""
    random, rows = np.random.default_rng(3), []
    for k in range(days):
        x = random.normal(size=5)
        rows.append((T0.date() + dt.timedelta(days=k), *map(float, x[:4]), int(1000 * x[4]),
                     None if k == days - 1 else float(x @ [1, 2, 3, 4, 0] + 0.001 * int(1000 * x[4]) + 0.5)))
    return spark.createDataFrame(rows, "day date, netflow_eth double, daily_return double, block_base_fee_gwei double, "
                                       "block_gas_used_ratio double, block_tx_count long, next_day_return double")


def test_forecasts_learn_from_earlier_days_only(spark):
    table = _analysis_table(spark, 14)

    def backtest(rows):
        return {r["day"]: r for r in outlook.next_day_return_backtest(spark, "", 5, built=rows).collect()}

    whole, days = backtest(table), sorted(r["day"] for r in table.collect())
    assert sorted(whole) == days[5:]
    assert [whole[d]["n_train"] for d in days[5:]] == list(range(5, 14))
    assert whole[days[5]]["predicted"] is None                  # five rows cannot fix six coefficients
    assert all(whole[d]["predicted"] == pytest.approx(whole[d]["actual"]) for d in days[6:-1])
    assert whole[days[-1]]["actual"] is None and whole[days[-1]]["predicted"] is not None
    earlier = backtest(table.where(table["day"] <= days[9]))
    assert all(earlier[d]["predicted"] == pytest.approx(whole[d]["predicted"]) for d in days[6:10])
    rescaled = backtest(table.withColumn("netflow_eth", table["netflow_eth"] * 1e9))
    assert all(rescaled[d]["predicted"] == pytest.approx(whole[d]["predicted"]) for d in days[6:])


def test_report_suite_is_the_same_over_a_built_table(spark, sf0001, store):
    own = analysis.liquidity_report_suite(spark, sf0001, store=store)
    built = store.read("liquidity_analysis")
    handed = analysis.liquidity_report_suite(spark, "", built=built, store=store)
    rows = sorted(map(str, own.collect()))
    assert rows == sorted(map(str, handed.collect()))
    assert {r["report"] for r in own.select("report").distinct().collect()} <= {job.__name__ for job in analysis.SUITE}
    assert own.groupBy("report", "item", "metric").count().where("count > 1").isEmpty()
    assert store.read("report_top_outflow_days").count() == own.where("report = 'top_outflow_days' and metric = 'day'").count()
    with pytest.raises(RuntimeError, match="empty"):
        analysis.liquidity_report_suite(spark, "", built=built.limit(0), store=store)
