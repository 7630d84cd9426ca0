"""Deposit-address discovery against a brute-force pass over made-up traces, and
the time-series jobs against pandas."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from flowlens.jobs import flows, prices, timeseries, wallets
from tests.rows import addr, label, labels_df, trace, traces_df

HOT, DEPOSIT1, DEPOSIT2, U1, U2, U3 = addr(1), addr(10), addr(11), addr(100), addr(101), addr(102)


def _write(spark, tmp_path, traces_rows, label_rows):
    d = tmp_path / "raw"
    d.mkdir()
    traces_df(spark, traces_rows).write.parquet(str(d / "traces.parquet"))
    labels_df(spark, label_rows).write.parquet(str(d / "address_labels.parquet"))
    return str(d)


def test_deposit_addresses_forward_to_one_brand_and_grow_the_set(spark, tmp_path):
    rows = [
        trace("0x1", frm=U1, to=DEPOSIT1, value="5000000000000000000"),
        trace("0x2", frm=U2, to=DEPOSIT1, value="3000000000000000000"),
        trace("0x3", frm=DEPOSIT1, to=HOT, value="8000000000000000000"),        # DEPOSIT1 sweeps everything to the exchange
        trace("0x4", frm=U3, to=DEPOSIT2, value="1000000000000000000"),
        trace("0x5", frm=DEPOSIT2, to=HOT, value="500000000000000000"),         # DEPOSIT2 forwards only half ...
        trace("0x6", frm=DEPOSIT2, to=U1, value="500000000000000000"),          # ... and pays a user the rest
    ]
    d = _write(spark, tmp_path, rows, [label(HOT, "Binance: Hot Wallet")])
    found = {r["address"]: r for r in wallets.deposit_address_clustering(spark, d).collect()}
    assert set(found) == {DEPOSIT1}
    assert (found[DEPOSIT1]["exchange"], found[DEPOSIT1]["n_forwards"], found[DEPOSIT1]["n_sources"]) == ("binance", 1, 2)
    assert found[DEPOSIT1]["eth_forwarded"] == 8.0 and found[DEPOSIT1]["forward_share"] == 1.0
    grown = {r["day"]: r for r in wallets.grown_exchange_flows_daily(spark, d).collect()}
    day = next(iter(grown))
    assert grown[day]["eth_inflow"] == 8.5 and grown[day]["eth_outflow"] == 0.0


def _pd_flows(spark, sf01):
    return flows.all_days_flows_df(spark, sf01).toPandas().sort_values("day").reset_index(drop=True)


def test_rolling_correlation_matches_pandas(spark, sf01):
    f = flows.all_days_flows_df(spark, sf01).select("day", "netflow_eth")
    p = prices.main_price(spark, sf01).select("day", "daily_return")
    j = f.join(p, "day").toPandas().sort_values("day").reset_index(drop=True)
    w = 30
    expect = j["netflow_eth"].rolling(w, min_periods=w).corr(j["daily_return"])
    got = timeseries.rolling_netflow_return_correlation(spark, sf01, w).toPandas().sort_values("day")
    for a, b in zip(got["corr"].tolist(), expect.tolist()):
        assert (pd.isna(a) and pd.isna(b)) or a == pytest.approx(b, rel=1e-6, abs=1e-9)


def test_lagged_correlation_matches_pandas(spark, sf01):
    f = _pd_flows(spark, sf01)[["day", "netflow_eth"]]
    p = prices.main_price(spark, sf01).select("day", "daily_return").toPandas()
    got = {r["lag"]: r for r in timeseries.lagged_netflow_return_correlation(spark, sf01).collect()}
    for lag in range(-5, 6):
        shifted = p.assign(day=p["day"] - pd.Timedelta(days=lag))
        m = f.merge(shifted, on="day").dropna()
        assert got[lag]["n_pairs"] == len(m)
        assert got[lag]["corr"] == pytest.approx(m["netflow_eth"].corr(m["daily_return"]), rel=1e-9)


def test_regression_matches_numpy(spark, sf01):
    import numpy as np
    from flowlens.plans import warehouse
    a = warehouse.analysis_rows(spark, sf01, flows=flows.all_days_flows_df(spark, sf01)) \
        .where(F.col("netflow_eth").isNotNull() & F.col("next_day_return").isNotNull()).toPandas()
    r = timeseries.next_day_return_regression(spark, sf01).collect()[0]
    slope, intercept = np.polyfit(a["netflow_eth"], a["next_day_return"], 1)
    assert r["n"] == len(a) and r["slope"] == pytest.approx(slope) and r["intercept"] == pytest.approx(intercept)
    assert r["r2"] == pytest.approx(np.corrcoef(a["netflow_eth"], a["next_day_return"])[0, 1] ** 2)


def test_deposit_addresses_pass_on_what_they_are_paid(spark, tmp_path):
    """Made-up wallets: a deposit address empties itself into the exchange; a customer pays in ether of
    their own, and another one also withdraws."""
    from flowlens.jobs import wallets
    from tests.rows import addr, label, labels_df, trace, traces_df
    hot, deposit, customer, trader, friend = (addr(n) for n in range(1, 6))
    ether = 10 ** 18
    moves = [(friend, deposit, 2), (customer, deposit, 3), (deposit, hot, 5),
             (friend, customer, 1), (customer, hot, 9), (friend, trader, 4), (trader, hot, 4), (hot, trader, 1)]
    traces_df(spark, [trace(f"0x{n}", frm=a, to=b, value=str(v * ether)) for n, (a, b, v) in enumerate(moves)]) \
        .write.parquet(f"{tmp_path}/traces.parquet")
    labels_df(spark, [label(hot, "Kraken 1")]).write.parquet(f"{tmp_path}/address_labels.parquet")
    found = wallets.deposit_address_clustering(spark, str(tmp_path)).collect()
    assert [(r["address"], r["exchange"]) for r in found] == [(deposit, "kraken")]
