"""Window features and reports on made-up daily rows, checked against pandas/NumPy."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from flowlens.operators import reports as R
from flowlens.operators import series as S

D0 = dt.date(2025, 1, 1)

def days(n):
    return [D0 + dt.timedelta(days=i) for i in range(n)]

def test_returns_carry_price_forward_and_null_after_zero(spark):
    df = spark.createDataFrame(list(zip(days(5), [10.0, None, 12.0, 0.0, 3.0])), "day date, price_usd double")
    got = [r["daily_return"] for r in S.add_returns(df).orderBy("day").collect()]
    assert got[0] is None and got[1] == 0.0 and got[2] == pytest.approx(0.2) and got[3] == -1.0 and got[4] is None

def test_rolling_volatility_needs_seven_values(spark):
    rets = [None, 1, 2, 4, 8, 3, 5, 9, 2]
    df = spark.createDataFrame([(d, None if r is None else float(r)) for d, r in zip(days(9), rets)],
                               "day date, daily_return double")
    got = [r["v"] for r in S.add_rolling_std(df, "daily_return", "v", 7).orderBy("day").collect()]
    assert got[:7] == [None] * 7
    assert got[7] == pytest.approx(2.992053, abs=1e-6) and got[8] == pytest.approx(2.811541, abs=1e-6)
    expect = pd.Series(rets, dtype=float).rolling(7).std().tolist()
    assert all((a is None and math.isnan(b)) or a == pytest.approx(b) for a, b in zip(got, expect))

@pytest.mark.parametrize("fees,spikes", [([1, 100], [False, False]), ([1, 1, 2], [False, False, True]),
                                         ([7, 7, 10], [False, False, False]), ([None, 1, 1, 5], [False] * 3 + [True])])
def test_fee_spike_against_mean_including_current_row(spark, fees, spikes):
    df = spark.createDataFrame([(d, None if f is None else float(f)) for d, f in zip(days(len(fees)), fees)],
                               "day date, fee double")
    df = S.add_spike(S.add_rolling_mean(df, "fee", "m", 7, 3), "fee", "m", "spike")
    assert [r["spike"] for r in df.orderBy("day").collect()] == spikes

def _analysis(spark, netflows, fees=None):
    fees = fees or [1.0] * len(netflows)
    rows = [(d, n, f, 10, 0.5) for d, n, f in zip(days(len(netflows)), netflows, fees)]
    return spark.createDataFrame(rows, "day date, netflow_eth double, block_base_fee_gwei double, "
                                       "block_tx_count bigint, block_gas_used_ratio double")

def test_top_days_sort_nulls_last_and_ties_by_day(spark):
    a = _analysis(spark, [-5.0, None, -5.0, 3.0])
    low = [(r["rank"], r["day"]) for r in R.top_days(a, 15, True).collect()]
    high = [(r["rank"], r["day"]) for r in R.top_days(a, 2, False).collect()]
    d = days(4)
    assert low == [(1, d[0]), (2, d[2]), (3, d[3]), (4, d[1])]
    assert high == [(1, d[3]), (2, d[0])]

def test_correlation_complete_pairs_and_constant_column(spark):
    rows = [(d, float(x), None if y is None else float(y), 1.0) for d, x, y in
            zip(days(4), [1, 2, 3, 4], [2, 5, None, 4])]
    a = spark.createDataFrame(rows, "day date, netflow_eth double, daily_return double, block_base_fee_gwei double")
    got = {r["metric"]: (r["corr"], r["n_pairs"]) for r in R.correlations(a).collect()}
    assert got["daily_return"][0] == pytest.approx(0.5) and got["daily_return"][1] == 3
    assert got["block_base_fee_gwei"] == (None, 4)

def test_quantiles_interpolate_like_pandas(spark):
    a = _analysis(spark, [1.0, 2.0, 4.0, 8.0])
    d = {r["metric"]: r for r in R.describe(a).collect()}["netflow_eth"]
    assert (d["q25"], d["q50"], d["q75"]) == (1.75, 3.0, 5.0)
    assert d["std"] == pytest.approx(pd.Series([1, 2, 4, 8.0]).std())
    thr = R.regimes(a).collect()[0]["threshold"]
    assert thr == pytest.approx(1.6)
    assert sorted(r["regime"] for r in R.regimes(a).collect()) == ["normal", "normal", "normal", "outflow"]

def test_describe_of_empty_metric(spark):
    a = _analysis(spark, [None, None])
    d = {r["metric"]: r for r in R.describe(a).collect()}["netflow_eth"]
    assert d["n"] == 0 and d["mean"] is None and d["q50"] is None

def test_histogram_bins_match_numpy_and_constant_widening(spark):
    vals = [0.0, 10.0, 3.3, 5.0, 9.99]
    a = _analysis(spark, vals, fees=[5.0] * 5)
    h = R.histograms(a).collect()
    net = sorted((r["bin"], r["n"], r["lo"], r["hi"]) for r in h if r["metric"] == "netflow_eth")
    counts, edges = np.histogram(vals, bins=20)
    assert [n for _, n, _, _ in net] == counts.tolist()
    assert [lo for _, _, lo, _ in net] == pytest.approx(edges[:-1].tolist())
    fee = sorted((r["bin"], r["n"], r["lo"], r["hi"]) for r in h if r["metric"] == "block_base_fee_gwei")
    assert fee[0][2] == 4.5 and fee[-1][3] == pytest.approx(5.5) and fee[10][1] == 5
    assert sum(n for _, n, _, _ in fee) == 5

def test_healthcheck_counts_nan_as_missing(spark):
    rows = [(d, v) for d, v in zip(days(3), [1.0, float("nan"), None])]
    v = spark.createDataFrame(rows, "day date, netflow_eth double")
    r = R.healthcheck(v).collect()[0]
    assert (r["n_rows"], r["first_day"], r["last_day"], r["nn_netflow_eth"]) == (3, days(3)[0], days(3)[2], 1)

def test_healthcheck_fails_on_empty_view(spark):
    v = spark.createDataFrame([], "day date, netflow_eth double")
    with pytest.raises(RuntimeError):
        R.healthcheck(v)

def test_overlay_label_is_english_month_and_day(spark):
    v = spark.createDataFrame([(dt.date(2025, 11, 7), 1.0, 2.0)], "day date, netflow_eth double, price_usd double")
    assert R.overlay(v).collect()[0]["label"] == "Nov 07"

def test_scatter_pairs_drop_incomplete(spark):
    a = _analysis(spark, [1.0, None, 3.0], fees=[2.0, 2.0, None])
    got = sorted((r["metric"], r["x"], r["y"]) for r in R.scatter_pairs(a).collect())
    assert got == [("block_base_fee_gwei", 1.0, 2.0), ("block_tx_count", 1.0, 10.0), ("block_tx_count", 3.0, 10.0)]

