"""The building-block steps on their own: round trips and agreement with the composed jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flowlens.jobs import flows, steps
from flowlens.operators import reports as R
from flowlens.plans import warehouse


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_csv_export_round_trips_exactly(spark, sf01):
    back = steps.write_csv(spark, sf01)
    assert _same(back, warehouse.analysis_rows(spark, sf01))
    inferred = steps.read_csv(spark, sf01)
    assert inferred.count() == back.count() and inferred.columns == back.columns


def test_two_sided_merge_equals_one_pass_flows(spark, sf01):
    two = steps.merge_daily_flows(spark, sf01).collect()
    one = {r["day"]: r for r in flows.daily_flows_df(spark, sf01).collect()}
    assert {r["day"] for r in two} == set(one)
    for r in two:
        assert r["eth_inflow"] == pytest.approx(one[r["day"]]["eth_inflow"], rel=1e-12)
        assert r["eth_outflow"] == pytest.approx(one[r["day"]]["eth_outflow"], rel=1e-12)


def test_semi_and_anti_joins_give_the_inbound_transfers(spark, sf01):
    inbound = steps.member_anti_join(spark, sf01).select("tx_hash", "trace_address").distinct()
    from flowlens.jobs.common import transfers
    t = transfers(spark, sf01).where(F.col("direction") == "in").select("tx_hash", "trace_address")
    assert _same(inbound, t)


def test_coerce_numeric_turns_text_and_nan_into_numbers_or_null(spark):
    df = spark.createDataFrame([("1.5", float("nan"), 3), ("x", 2.0, None)],
                               "price_usd string, daily_return double, block_tx_count bigint")
    out = R.coerce_numeric(df).collect()
    assert [(r[0], r[1], r[2]) for r in out] == [(1.5, None, 3), (None, 2.0, None)]
    assert dict(R.coerce_numeric(df).dtypes)["block_tx_count"] == "bigint"


def test_valid_days_drops_unparsable(spark):
    df = spark.createDataFrame([("2025-01-02",), ("nope",), (None,)], "day string")
    assert [r["day"].isoformat() for r in R.valid_days(df).collect()] == ["2025-01-02"]


def test_union_pages_keeps_every_page(spark, sf01):
    from flowlens.sources import tables
    assert steps.union_pages(spark, sf01).count() == tables.kline_pages(spark, sf01).count()
