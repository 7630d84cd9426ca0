"""Flows without undone calls, flows around price moves, and depositors grouped into customers, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pytest

from flowlens import schemas
from flowlens.jobs import customers, flows, outlook, prices, studies
from flowlens.operators import joins
from flowlens.streaming import jobs as streams
from tests.helpers import assert_same_rows
from tests.rows import T0, addr, label, labels_df, trace, traces_df

ETHER = 10**18


def same_rows(a, b):
    assert_same_rows(a, [tuple(r[c] for c in a.columns) for r in b.collect()], a.columns, 1)
    return True


@pytest.fixture()
def data_dir(spark, tmp_path):
    labels_df(spark, [label(addr(1), "Kraken 1"), label(addr(2), "Binance 7")]).write.parquet(f"{tmp_path}/address_labels.parquet")
    return str(tmp_path)


def test_undone_and_delegated_calls_move_no_ether(spark, data_dir):
    def paid(tx, ether, **more):
        return trace(tx, frm=addr(9), to=addr(1), value=str(ether * ETHER), **more)

    rows = [
        paid("a", 1), paid("a", 1), paid("b", 2, call_type="delegatecall"), paid("c", 4, tx_success=None, call_type=None),
        paid("d", 8, trace_address="0,12"), trace("d", frm=addr(8), to=addr(9), success=False, trace_address="0,1"),
        paid("e", 16, trace_address="0,12"), trace("e", frm=addr(8), to=None, success=False, trace_address="0"),
        paid("f", 32, trace_address="3"), trace("f", frm=addr(8), to=addr(9), success=None, trace_address=""),
        paid("g", 64, tx_success=False), trace("h", frm=addr(2), to=addr(9), value=str(5 * ETHER), ts=T0 + dt.timedelta(days=1), call_type="staticcall"),
    ]
    traces_df(spark, rows).write.parquet(f"{data_dir}/traces.parquet")
    got = [tuple(r)[1:] for r in studies.exchange_flows_overcount_daily(spark, data_dir).orderBy("day").collect()]
    assert got == [(127.0, 0.0, 127.0, 45.0, 0.0, 45.0), (0.0, 5.0, -5.0, 0.0, 0.0, 0.0)]


def test_overcount_keeps_the_usual_flows(spark, sf01):
    got = studies.exchange_flows_overcount_daily(spark, sf01)
    assert same_rows(got.select("day", "eth_inflow", "eth_outflow", "netflow_eth"), flows.all_days_flows_df(spark, sf01))
    assert got.where("moved_inflow > eth_inflow or moved_outflow > eth_outflow").isEmpty()


def test_flows_around_price_moves_equal_a_plain_count(spark, sf01):
    by_day = {r["day"]: r for r in flows.all_days_flows_df(spark, sf01).collect()}
    usual = sum(r["netflow_eth"] for r in by_day.values()) / len(by_day)
    near = defaultdict(list)
    for r in prices.main_price(spark, sf01).collect():
        if r["daily_return"] is not None and abs(r["daily_return"]) >= 0.02:
            for offset in range(-3, 4):
                if found := by_day.get(r["day"] + dt.timedelta(days=offset)):
                    near["up" if r["daily_return"] > 0 else "down", offset].append(found["netflow_eth"])
    got = {(r["direction"], r["offset_days"]): r for r in outlook.netflow_around_price_moves(spark, sf01, 0.02, 3).collect()}
    assert near and got.keys() == near.keys()
    for key, values in near.items():
        mean = sum(values) / len(values)
        assert (got[key]["n_moves"], got[key]["mean_netflow"], got[key]["unusual_netflow"]) == (
            len(values), pytest.approx(mean), pytest.approx(mean - usual, abs=1e-6))


def test_depositors_who_share_deposit_addresses_are_one_customer(spark, data_dir):
    def sent(frm, to, chain="ethereum", minute=0):
        at = T0 + dt.timedelta(minutes=minute)
        return dict(chain=chain, block_time=at, tx_hash=f"{frm}-{to}-{chain}", trace_address="", value="5", success=True, ingested_at=at,
                    **{"from": addr(frm).upper().replace("0X", "0x"), "to": addr(to)})

    # 21, 22 and 23 are deposit addresses; 10 and 11 share 21, 11 and 12 share 22 on two chains, 13 stands alone; 30 pays no exchange
    rows = [sent(10, 21), sent(11, 21), sent(11, 22), sent(12, 22, "base"), sent(13, 23), sent(30, 31), sent(10, 21),
            sent(21, 1, minute=5), sent(22, 2, minute=5), sent(22, 2, "base", 5), sent(23, 1, minute=5)]
    labels_df(spark, [label(addr(1), "Kraken 1"), label(addr(2), "Binance 7"), label(addr(2), "Binance 7", chain="base")]) \
        .write.parquet(f"{data_dir}/in/address_labels.parquet")
    names = schemas.RAW_TABLES["chain_traces"].fieldNames()
    spark.createDataFrame([tuple(r[n] for n in names) for r in rows], schemas.RAW_TABLES["chain_traces"]).write.parquet(f"{data_dir}/in/chain_traces.parquet")
    got = sorted(tuple(r) for r in customers.depositor_entities(spark, f"{data_dir}/in").collect())
    assert got == [(addr(n), addr(10), 3, ["binance", "kraken"]) for n in (10, 11, 12)] + [(addr(13), addr(13), 1, ["kraken"])]


def test_flow_stream_works_with_a_set_too_large_to_broadcast(spark, sf01, store, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", 5)
    assert same_rows(streams.exchange_flows_stream(spark, sf01, store=store), flows.all_days_flows_df(spark, sf01))
