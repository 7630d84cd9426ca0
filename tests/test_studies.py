"""Flows per chain, per delivery date and per exchange name, on made-up transfers."""

from __future__ import annotations

import datetime as dt

from flowlens import schemas
from flowlens.jobs import flows, studies
from tests.rows import T0, addr, label, labels_df, trace, traces_df

BINANCE, KRAKEN, BOTH, USER = addr(1), addr(2), addr(3), addr(100)
ETH = 10 ** 18
LATE = T0 + dt.timedelta(days=2)


def _save(folder, **frames):
    for name, frame in frames.items():
        frame.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def _labels(spark):
    return labels_df(spark, [label(BINANCE, "Binance 1"), label(KRAKEN, "Kraken"), label(KRAKEN, "Kraken", chain="base"),
                             label(BOTH, "Gate"), label(BOTH, "MEXC"), label(None, "Binance")])


def test_a_wallet_is_an_exchange_only_on_its_labelled_chains(spark, tmp_path):
    def moved(chain, tx, frm, to, value=ETH):
        return (chain, T0, tx, "", frm, to, str(value), True, T0)

    rows = [moved("base", "0x1", USER, KRAKEN.upper()), moved("base", "0x1", USER, KRAKEN.upper()),
            moved("base", "0x2", KRAKEN, BINANCE, 3 * ETH),         # no label names BINANCE on base
            moved("ethereum", "0x1", USER, BINANCE, 0), moved("ethereum", "0x2", BINANCE, KRAKEN),
            moved("optimism", "0x3", USER, KRAKEN)]
    folder = _save(tmp_path, chain_traces=spark.createDataFrame(rows, schemas.CHAIN_TRACES), address_labels=_labels(spark))
    got = sorted(map(tuple, studies.exchange_flows_by_chain_daily(spark, folder).collect()))
    assert got == [("base", T0.date(), 1.0, 3.0, -2.0), ("ethereum", T0.date(), 0.0, 0.0, 0.0)]


def test_revisions_add_up_to_the_final_flows(spark, tmp_path):
    rows = [trace("0x1", frm=USER, to=BINANCE), trace("0x1", frm=USER, to=BINANCE, ingested_at=LATE),
            trace("0x2", frm=KRAKEN, to=USER, value=str(2 * ETH), ingested_at=LATE)]
    folder = _save(tmp_path, traces=traces_df(spark, rows), address_labels=_labels(spark))
    got = sorted(map(tuple, studies.flow_revision_history(spark, folder).collect()))
    assert got == [(T0.date(), T0.date(), 1.0, 0.0, 1.0, False), (T0.date(), LATE.date(), 1.0, 2.0, -1.0, True)]


def test_name_impact_equals_flows_with_and_without_the_name(spark, tmp_path):
    ends = [USER, BINANCE, KRAKEN, BOTH]
    rows = [trace(f"0x{i}{j}", frm=a, to=b, value=str((1 + i + 4 * j) * ETH)) for i, a in enumerate(ends) for j, b in enumerate(ends)]
    folder = _save(tmp_path, traces=traces_df(spark, rows), address_labels=_labels(spark))
    terms = ["Binance", "kraken", "gate", "mexc", "binance", "okx"]
    got = {r["term"]: r for r in studies.exchange_name_impact(spark, folder, terms).collect()}
    assert set(got) == {"binance", "kraken", "gate", "mexc", "okx"}

    def totals(named):
        held = {BINANCE: {"binance"}, KRAKEN: {"kraken"}, BOTH: {"gate", "mexc"}, USER: set()}
        counted = [(bool(held[r[5]] & named), bool(held[r[6]] & named), int(r[7]) / ETH) for r in rows]
        return (sum(v for a, b, v in counted if b and not a), sum(v for a, b, v in counted if a and not b))

    for term, row in got.items():
        with_all, without = totals(set(got)), totals(set(got) - {term})
        assert row["inflow_change"] == with_all[0] - without[0]
        assert row["outflow_change"] == with_all[1] - without[1]
        assert row["n_addresses"] == (term in ("binance", "kraken"))


def test_latest_revisions_are_the_daily_flows(spark, sf0001):
    latest = studies.flow_revision_history(spark, sf0001).where("is_latest").select("day", "eth_inflow", "eth_outflow")
    daily = flows.all_days_flows_df(spark, sf0001).select("day", "eth_inflow", "eth_outflow")
    assert sorted(map(tuple, latest.collect())) == sorted(map(tuple, daily.collect()))
