"""Audits of landed pages, calendar coverage, hourly network load and large transfers, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import json

from flowlens import schemas
from flowlens.jobs import network, prices
from tests.rows import T0, addr, label, labels_df, trace, traces_df

BINANCE, KRAKEN, USER = addr(1), addr(2), addr(100)
ETH = 10 ** 18
DAY = dt.timedelta(days=1)


def _save(folder, **frames):
    for name, frame in frames.items():
        frame.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def _pages(spark, rows):
    """rows: (page_id, symbol, page_no, status, [(day, close)] or a body)."""
    def body(candles):
        return candles if isinstance(candles, str) else json.dumps(
            [[int(day.timestamp() * 1000), "1", "1", "1", close] for day, close in candles])

    return spark.createDataFrame([(i, symbol, "1d", no, 1000, None, T0, status, body(candles))
                                  for i, symbol, no, status, candles in rows], schemas.KLINE_PAGES)


def _blocks(spark, blocks):
    """blocks: (number, time, transactions, base fee in gwei, or None for a broken answer)."""
    answers = [(n, n, T0, 200, "<html>" if fee is None else json.dumps({"jsonrpc": "2.0", "id": 1, "result": {
        "gasUsed": "0x5", "gasLimit": "0xa", "baseFeePerGas": hex(fee * 10 ** 9), "transactions": ["0x1"] * tx}}))
        for n, _, tx, fee in blocks]
    return (spark.createDataFrame([(n, int(time.timestamp()), hex(n)) for n, time, _, _ in blocks], schemas.BLOCK_TIMES),
            spark.createDataFrame(answers, schemas.BLOCK_RESPONSES))


def test_page_audit_tells_repeats_from_revisions(spark, tmp_path):
    midnight = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)
    rows = [(1, "ETHUSDT", 0, 200, [(midnight, "10"), (midnight + DAY, "11")]),
            (2, "ETHUSDT", 0, 200, [(midnight, "10"), (midnight + DAY, "11")]),              # the same page again
            (3, "ETHUSDT", 1, 200, [(midnight - DAY, "9"), (midnight, "10.5"), (midnight + DAY, "11")]),
            (4, "ETHUSDT", 2, 429, '{"code":-1003,"msg":"too many requests"}'),
            (5, "NEWUSDT", 0, 429, '{"code":-1003,"msg":"too many requests"}')]
    got = sorted(map(tuple, prices.kline_page_audit(spark, _save(tmp_path, kline_pages=_pages(spark, rows))).collect()))
    assert got == [("ETHUSDT", 4, 1, 2, 3, 2, 1), ("NEWUSDT", 1, 1, 0, 0, 0, 0)]


def test_coverage_has_every_day_and_its_gaps(spark, tmp_path):
    midnight = T0.replace(hour=0)
    times, answers = _blocks(spark, [(1, T0, 1, 5), (2, T0 + DAY, 1, None)])
    folder = _save(tmp_path, block_times=times, block_responses=answers,
                   traces=traces_df(spark, [trace("0x1", frm=USER, to=BINANCE), trace("0x2", frm=USER, to=USER, ts=T0 + 2 * DAY)]),
                   address_labels=labels_df(spark, [label(BINANCE, "Binance")]),
                   kline_pages=_pages(spark, [(1, "ETHUSDT", 0, 200, [(midnight, ""), (midnight + DAY, "11")])]))
    got = sorted(map(tuple, network.calendar_coverage_report(spark, folder).collect()))
    # the third day's noon block is the second day's, whose answer is broken
    assert got == [(T0.date(), True, False, True), ((T0 + DAY).date(), False, True, False), ((T0 + 2 * DAY).date(), False, False, False)]


def test_hourly_load_counts_decoded_blocks(spark, tmp_path):
    minute = dt.timedelta(minutes=1)
    times, answers = _blocks(spark, [(1, T0, 2, 10), (2, T0 + 59 * minute, 4, 30), (3, T0 + 30 * minute, 9, None), (4, T0 + 60 * minute, 1, 7)])
    rows = network.network_hourly_all_blocks(spark, _save(tmp_path, block_times=times, block_responses=answers)).collect()
    got = sorted((r["hour"].timestamp(), *tuple(r)[1:]) for r in rows)
    assert got == [(T0.timestamp(), 2, 6, 20.0, 0.5), (T0.timestamp() + 3600, 1, 1, 7.0, 0.5)]
