"""Block decoding, the noon as-of sample, candle pages and remote answers."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from flowlens import schemas
from flowlens.jobs import network, prices, results
from flowlens.operators import asof, blocks, candles
from tests.helpers import duck

UTC = dt.timezone.utc


def _body(**result):
    return json.dumps({"jsonrpc": "2.0", "id": 1, "result": result})


def test_block_decoding_rules(spark):
    # made-up block responses, including deliberately broken ones
    good = dict(gasUsed="0x1a", gasLimit="0x34", baseFeePerGas="0x3b9aca00", transactions=["0x1", {"hash": "0x2"}])
    rows = [
        (1, 10, _body(**good)),
        (2, 11, _body(**{**good, "gasUsed": "0xZZ"})),
        (3, 12, _body(**{**good, "gasUsed": "0x" + "f" * 17})),
        (4, 13, _body(**{k: v for k, v in good.items() if k != "baseFeePerGas"})),
        (5, 14, _body(**{**good, "baseFeePerGas": None, "transactions": None, "gasLimit": "0x0"})),
        (6, 15, '{"jsonrpc":"2.0","id":1,"result":null}'),
        (7, 16, '{"status":"0","message":"NOTOK","result":"rate limit"}'),
        (8, 17, '{"jsonrpc":"2.0","id":1,"error":{"code":-1}}'),
        (9, 18, _body(**good)[:40]),
        (10, 19, "<html>502</html>"),
    ]
    df = spark.createDataFrame([(i, n, dt.datetime(2025, 1, 1, tzinfo=UTC), 200, b) for i, n, b in rows],
                               schemas.BLOCK_RESPONSES)
    d = {r["response_id"]: r for r in blocks.decode_responses(df).collect()}
    assert d[1]["reason"] is None and (d[1]["gas_used"], d[1]["tx_count"], d[1]["base_fee_gwei"]) == (26, 2, 1.0)
    assert d[1]["gas_used_ratio"] == 0.5
    assert d[2]["reason"] == "bad_gas_used" and d[3]["reason"] == "bad_gas_used"
    assert d[4]["reason"] is None and d[4]["base_fee_gwei"] == 0.0
    assert d[5]["reason"] is None and d[5]["gas_used_ratio"] == 0.0 and d[5]["tx_count"] == 0
    assert {d[i]["reason"] for i in (6, 7, 8)} == {"no_result_object"}
    assert {d[i]["reason"] for i in (9, 10)} == {"not_json"}


def test_asof_noon_ties_gaps_and_days_before_blocks(spark):
    noon = int(dt.datetime(2025, 1, 2, 12, tzinfo=UTC).timestamp())
    bt = spark.createDataFrame([(1, noon - 1), (2, noon), (3, noon), (4, noon + 1), (5, noon + 86400 * 2 + 5)],
                               "number long, unix_ts long")
    cal = spark.createDataFrame([(dt.date(2025, 1, d),) for d in (1, 2, 3, 4, 5)], "day date")
    got = {r["day"]: (r["number"], r["unix_ts"]) for r in asof.asof_daily(cal, bt, "unix_ts", "number", 43200).collect()}
    assert got == {dt.date(2025, 1, 2): (3, noon), dt.date(2025, 1, 3): (4, noon + 1),
                   dt.date(2025, 1, 4): (4, noon + 1), dt.date(2025, 1, 5): (5, noon + 86400 * 2 + 5)}


def test_asof_matches_duckdb_asof_join(spark, sf01):
    con = duck(sf01)
    for hour in (0, 12, 23):
        ours = {r["day"]: r["block_number"] for r in network.noon_block_asof(spark, sf01, hour).collect()}
        theirs = dict(con.sql(f"""
            WITH c AS (SELECT CAST(d AS DATE) AS day FROM generate_series(
                (SELECT CAST(timezone('UTC', min(block_time)) AS DATE) FROM traces),
                (SELECT CAST(timezone('UTC', max(block_time)) AS DATE) FROM traces), INTERVAL 1 DAY) g(d)),
            a AS (SELECT day, CAST(epoch(CAST(day AS TIMESTAMP)) AS BIGINT) + {hour * 3600} AS anchor FROM c),
            b AS (SELECT unix_ts, max(number) AS number FROM block_times GROUP BY unix_ts)
            SELECT a.day, b.number FROM a ASOF JOIN b ON a.anchor >= b.unix_ts""").fetchall())
        assert ours == theirs


def test_network_sample_rejects_undecodable_day_without_fallback(spark, sf01, store):
    good = network.network_sample_daily(spark, sf01, store=store)
    rejected = store.read("fact_eth_network_sample_rejects")
    cal = network.flow_jobs.daily_flows_df(spark, sf01).select("day")
    assert good.count() + rejected.count() == cal.count()
    assert good.select("day").intersect(rejected.select("day")).count() == 0


def _pages(spark, rows):
    return spark.createDataFrame(rows, schemas.KLINE_PAGES)


def _page(pid, sym, page_no, candles_, status=200, fetched=dt.datetime(2025, 1, 1, tzinfo=UTC)):
    return (pid, sym, "1d", page_no, 1000, None, fetched, status, json.dumps(candles_))


MS = 86_400_000


def test_lowest_page_wins_and_error_pages_give_nothing(spark):
    d0 = int(dt.datetime(2025, 1, 1, tzinfo=UTC).timestamp() * 1000)
    rows = [
        _page(1, "X", 1, [[d0, "o", "h", "l", "10"], [d0 + MS, "o", "h", "l", "11"]]),
        _page(2, "X", 0, [[d0 + MS, "o", "h", "l", "12"], [d0 + 2 * MS, "o", "h", "l", ""]]),
        (3, "X", "1d", 2, 1000, None, dt.datetime(2025, 1, 1, tzinfo=UTC), 429, '{"code":-1003,"msg":"too many"}'),
        _page(4, "X", 1, [[d0, "o", "h", "l", "99"]], fetched=dt.datetime(2025, 1, 2, tzinfo=UTC)),
    ]
    p = _pages(spark, rows)
    c = candles.explode_candles(p)
    assert c.where(F.col("page_id") == 3).count() == 0
    closes = {r["day"]: r["price_usd"] for r in candles.daily_closes(c).collect()}
    assert closes == {dt.date(2025, 1, 1): 10.0, dt.date(2025, 1, 2): 12.0, dt.date(2025, 1, 3): None}
    assert [r["page_id"] for r in candles.page_rejects(p).collect()] == [3]


def test_price_daily_has_one_row_per_symbol_day(spark, sf01):
    p = prices.price_daily_df(spark, sf01)
    assert p.count() == p.select("symbol", "day").distinct().count()
    eth = prices.main_price(spark, sf01)
    assert eth.where(F.col("rolling_vol_7d").isNotNull()).count() > 0


def test_answers_as_json_and_as_python_repr_give_the_same_rows(spark):
    # made-up remote query answers, one as JSON and one as a Python dict repr
    payload = {"state": "QUERY_STATE_COMPLETED", "result": {
        "rows": [{"day": "2025-01-02 00:00:00.000 UTC", "eth_inflow": 10.5, "eth_outflow": 12.0},
                 {"block_date": "2025-01-03", "eth_outflow": 1.0, "eth_inflow": None}],
        "metadata": {"column_names": ["day", "eth_inflow", "eth_outflow"], "is_final": True}}}
    t = dt.datetime(2025, 1, 1, tzinfo=UTC)
    rows = [("a", 1, "QUERY_STATE_COMPLETED", t, t, t, json.dumps(payload)),
            ("b", 1, "QUERY_STATE_COMPLETED", t, t, t, repr(payload)),
            ("c", 1, "QUERY_STATE_COMPLETED", t, t, t, json.dumps({"result": {"metadata": {}}}))]
    ex = spark.createDataFrame(rows, schemas.QUERY_EXECUTIONS)
    out = results.normalize_rows(results.parse_answers(ex))
    got = {(r["execution_id"], r["row_no"]): (r["day"], r["eth_inflow"], r["eth_outflow"], r["netflow_eth"])
           for r in out.collect()}
    first = (dt.date(2025, 1, 2), 10.5, 12.0, -1.5)
    second = (dt.date(2025, 1, 3), None, 1.0, None)
    assert got == {("a", 0): first, ("a", 1): second, ("b", 0): first, ("b", 1): second}


def test_remote_vs_local_reconciliation_covers_both_sides(spark, sf01):
    from flowlens.jobs import flows
    check = results.flow_results_vs_traces_check(spark, sf01)
    local_days = {r["day"] for r in flows.all_days_flows_df(spark, sf01).collect()}
    assert local_days <= {r["day"] for r in check.collect()}
    assert check.count() == check.select("day").distinct().count()


@pytest.mark.parametrize("name", ["candles_from_pages", "kline_page_audit", "price_gap_report"])
def test_price_reports_run(spark, sf01, name):
    assert getattr(prices, name)(spark, sf01).count() > 0


def test_first_present_day_key_decides_even_when_null(spark):
    # made-up answer rows: 'day' present but null, 'date' present with a value
    t = dt.datetime(2025, 1, 1, tzinfo=UTC)
    payload = {"result": {"rows": [{"day": None, "date": "2025-01-05", "eth_inflow": 1, "eth_outflow": 2},
                                   {"date": "2025-01-06T00:00:00Z", "eth_inflow": "x"}],
                          "metadata": {"column_names": ["day", "eth_inflow", "eth_outflow"]}}}
    ex = spark.createDataFrame([("a", 1, "QUERY_STATE_COMPLETED", t, t, t, json.dumps(payload))],
                               schemas.QUERY_EXECUTIONS)
    got = [(r["day"], r["eth_inflow"], r["netflow_eth"])
           for r in results.normalize_rows(results.parse_answers(ex)).orderBy("row_no").collect()]
    assert got == [(None, 1.0, -1.0), (dt.date(2025, 1, 6), None, None)]
