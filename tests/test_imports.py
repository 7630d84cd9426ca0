"""The warehouse from CSV files and from folders of raw answers; all of them are made up here."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import types as T

from flowlens.plans import imports
from flowlens.sources import files
from flowlens.sources.store import TableStore


def _write(folder, name, text):
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text if isinstance(text, bytes) else text.encode())
    return str(path)


@pytest.fixture()
def csv_files(tmp_path):
    return [
        _write(tmp_path, "flows.csv", "note,eth_outflow,day,netflow_eth,eth_inflow\n"
               'x,1.5,2025-10-02,-0.5,1.0\n"a, b",,2025-10-01T12:00:00Z,NaN,oops\nx,1,2025-13-01,1,1\nx,1,,1,1\n'),
        _write(tmp_path, "price/part-1.csv", "day,price_usd,daily_return,rolling_vol_7d\n2025-10-01,10,,\n2025-10-02,11,0.1,\n"),
        _write(tmp_path, "network.csv", "day,sample_block_number,block_tx_count,block_gas_used,block_gas_limit,block_gas_used_ratio,block_base_fee_gwei\n"
               "2025-10-02,9007199254740993,12.0,1,2,0.5,3.5\n"),
    ]


def test_csv_files_become_the_analysis_table(spark, store, csv_files, tmp_path):
    csv_files[1] = str(tmp_path / "price")     # a folder
    rows = imports.liquidity_from_csv(spark, *csv_files, store=store).orderBy("day").collect()
    first, second = dt.date(2025, 10, 1), dt.date(2025, 10, 2)
    assert [tuple(r) for r in rows] == [
        (first, None, None, None, None, None, None, None, 10.0, None, None, 0.1, False),
        (second, 1.0, 1.5, -0.5, 9007199254740993, 12, 0.5, 3.5, 11.0, 0.1, None, None, False)]
    assert sorted(r["day"] or "" for r in store.read("fact_cex_eth_flows_rejects").collect()) == ["", "2025-13-01"]

    _write(tmp_path, "flows.csv", "day,eth_inflow,eth_outflow,netflow_eth\n2025-10-05,1,2,-1\n")
    again = imports.liquidity_from_csv(spark, *csv_files, store=store).collect()
    assert [r["day"] for r in again] == [dt.date(2025, 10, 5)]
    exported = (tmp_path / "store" / "cex_eth_liquidity_full.csv").read_text().splitlines()
    assert len(exported) == 2 and exported[1].startswith("2025-10-05,1.0,2.0,-1.0,,")


def test_missing_column_stops_before_anything_is_replaced(spark, store, csv_files, tmp_path):
    csv_files[2] = _write(tmp_path, "network.csv", "day,block_tx_count\n2025-10-02,1\n")
    with pytest.raises(ValueError, match="sample_block_number"):
        imports.liquidity_from_csv(spark, *csv_files, store=store)
    assert store.latest_path("fact_cex_eth_flows") is None


def test_an_export_takes_the_place_of_the_one_before(spark, store, tmp_path):
    for n in (3, 1):
        path = store.write_csv("numbers", spark.range(n))
        assert path == str(tmp_path / "store" / "numbers.csv") and spark.read.csv(path, header=True).count() == n


def test_answer_files_become_the_analysis_table(spark, tmp_path):
    def flows(day, inflow):
        return json.dumps({"result": {"rows": [{"day": day, "eth_inflow": inflow, "eth_outflow": 1.0}],
                                      "metadata": {"column_names": ["day", "eth_inflow", "eth_outflow"]}}})

    def execution(key, submitted):
        return f"flows/execution_id={key}/query_id=1/state=QUERY_STATE_COMPLETED/submitted_at={submitted}"

    early, late = execution("b", "2025-10-03 00%3A00%3A00"), execution("a", "2025-10-04 00%3A00%3A00")
    _write(tmp_path, f"{early}/1.txt", flows("2025-10-01", 5.0))
    _write(tmp_path, f"{late}/1.txt", flows("2025-10-01 00:00:00", 7.0))
    _write(tmp_path, f"{late}/2.txt", flows("2025-10-01 00:00:00", 7.0))       # landed twice
    _write(tmp_path, f"{execution('c', '2025-10-05 00%3A00%3A00')}/1.txt", b"\xff\xfe\x00 no answer")
    noon = int(dt.datetime(2025, 10, 1, 12, tzinfo=dt.timezone.utc).timestamp())
    page = "candles/page_id=1/symbol=ETHUSDT/page_no=0/fetched_at=2025-10-04 00%3A00%3A00/http_status=200"
    _write(tmp_path, f"{page}/1.txt", json.dumps([[(noon - 43200) * 1000, "1", "1", "1", "20.5"]]))
    block = {"result": {"number": "0x5", "gasUsed": "0x1", "gasLimit": "0x2", "baseFeePerGas": "0x3b9aca00", "transactions": ["0x1"]}}
    for response, body in ((1, json.dumps(block)), (2, "<html>busy</html>")):
        _write(tmp_path, f"blocks/response_id={response}/requested_number=5/fetched_at=2025-10-04 00%3A00%3A00/1.txt", body)
    times = spark.createDataFrame([(5, noon, "0x5")], "number long, unix_ts long, hash string")
    store = TableStore(spark, str(tmp_path / "store"))
    rows = imports.liquidity_from_answers(spark, *[str(tmp_path / k) for k in ("flows", "candles", "blocks")], times, store=store).collect()
    assert [tuple(r) for r in rows] == [(dt.date(2025, 10, 1), 7.0, 1.0, 6.0, 5, 1, 0.5, 1.0, 20.5, None, None, None, False)]
    assert store.read("answers_raw").count() == 7
    rejects = store.read("answers_rejects").collect()
    assert sorted((r["kind"], "execution_id=c" in r["file_path"] or "response_id=2" in r["file_path"]) for r in rejects) == [("blocks", True), ("flows", True)]


def test_answer_files_are_read_once(spark, tmp_path):
    """The tables come from the archive, so files that change after they were archived make no difference."""
    answer = {"result": {"rows": [{"day": "2025-10-01", "eth_inflow": 5.0}], "metadata": {"column_names": ["day", "eth_inflow"]}}}
    flows = "flows/execution_id=a/query_id=1/state=QUERY_STATE_COMPLETED/submitted_at=2025-10-03 00%3A00%3A00/1.txt"
    _write(tmp_path, flows, json.dumps(answer))
    _write(tmp_path, "candles/page_id=1/symbol=ETHUSDT/page_no=0/fetched_at=2025-10-04 00%3A00%3A00/http_status=500/1.txt", "busy")
    _write(tmp_path, "blocks/response_id=1/requested_number=5/fetched_at=2025-10-04 00%3A00%3A00/1.txt", "busy")

    class Changed(TableStore):
        def replace(self, name, *args, **kwargs):
            out = super().replace(name, *args, **kwargs)
            _write(tmp_path, flows, json.dumps(answer).replace("5.0", "6.0"))
            return out

    times = spark.createDataFrame([(5, 1759320000, "0x5")], "number long, unix_ts long, hash string")
    folders = [str(tmp_path / k) for k in ("flows", "candles", "blocks")]
    row, = imports.liquidity_from_answers(spark, *folders, times, store=Changed(spark, str(tmp_path / "store"))).collect()
    assert row["eth_inflow"] == 5.0


def test_many_answer_folders_are_listed_by_few_tasks(spark, tmp_path):
    for n in range(100):
        _write(tmp_path, f"many/page_id={n}/1.txt", str(n))
    before, context = spark.conf.get(files.LISTING_TASKS), spark.sparkContext
    context.setJobGroup("listing", "lists the folders")
    rows = files.read_answer_files(spark, str(tmp_path / "many"), T.StructType().add("page_id", "long"))
    context.setJobGroup("reading", "reads the files")
    status = context.statusTracker()
    stages = [status.getStageInfo(s) for job in status.getJobIdsForGroup("listing") for s in status.getJobInfo(job).stageIds]
    assert 0 < sum(s.numTasks for s in stages) <= 4 * context.defaultParallelism
    assert spark.conf.get(files.LISTING_TASKS) == before
    assert sorted((r["page_id"], r["body"]) for r in rows.collect()) == [(n, str(n)) for n in range(100)]


def test_path_columns_keep_special_characters_and_nulls(spark, tmp_path):
    spark.createDataFrame([("a+b c/50%", 1, "x"), ("é=:", 2, "y"), (None, None, "z")], "name string, n long, value string") \
        .write.partitionBy("name", "n").text(str(tmp_path / "name=outer" / "files"))
    columns = T.StructType().add("name", "string").add("n", "long")
    rows = files.read_answer_files(spark, str(tmp_path / "name=outer" / "files"), columns).collect()
    assert {r["body"].strip(): (r["name"], r["n"]) for r in rows} == {"x": ("a+b c/50%", 1), "y": ("é=:", 2), "z": (None, None)}
    with pytest.raises(Exception, match="no folder other="):
        files.read_answer_files(spark, str(tmp_path / "name=outer" / "files"), T.StructType().add("other", "string")).collect()
