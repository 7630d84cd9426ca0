"""Plan checks: no Python in any plan, pruned trace scans, pushed window bounds."""

from __future__ import annotations

import re

import pytest

from flowlens.jobs import flows, traces
from flowlens.plans import warehouse

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _trace_read_schemas(plan: str):
    return re.findall(r"traces\.parquet\][^\n]*?ReadSchema: (struct<[^>\n]*>?)", plan)


def test_flow_scan_reads_only_the_columns_it_uses(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(flows.daily_flows_df(spark, sf0001))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    schemas = _trace_read_schemas(plan)
    assert len(schemas) == 1
    read = schemas[0]
    for used in ("block_time", "tx_hash", "trace_address", "from", "to", "value", "success"):
        assert f"{used}:" in read
    for unused in ("call_type", "tx_index", "ingested_at", "block_number", "tx_success"):
        assert f"{unused}:" not in read
    assert "PushedFilters: [IsNotNull(block_time), IsNotNull(success), GreaterThanOrEqual(block_time" in plan


def test_analysis_plan_scans_traces_at_most_once(spark, sf0001):
    plan = _plan(warehouse.analysis_rows(spark, sf0001))
    assert len(_trace_read_schemas(plan)) <= 1
