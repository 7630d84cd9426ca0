"""Each trace-, label- and block-based job against an independent DuckDB statement
of what it returns, on the sf0.01 tables."""

from __future__ import annotations

import pytest

from flowlens.jobs import flows, duckdb_sql as Q, traces
from flowlens.sources import tables
from tests.helpers import assert_matches_sql, duck


@pytest.fixture(scope="module")
def con(sf01):
    return duck(sf01)


MORE = [
    ("clean", lambda s, d: traces.clean_with_raw_value(tables.traces(s, d)).select(*traces.CLEAN_COLUMNS),
     Q.TRACE_INGEST_CLEAN_SQL, 2),
    ("by_exchange", flows.exchange_flows_by_exchange_daily, Q.FLOWS_BY_EXCHANGE_SQL, 2),
    ("share", flows.exchange_share_daily, Q.EXCHANGE_SHARE_SQL, 2),
    ("reserve", flows.exchange_reserve_cumulative, Q.RESERVE_CUMULATIVE_SQL, 1),
]


@pytest.mark.parametrize("name,job,sql,key_len", MORE, ids=[c[0] for c in MORE])
def test_more_jobs_match_their_duckdb_sql(spark, sf01, con, name, job, sql, key_len):
    assert_matches_sql(job(spark, sf01), con, sql, key_len)


SERIES = [
    ("rolling", "netflow_rolling_sums", Q.ROLLING_SUMS_SQL, 1),
    ("zscore", "flow_zscore_anomalies", Q.ZSCORE_SQL, 1),
    ("ar1", "netflow_ar1_forecast", Q.AR1_SQL, 1),
]


@pytest.mark.parametrize("name,job,sql,key_len", SERIES, ids=[c[0] for c in SERIES])
def test_series_jobs_match_their_duckdb_sql(spark, sf01, con, name, job, sql, key_len):
    from flowlens.jobs import timeseries
    assert_matches_sql(getattr(timeseries, job)(spark, sf01), con, sql, key_len, rel=1e-6)
