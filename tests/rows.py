"""Builders of small made-up raw tables for edge-case tests."""

from __future__ import annotations

import datetime as dt

from flowlens import schemas

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 12, 1, 10, 0, tzinfo=UTC)


def addr(n: int) -> str:
    return "0x%040x" % n


def trace(tx: str, *, frm, to, value="1000000000000000000", ts=T0, success=True, trace_address="",
          ingested_at=None, call_type="call", block_number=1, tx_index=0, tx_success=True):
    return (ts, block_number, tx, tx_index, trace_address, frm, to, value, call_type, success, tx_success,
            ingested_at or ts)


def traces_df(spark, rows):
    return spark.createDataFrame(rows, schemas.TRACES)


def label(address, name, category="cex", source="curated", chain="ethereum",
          created_at=dt.datetime(2024, 1, 1, tzinfo=UTC), updated_at=None):
    return (address, name, category, source, chain, created_at, updated_at)


def labels_df(spark, rows):
    return spark.createDataFrame(rows, schemas.ADDRESS_LABELS)
