"""Readers for the raw input tables, with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlens import schemas
from flowlens.session import prepare


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``data_dir`` with its declared schema.

    The schema is checked against the stored one so that a renamed or retyped
    column fails here, before any output is written.
    """
    prepare(spark)
    declared = schemas.RAW_TABLES[name]
    path = table_path(data_dir, name)
    df = spark.read.schema(declared).parquet(path)
    stored = spark.read.parquet(path)
    require_columns(stored, declared.fieldNames(), name)
    _check_types(stored, declared, name)
    return df


def _check_types(stored: DataFrame, declared, name: str) -> None:
    have = {f.name: f.dataType for f in stored.schema.fields}
    bad = [f.name for f in declared.fields
           if have[f.name] != f.dataType and not (
               f.dataType.typeName() == "timestamp" and have[f.name].typeName() == "timestamp_ntz")]
    if bad:
        raise TypeError(f"{name}: columns {bad} have types other than declared")


def require_columns(df: DataFrame, names, what: str = "input") -> DataFrame:
    missing = [c for c in names if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns: {missing}")
    return df


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fail on an empty input; one cheap action at a job boundary."""
    if df.isEmpty():
        raise RuntimeError(f"{what} is empty")
    return df


def traces(spark, data_dir):
    return read_raw(spark, data_dir, "traces")


def chain_traces(spark, data_dir):
    return read_raw(spark, data_dir, "chain_traces")


def address_labels(spark, data_dir):
    return read_raw(spark, data_dir, "address_labels")


def block_times(spark, data_dir):
    return read_raw(spark, data_dir, "block_times")


def block_responses(spark, data_dir):
    return read_raw(spark, data_dir, "block_responses")


def kline_pages(spark, data_dir):
    return read_raw(spark, data_dir, "kline_pages")


def query_executions(spark, data_dir):
    return read_raw(spark, data_dir, "query_executions")
