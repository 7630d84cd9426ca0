"""Shared stream plumbing: sources, checkpoint and sink locations, draining."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from flowlens import schemas
from flowlens.session import prepare


def stream_id(name: str, data_dir: str, sink_root: str) -> str:
    """Stable id of one job from one input folder into one output root.

    It names the folder that holds both the output and the checkpoint.
    """
    key = f"{data_dir.rstrip('/')}|{sink_root.rstrip('/')}"
    return f"{name}_{hashlib.sha1(key.encode()).hexdigest()[:12]}"


def read_stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream raw table ``name`` of folder ``data_dir`` with its declared schema.

    The table may be one file, a folder of part files (``<name>.parquet``), or
    several of either that land one after another (``<name>-0001.parquet``, ...).
    """
    prepare(spark)
    r = spark.readStream.schema(schemas.RAW_TABLES[name])
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(f"{data_dir.rstrip('/')}/{name}*.parquet")


def start(writer: DataStreamWriter, folder: str) -> StreamingQuery:
    """Start a query that takes all that has landed, with its checkpoint in the folder of its output.

    Kept together, the two are moved or lost together; a checkpoint that knows
    less than the output would make the output drop new batches as known ones.
    State lives in RocksDB, on the executors' disks, since it grows with the input.
    """
    conf, key = SparkSession.active().conf, "spark.sql.streaming.stateStore.providerClass"
    before = conf.get(key)
    conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        return writer.option("checkpointLocation", f"{folder}/_checkpoint").trigger(availableNow=True).start()
    finally:
        conf.set(key, before)


def run_available(query) -> None:
    """Block until an availableNow query has processed everything landed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
