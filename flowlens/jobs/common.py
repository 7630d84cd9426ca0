"""Shared inputs of the jobs: the exchange set and the exchange transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlens.functions.columns import EXCHANGE_TERMS
from flowlens.operators import labels as L
from flowlens.operators import transfers as X
from flowlens.sources import tables


def exchange_set(spark: SparkSession, data_dir: str, require: bool = True, terms=EXCHANGE_TERMS) -> DataFrame:
    """Distinct addresses whose labels hold one of ``terms``, cached: the set is small and used by both joins."""
    s = L.exchange_address_set(tables.address_labels(spark, data_dir), terms).cache()
    if require and s.isEmpty():
        raise RuntimeError("the exchange address set is empty: no label names an exchange")
    return s


def transfers(spark: SparkSession, data_dir: str, keep_value_wei: bool = True, terms=EXCHANGE_TERMS) -> DataFrame:
    """Exchange transfers over the whole trace history."""
    return X.exchange_transfers(tables.traces(spark, data_dir), exchange_set(spark, data_dir, terms=terms),
                                keep_value_wei=keep_value_wei)
