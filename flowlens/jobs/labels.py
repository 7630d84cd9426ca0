"""Address label jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlens.operators import labels as L
from flowlens.sources import tables

# Label rows naming an exchange, with the first matching term.
EXCHANGE_LABELS_MATCH_SQL = """
SELECT address, name,
  CASE
    WHEN contains(n, 'binance') THEN 'binance' WHEN contains(n, 'kraken') THEN 'kraken'
    WHEN contains(n, 'coinbase') THEN 'coinbase' WHEN contains(n, 'okx') THEN 'okx'
    WHEN contains(n, 'kucoin') THEN 'kucoin' WHEN contains(n, 'bybit') THEN 'bybit'
    WHEN contains(n, 'gate') THEN 'gate' WHEN contains(n, 'huobi') THEN 'huobi'
    WHEN contains(n, 'htx') THEN 'htx' WHEN contains(n, 'bitfinex') THEN 'bitfinex'
    WHEN contains(n, 'bitstamp') THEN 'bitstamp' WHEN contains(n, 'gemini') THEN 'gemini'
    WHEN contains(n, 'mexc') THEN 'mexc' END AS matched_term
FROM (SELECT address, name, lower(replace(name, chr(304), 'i' || chr(775))) AS n FROM address_labels)
WHERE regexp_matches(n, 'binance|kraken|coinbase|okx|kucoin|bybit|gate|huobi|htx|bitfinex|bitstamp|gemini|mexc')
"""

# Distinct lower-cased exchange addresses.
EXCHANGE_ADDRESS_SET_SQL = """
SELECT DISTINCT lower(address) AS address FROM address_labels
WHERE address IS NOT NULL AND regexp_matches(lower(replace(name, chr(304), 'i' || chr(775))),
  'binance|kraken|coinbase|okx|kucoin|bybit|gate|huobi|htx|bitfinex|bitstamp|gemini|mexc')
"""

# Latest label per lower-cased address.
ADDRESS_LABEL_LATEST_SQL = """
SELECT address, name, category, source, chain, label_time FROM (
  SELECT lower(address) AS address, name, category, source, chain,
         coalesce(updated_at, created_at) AS label_time,
         row_number() OVER (PARTITION BY lower(address) ORDER BY coalesce(updated_at, created_at) DESC,
           name ASC NULLS LAST, category ASC NULLS LAST, source ASC NULLS LAST, chain ASC NULLS LAST) AS rn
  FROM address_labels WHERE address IS NOT NULL) WHERE rn = 1
"""


def exchange_labels_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.exchange_labels(tables.address_labels(spark, data_dir))


def exchange_address_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.exchange_address_set(tables.address_labels(spark, data_dir))


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.label_conflicts(tables.address_labels(spark, data_dir))


def address_label_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.latest_label(tables.address_labels(spark, data_dir))
