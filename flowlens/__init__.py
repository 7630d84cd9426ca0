"""flowlens: exchange liquidity analytics on Spark.

Turns chain transfer traces, address labels, block responses, candle pages and
landed remote-query answers into daily exchange flow, price and network fact
tables, one joined liquidity view, and the reports built on top of it.

Layout:
  sources/    readers with declared schemas, JSON payload decoding, table store
  functions/  column expressions (addresses, wei, hex) and statistics
  operators/  DataFrame -> DataFrame building blocks
  plans/      multi-step builds: warehouse, backfill, merge upsert
  streaming/  Structured Streaming variants of the ingestion jobs
  jobs/       one function per named query, taking (spark, data_dir)
"""

__version__ = "0.1.0"
