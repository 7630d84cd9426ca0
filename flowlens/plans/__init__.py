"""Multi-step builds: the liquidity warehouse, the flow backfill and merge upsert."""
