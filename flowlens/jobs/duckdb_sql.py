"""DuckDB SQL stating what the trace-based jobs return, over the raw tables
registered as views under their own names.  Used by the tests as an
independent second implementation; ``lower`` is given the Unicode default
mapping of the dotted capital I, which DuckDB would otherwise fold to a
plain 'i'."""

from __future__ import annotations

# Lower-cased label name, Unicode default lower-casing.
LOWER_NAME = "lower(replace(name, chr(304), 'i' || chr(775)))"

# The exchange brand terms, searched in this order.
TERMS_REGEX = "binance|kraken|coinbase|okx|kucoin|bybit|gate|huobi|htx|bitfinex|bitstamp|gemini|mexc"

# Distinct lower-cased addresses of exchange-labelled wallets.
EXCHANGE_SET_SQL = f"""
SELECT DISTINCT lower(address) AS addr FROM address_labels
WHERE address IS NOT NULL AND regexp_matches({LOWER_NAME}, '{TERMS_REGEX}')
"""

# Counted transfers with exactly one exchange endpoint, one row per trace.
EXCHANGE_TRANSFERS_SQL = f"""
WITH cex AS ({EXCHANGE_SET_SQL}),
t AS (
  SELECT DISTINCT tx_hash, trace_address, block_time, lower("from") AS f, lower("to") AS r,
         CAST(value AS DECIMAL(38,0)) AS wei
  FROM traces
  WHERE success AND "from" IS NOT NULL AND "to" IS NOT NULL AND regexp_full_match(value, '[0-9]{{1,38}}')
)
SELECT tx_hash, trace_address, timezone('UTC', block_time) AS block_time,
       CAST(timezone('UTC', block_time) AS DATE) AS day,
       CASE WHEN r IN (SELECT addr FROM cex) THEN 'in' ELSE 'out' END AS direction,
       CASE WHEN r IN (SELECT addr FROM cex) THEN r ELSE f END AS exchange_address,
       CASE WHEN r IN (SELECT addr FROM cex) THEN f ELSE r END AS counterparty,
       CAST(wei AS DOUBLE) / 1e18 AS value_eth, wei
FROM t WHERE (r IN (SELECT addr FROM cex)) <> (f IN (SELECT addr FROM cex))
"""


def flows_by_sql(key_sql: str, key_name: str) -> str:
    """Inflow/outflow/netflow per key over the exchange transfers."""
    return f"""
WITH x AS ({EXCHANGE_TRANSFERS_SQL})
SELECT {key_sql} AS {key_name},
  COALESCE(CAST(SUM(CASE WHEN direction = 'in' THEN wei END) AS DOUBLE), 0) / 1e18 AS eth_inflow,
  COALESCE(CAST(SUM(CASE WHEN direction = 'out' THEN wei END) AS DOUBLE), 0) / 1e18 AS eth_outflow,
  COALESCE(CAST(SUM(CASE WHEN direction = 'in' THEN wei END) AS DOUBLE), 0) / 1e18
  - COALESCE(CAST(SUM(CASE WHEN direction = 'out' THEN wei END) AS DOUBLE), 0) / 1e18 AS netflow_eth
FROM x GROUP BY 1
"""


# Daily flows over the whole history.
DAILY_FLOWS_ALL_DAYS_SQL = flows_by_sql("day", "day")

# Hourly flows over the whole history.
HOURLY_FLOWS_SQL = flows_by_sql("date_trunc('hour', block_time)", "hour")

# Weekly flows (Monday start) with active days.
WEEKLY_FLOWS_SQL = f"""
WITH x AS ({EXCHANGE_TRANSFERS_SQL})
SELECT CAST(date_trunc('week', day) AS DATE) AS week_start,
  COALESCE(CAST(SUM(CASE WHEN direction = 'in' THEN wei END) AS DOUBLE), 0) / 1e18 AS eth_inflow,
  COALESCE(CAST(SUM(CASE WHEN direction = 'out' THEN wei END) AS DOUBLE), 0) / 1e18 AS eth_outflow,
  COALESCE(CAST(SUM(CASE WHEN direction = 'in' THEN wei END) AS DOUBLE), 0) / 1e18
  - COALESCE(CAST(SUM(CASE WHEN direction = 'out' THEN wei END) AS DOUBLE), 0) / 1e18 AS netflow_eth,
  CAST(COUNT(DISTINCT day) AS INTEGER) AS n_days
FROM x GROUP BY 1
"""

# Exchange transfers, as the job returns them.
EXCHANGE_TRANSFERS_OUT_SQL = f"""
SELECT tx_hash, trace_address, block_time, day, direction, exchange_address, counterparty, value_eth
FROM ({EXCHANGE_TRANSFERS_SQL})
"""

# Daily flows per exchange wallet.
WALLET_FLOWS_SQL = f"""
WITH x AS ({EXCHANGE_TRANSFERS_SQL})
SELECT day, exchange_address,
  COALESCE(CAST(SUM(CASE WHEN direction = 'in' THEN wei END) AS DOUBLE), 0) / 1e18 AS eth_inflow,
  COALESCE(CAST(SUM(CASE WHEN direction = 'out' THEN wei END) AS DOUBLE), 0) / 1e18 AS eth_outflow,
  COALESCE(CAST(SUM(CASE WHEN direction = 'in' THEN wei END) AS DOUBLE), 0) / 1e18
  - COALESCE(CAST(SUM(CASE WHEN direction = 'out' THEN wei END) AS DOUBLE), 0) / 1e18 AS netflow_eth,
  COUNT(*) AS n_transfers
FROM x GROUP BY 1, 2
"""

# Transfers between two exchange wallets, per day.
INTERNAL_TRANSFERS_SQL = f"""
WITH cex AS ({EXCHANGE_SET_SQL}),
t AS (
  SELECT DISTINCT tx_hash, trace_address, block_time, lower("from") AS f, lower("to") AS r,
         CAST(value AS DECIMAL(38,0)) AS wei
  FROM traces
  WHERE success AND "from" IS NOT NULL AND "to" IS NOT NULL AND regexp_full_match(value, '[0-9]{{1,38}}')
)
SELECT CAST(timezone('UTC', block_time) AS DATE) AS day, COUNT(*) AS n_transfers,
       CAST(SUM(wei) AS DOUBLE) / 1e18 AS eth_volume
FROM t WHERE r IN (SELECT addr FROM cex) AND f IN (SELECT addr FROM cex) GROUP BY 1
"""

# Exact distinct depositors and withdrawers per day.
DISTINCT_DEPOSITORS_SQL = f"""
WITH x AS ({EXCHANGE_TRANSFERS_SQL})
SELECT day, COUNT(DISTINCT CASE WHEN direction = 'in' THEN counterparty END) AS n_depositors,
       COUNT(DISTINCT CASE WHEN direction = 'out' THEN counterparty END) AS n_withdrawers
FROM x GROUP BY day
"""


def top_counterparties_sql(direction: str, amount: str, k: int = 10) -> str:
    return f"""
WITH x AS ({EXCHANGE_TRANSFERS_SQL}),
s AS (SELECT day, counterparty, CAST(SUM(wei) AS DOUBLE) / 1e18 AS eth, COUNT(*) AS n_transfers
      FROM x WHERE direction = '{direction}' GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY eth DESC, counterparty ASC) AS INTEGER) AS rank FROM s)
SELECT day, rank, counterparty AS address, eth AS {amount}, n_transfers FROM r WHERE rank <= {k}
"""


TOP_DEPOSITORS_SQL = top_counterparties_sql("in", "eth_sent")
TOP_WITHDRAWERS_SQL = top_counterparties_sql("out", "eth_received")

# First-time and returning depositors per day.
NEW_DEPOSITORS_SQL = f"""
WITH x AS ({EXCHANGE_TRANSFERS_SQL}),
p AS (SELECT DISTINCT day, counterparty FROM x WHERE direction = 'in'),
f AS (SELECT counterparty, MIN(day) AS first_day FROM p GROUP BY 1)
SELECT day, COUNT(*) FILTER (WHERE day = first_day) AS n_new, COUNT(*) FILTER (WHERE day <> first_day) AS n_returning
FROM p JOIN f USING (counterparty) GROUP BY day
"""

# Exact interpolated transfer-size percentiles per day and direction.
TRANSFER_PERCENTILES_SQL = f"""
WITH x AS ({EXCHANGE_TRANSFERS_SQL})
SELECT day, direction, COUNT(*) AS n, quantile_cont(value_eth, 0.5) AS p50, quantile_cont(value_eth, 0.9) AS p90,
       quantile_cont(value_eth, 0.99) AS p99, MAX(value_eth) AS max_eth
FROM x GROUP BY 1, 2
"""

# Per-day data-quality counts of delivered traces.
TRACE_QUALITY_SQL = """
WITH k AS (
  SELECT CAST(timezone('UTC', block_time) AS DATE) AS day, tx_hash, trace_address, COUNT(*) AS copies,
         bool_or(NOT coalesce(regexp_full_match(value, '[0-9]{1,38}'), false)) AS bad_value,
         bool_or("to" IS NULL) AS null_to, bool_or(NOT coalesce(success, false)) AS failed,
         bool_or(regexp_matches("from", '[A-Z]') OR coalesce(regexp_matches("to", '[A-Z]'), false)) AS mixed
  FROM traces GROUP BY 1, 2, 3)
SELECT day, SUM(copies) AS n_rows, COUNT(*) AS n_traces, SUM(copies) - COUNT(*) AS n_repeats,
       COUNT(*) FILTER (WHERE bad_value) AS n_bad_value, COUNT(*) FILTER (WHERE null_to) AS n_null_to,
       COUNT(*) FILTER (WHERE failed) AS n_failed, COUNT(*) FILTER (WHERE mixed) AS n_mixed_case
FROM k GROUP BY day
"""

# Late arrivals per day.
LATE_TRACES_SQL = """
WITH a AS (
  SELECT CAST(timezone('UTC', block_time) AS DATE) AS day, tx_hash, trace_address, block_time,
         MIN(ingested_at) AS arrival
  FROM traces GROUP BY 1, 2, 3, 4)
SELECT day, COUNT(*) AS n_traces,
       COUNT(*) FILTER (WHERE epoch_us(arrival) - epoch_us(block_time) > 3600000000) AS n_late,
       CAST(floor(MAX(epoch_us(arrival) - epoch_us(block_time)) / 1000000) AS BIGINT) AS max_delay_s
FROM a GROUP BY day
"""

# Per saved query: execution states, mean queue and run seconds.
QUERY_EXECUTION_STATS_SQL = """
SELECT query_id, COUNT(*) AS n_executions,
  COUNT(*) FILTER (WHERE state = 'QUERY_STATE_COMPLETED') AS n_completed,
  COUNT(*) FILTER (WHERE state = 'QUERY_STATE_FAILED') AS n_failed,
  COUNT(*) FILTER (WHERE state = 'QUERY_STATE_EXECUTING') AS n_executing,
  AVG((epoch_us(started_at) - epoch_us(submitted_at)) / 1e6) AS mean_queue_s,
  AVG((epoch_us(ended_at) - epoch_us(started_at)) / 1e6) AS mean_run_s
FROM query_executions GROUP BY query_id
"""

# Latest block at or before noon UTC of every trace calendar day.
NOON_BLOCK_ASOF_SQL = """
WITH b AS (SELECT CAST(timezone('UTC', min(block_time)) AS DATE) AS lo,
                  CAST(timezone('UTC', max(block_time)) AS DATE) AS hi FROM traces),
cal AS (SELECT CAST(d AS DATE) AS day FROM b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) g(d)),
a AS (SELECT day, (epoch(CAST(day AS TIMESTAMP)) + 43200)::BIGINT AS anchor_s FROM cal),
m AS (
  SELECT a.day, a.anchor_s, max(bt.unix_ts) AS ts FROM a JOIN block_times bt ON bt.unix_ts <= a.anchor_s
  GROUP BY 1, 2)
SELECT m.day, make_timestamp(m.anchor_s * 1000000) AS anchor_ts, max(bt.number) AS block_number, m.ts AS block_unix_ts
FROM m JOIN block_times bt ON bt.unix_ts = m.ts GROUP BY m.day, m.anchor_s, m.ts
"""

# Every delivered trace once, all columns as delivered (copies are identical rows).
TRACE_DEDUP_SQL = """
SELECT DISTINCT timezone('UTC', block_time) AS block_time, block_number, tx_hash, tx_index, trace_address,
       "from", "to", value, call_type, success, tx_success, timezone('UTC', ingested_at) AS ingested_at
FROM traces
"""

# Clean typed traces, one row per trace.
TRACE_INGEST_CLEAN_SQL = """
SELECT DISTINCT tx_hash, trace_address, block_number, timezone('UTC', block_time) AS block_time,
       CAST(timezone('UTC', block_time) AS DATE) AS day, lower("from") AS from_address, lower("to") AS to_address,
       CASE WHEN regexp_full_match(value, '[0-9]{1,38}') THEN CAST(value AS DECIMAL(38,0)) END AS value_wei,
       coalesce(regexp_full_match(value, '[0-9]{1,38}'), false) AS value_ok, call_type, success, tx_success
FROM traces
"""

_TERM_CASE = " ".join(
    f"WHEN contains(n, '{t}') THEN {i}" for i, t in enumerate(TERMS_REGEX.split("|")))
_TERM_NAME = " ".join(f"WHEN {i} THEN '{t}'" for i, t in enumerate(TERMS_REGEX.split("|")))

# Brand of each exchange address: first term, in list order, over its matching labels.
ADDRESS_BRAND_SQL = f"""
SELECT addr, CASE MIN(o) {_TERM_NAME} END AS exchange FROM (
  SELECT lower(address) AS addr, CASE {_TERM_CASE} END AS o
  FROM (SELECT address, {LOWER_NAME} AS n FROM address_labels WHERE address IS NOT NULL))
WHERE o IS NOT NULL GROUP BY addr
"""

# Daily flows per exchange brand.
FLOWS_BY_EXCHANGE_SQL = f"""
WITH x AS ({EXCHANGE_TRANSFERS_SQL}), b AS ({ADDRESS_BRAND_SQL})
SELECT day, exchange,
  COALESCE(CAST(SUM(CASE WHEN direction = 'in' THEN wei END) AS DOUBLE), 0) / 1e18 AS eth_inflow,
  COALESCE(CAST(SUM(CASE WHEN direction = 'out' THEN wei END) AS DOUBLE), 0) / 1e18 AS eth_outflow,
  COALESCE(CAST(SUM(CASE WHEN direction = 'in' THEN wei END) AS DOUBLE), 0) / 1e18
  - COALESCE(CAST(SUM(CASE WHEN direction = 'out' THEN wei END) AS DOUBLE), 0) / 1e18 AS netflow_eth
FROM x JOIN b ON x.exchange_address = b.addr GROUP BY 1, 2
"""

# Each brand's share of the day's inflow and outflow.
EXCHANGE_SHARE_SQL = f"""
WITH f AS ({FLOWS_BY_EXCHANGE_SQL})
SELECT day, exchange,
  eth_inflow / NULLIF(SUM(eth_inflow) OVER (PARTITION BY day), 0) AS inflow_share,
  eth_outflow / NULLIF(SUM(eth_outflow) OVER (PARTITION BY day), 0) AS outflow_share
FROM f
"""

# Running total of daily netflow.
RESERVE_CUMULATIVE_SQL = f"""
WITH f AS ({DAILY_FLOWS_ALL_DAYS_SQL})
SELECT day, netflow_eth, SUM(netflow_eth) OVER (ORDER BY day ROWS UNBOUNDED PRECEDING) AS cumulative_netflow_eth
FROM f
"""

# 7- and 30-calendar-day rolling netflow sums.
ROLLING_SUMS_SQL = f"""
WITH f AS ({DAILY_FLOWS_ALL_DAYS_SQL})
SELECT day,
  SUM(netflow_eth) OVER (ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS netflow_7d,
  SUM(netflow_eth) OVER (ORDER BY day RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW) AS netflow_30d
FROM f
"""

# z-score of netflow against the 30 rows before each day.
ZSCORE_SQL = f"""
WITH f AS ({DAILY_FLOWS_ALL_DAYS_SQL}),
w AS (SELECT day, netflow_eth,
        AVG(netflow_eth) OVER p AS m, STDDEV_SAMP(netflow_eth) OVER p AS s, COUNT(netflow_eth) OVER p AS c
      FROM f WINDOW p AS (ORDER BY day ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING))
SELECT day, netflow_eth, CASE WHEN c = 30 AND s > 0 THEN (netflow_eth - m) / s END AS zscore,
       coalesce(abs(CASE WHEN c = 30 AND s > 0 THEN (netflow_eth - m) / s END) > 3, false) AS anomaly
FROM w
"""

# AR(1) fit of daily netflow with the one-step forecast.
AR1_SQL = f"""
WITH f AS ({DAILY_FLOWS_ALL_DAYS_SQL}),
p AS (SELECT day, netflow_eth AS y, LAG(netflow_eth) OVER (ORDER BY day) AS x FROM f),
fit AS (SELECT regr_count(y, x) AS n, regr_slope(y, x) AS phi, regr_intercept(y, x) AS c, regr_sxx(y, x) AS sxx FROM p)
SELECT n AS n_pairs,
  CASE WHEN n >= 3 AND sxx > 0 THEN phi END AS phi, CASE WHEN n >= 3 AND sxx > 0 THEN c END AS c,
  CASE WHEN n >= 3 AND sxx > 0 THEN c + phi * (SELECT netflow_eth FROM f ORDER BY day DESC LIMIT 1) END AS forecast
FROM fit
"""

# One row per candle of each good page (http 200, body a JSON array).
CANDLES_SQL = """
WITH p AS (
  SELECT page_id, symbol, page_no, body FROM kline_pages
  WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'),
c AS (
  SELECT page_id, symbol, page_no, i AS position, json_extract(body, '$[' || i || ']') AS candle
  FROM p, LATERAL (SELECT unnest(range(CAST(json_array_length(p.body) AS BIGINT))) AS i))
SELECT page_id, CAST(position AS INTEGER) AS position, symbol, page_no,
       TRY_CAST(json_extract_string(candle, '$[0]') AS BIGINT) AS open_time_ms,
       CAST(timezone('UTC', make_timestamp(TRY_CAST(json_extract_string(candle, '$[0]') AS BIGINT) * 1000)) AS DATE) AS day,
       CASE WHEN isnan(TRY_CAST(json_extract_string(candle, '$[4]') AS DOUBLE)) THEN NULL
            ELSE TRY_CAST(json_extract_string(candle, '$[4]') AS DOUBLE) END AS close
FROM c
"""

# Daily close, return and 7-day volatility per trading pair.
PRICE_DAILY_SQL = f"""
WITH c AS ({CANDLES_SQL}),
k AS (SELECT c.*, p.fetched_at FROM c JOIN kline_pages p USING (page_id)),
d AS (SELECT symbol, day, arg_min(close, (page_no, fetched_at, page_id, position)) AS price_usd
      FROM k WHERE day IS NOT NULL GROUP BY symbol, day),
f AS (SELECT *, last_value(price_usd IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY day
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fv FROM d),
r AS (SELECT *, CASE WHEN lag(fv) OVER w IS NOT NULL AND lag(fv) OVER w <> 0 AND fv IS NOT NULL
                     THEN fv / lag(fv) OVER w - 1 END AS daily_return
      FROM f WINDOW w AS (PARTITION BY symbol ORDER BY day))
SELECT symbol, day, price_usd, daily_return,
  CASE WHEN count(daily_return) OVER v = 7 THEN stddev_samp(daily_return) OVER v END AS rolling_vol_7d
FROM r WINDOW v AS (PARTITION BY symbol ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

_HEX_OK = "coalesce(regexp_full_match({x}, '0[xX][0-9a-fA-F]{{1,16}}') AND TRY_CAST({x} AS UBIGINT) <= 9223372036854775807, false)"

# Metrics of every block with a valid landed response.
BLOCK_METRICS_SQL = f"""
WITH r AS (
  SELECT requested_number AS number,
         json_extract_string(body, '$.result.gasUsed') AS gu, json_extract_string(body, '$.result.gasLimit') AS gl,
         json_extract_string(body, '$.result.baseFeePerGas') AS bf,
         json_extract(body, '$.result.transactions') AS txs
  FROM block_responses
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(json_extract(body, '$.result')) = 'OBJECT'),
v AS (
  SELECT number, CAST(coalesce(json_array_length(txs), 0) AS BIGINT) AS tx_count,
         CAST(TRY_CAST(gu AS UBIGINT) AS BIGINT) AS gas_used, CAST(TRY_CAST(gl AS UBIGINT) AS BIGINT) AS gas_limit,
         CASE WHEN bf IS NULL THEN 0 ELSE CAST(TRY_CAST(bf AS UBIGINT) AS BIGINT) END AS fee
  FROM r
  WHERE {_HEX_OK.format(x="gu")} AND {_HEX_OK.format(x="gl")} AND (bf IS NULL OR {_HEX_OK.format(x="bf")}))
SELECT DISTINCT v.number, timezone('UTC', to_timestamp(bt.unix_ts)) AS block_time, tx_count, gas_used, gas_limit,
       CASE WHEN gas_limit = 0 THEN 0.0 ELSE gas_used / gas_limit END AS gas_used_ratio, fee / 1e9 AS base_fee_gwei
FROM v LEFT JOIN block_times bt ON bt.number = v.number
"""

# Daily network load over every decoded block.
NETWORK_DAILY_SQL = f"""
WITH m AS ({BLOCK_METRICS_SQL})
SELECT CAST(block_time AS DATE) AS day, COUNT(*) AS n_blocks, SUM(tx_count) AS total_tx,
       AVG(base_fee_gwei) AS mean_base_fee_gwei, MAX(base_fee_gwei) AS max_base_fee_gwei,
       quantile_cont(base_fee_gwei, 0.5) AS p50_base_fee_gwei, AVG(gas_used_ratio) AS mean_gas_used_ratio
FROM m GROUP BY 1
"""

# Daily close per trading pair (the final state of the close upsert stream).
DAILY_CLOSES_SQL = f"SELECT symbol, day, price_usd FROM ({PRICE_DAILY_SQL})"


def _trailing_flows_sql() -> str:
    from flowlens.jobs.flows import DAILY_EXCHANGE_FLOWS_SQL
    return DAILY_EXCHANGE_FLOWS_SQL


# Noon-sampled network metrics of each trailing-window flow day.
NETWORK_SAMPLE_SQL = f"""
WITH f AS ({_trailing_flows_sql()}),
a AS (SELECT day, CAST(epoch(CAST(day AS TIMESTAMP)) AS BIGINT) + 43200 AS anchor FROM f),
b AS (SELECT unix_ts, max(number) AS number FROM block_times GROUP BY unix_ts),
s AS (SELECT a.day, b.number FROM a ASOF JOIN b ON a.anchor >= b.unix_ts),
m AS ({BLOCK_METRICS_SQL})
SELECT s.day, s.number AS sample_block_number, m.tx_count AS block_tx_count, m.gas_used AS block_gas_used,
       m.gas_limit AS block_gas_limit, m.gas_used_ratio AS block_gas_used_ratio, m.base_fee_gwei AS block_base_fee_gwei
FROM s JOIN m ON m.number = s.number
"""

# The 11-column liquidity view.
LIQUIDITY_VIEW_SQL = f"""
WITH f AS ({_trailing_flows_sql()}), n AS ({NETWORK_SAMPLE_SQL}),
p AS (SELECT day, price_usd, daily_return, rolling_vol_7d FROM ({PRICE_DAILY_SQL}) WHERE symbol = 'ETHUSDT')
SELECT f.day, f.eth_inflow, f.eth_outflow, f.netflow_eth, n.sample_block_number, n.block_tx_count,
       n.block_gas_used_ratio, n.block_base_fee_gwei, p.price_usd, p.daily_return, p.rolling_vol_7d
FROM f LEFT JOIN n ON n.day = f.day LEFT JOIN p ON p.day = f.day
"""

# The 13-column analysis table: the view plus next-day return and the fee spike flag.
LIQUIDITY_FEATURES_SQL = f"""
WITH v AS ({LIQUIDITY_VIEW_SQL})
SELECT v.*, lead(daily_return) OVER (ORDER BY day) AS next_day_return,
       coalesce(block_base_fee_gwei > 1.25 * CASE WHEN count(block_base_fee_gwei) OVER w >= 3
                                                  THEN avg(block_base_fee_gwei) OVER w END, false) AS fee_spike
FROM v WINDOW w AS (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

# Days whose sampled base fee spiked.
FEE_SPIKE_DAYS_SQL = f"""
SELECT day, block_base_fee_gwei, netflow_eth, daily_return FROM ({LIQUIDITY_FEATURES_SQL}) WHERE fee_spike
"""


def top_days_sql(ascending: bool, n: int = 15) -> str:
    order = "ASC" if ascending else "DESC"
    return f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY netflow_eth {order} NULLS LAST, day) AS INTEGER) AS rank, day, netflow_eth,
         eth_inflow, eth_outflow, price_usd, daily_return, block_base_fee_gwei, block_tx_count, block_gas_used_ratio
  FROM ({LIQUIDITY_FEATURES_SQL})) WHERE rank <= {n}
"""


TOP_OUTFLOW_DAYS_SQL = top_days_sql(True)
TOP_INFLOW_DAYS_SQL = top_days_sql(False)

# Outflow and normal days by the interpolated 20th percentile of netflow.
NETFLOW_REGIMES_SQL = f"""
WITH a AS (SELECT day, netflow_eth FROM ({LIQUIDITY_FEATURES_SQL}) WHERE netflow_eth IS NOT NULL),
t AS (SELECT quantile_cont(netflow_eth, 0.2) AS threshold FROM a)
SELECT day, netflow_eth, threshold, CASE WHEN netflow_eth <= threshold THEN 'outflow' ELSE 'normal' END AS regime
FROM a, t
"""

# Row count, date range and non-null counts of the view.
LIQUIDITY_HEALTHCHECK_SQL = f"""
SELECT COUNT(*) AS n_rows, MIN(day) AS first_day, MAX(day) AS last_day,
  COUNT(eth_inflow) AS nn_eth_inflow, COUNT(eth_outflow) AS nn_eth_outflow, COUNT(netflow_eth) AS nn_netflow_eth,
  COUNT(price_usd) AS nn_price_usd, COUNT(daily_return) AS nn_daily_return, COUNT(block_tx_count) AS nn_block_tx_count,
  COUNT(block_base_fee_gwei) AS nn_block_base_fee_gwei, COUNT(block_gas_used_ratio) AS nn_block_gas_used_ratio
FROM ({LIQUIDITY_VIEW_SQL})
"""


def regime_means_sql(columns: dict[str, str]) -> str:
    means = ", ".join(f"AVG(CAST(a.{src} AS DOUBLE)) AS {out}" for out, src in columns.items())
    return f"""
SELECT r.regime, COUNT(*) AS n_days, {means}
FROM ({NETFLOW_REGIMES_SQL}) r JOIN ({LIQUIDITY_FEATURES_SQL}) a ON a.day = r.day GROUP BY r.regime
"""


REGIME_MEANS_SQL = regime_means_sql({"mean_base_fee_gwei": "block_base_fee_gwei", "mean_tx_count": "block_tx_count"})
REGIME_RETURNS_SQL = regime_means_sql({"mean_daily_return": "daily_return", "mean_next_day_return": "next_day_return"})

# Netflow against base fee and against transaction count.
SCATTER_PAIRS_SQL = f"""
WITH a AS ({LIQUIDITY_FEATURES_SQL})
SELECT 'block_base_fee_gwei' AS metric, day, netflow_eth AS x, block_base_fee_gwei AS y FROM a
WHERE netflow_eth IS NOT NULL AND block_base_fee_gwei IS NOT NULL
UNION ALL
SELECT 'block_tx_count', day, netflow_eth, CAST(block_tx_count AS DOUBLE) FROM a
WHERE netflow_eth IS NOT NULL AND block_tx_count IS NOT NULL
"""

# Netflow and price on one day axis with 'Mon dd' labels.
OVERLAY_SQL = f"""
SELECT day, strftime(day, '%b %d') AS label, netflow_eth, price_usd FROM ({LIQUIDITY_FEATURES_SQL})
"""

_DESCRIBED = ["eth_inflow", "eth_outflow", "netflow_eth", "block_tx_count", "block_base_fee_gwei",
              "block_gas_used_ratio", "daily_return"]

# Summary statistics per metric over the analysis days.
DESCRIBE_SQL = "\nUNION ALL\n".join(f"""
SELECT '{m}' AS metric, COUNT(v) AS n, AVG(v) AS mean, CASE WHEN COUNT(v) >= 2 THEN STDDEV_SAMP(v) END AS std,
       MIN(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75,
       MAX(v) AS max
FROM (SELECT CAST({m} AS DOUBLE) AS v FROM ({LIQUIDITY_FEATURES_SQL}))""" for m in _DESCRIBED)

_CORRELATED = ["daily_return", "next_day_return", "block_base_fee_gwei", "block_tx_count", "block_gas_used_ratio"]

# Pearson correlation of netflow with each metric over complete pairs.
CORRELATIONS_SQL = "\nUNION ALL\n".join(f"""
SELECT metric, c AS corr, round_even(c, 4) AS corr_4dp, n AS n_pairs FROM (
  SELECT '{m}' AS metric, regr_count(netflow_eth, CAST({m} AS DOUBLE)) AS n,
         CASE WHEN regr_count(netflow_eth, CAST({m} AS DOUBLE)) >= 2
               AND regr_sxx(netflow_eth, CAST({m} AS DOUBLE)) > 0 AND regr_syy(netflow_eth, CAST({m} AS DOUBLE)) > 0
              THEN corr(netflow_eth, CAST({m} AS DOUBLE)) END AS c
  FROM ({LIQUIDITY_FEATURES_SQL}))""" for m in _CORRELATED)

# Per day, the five pairs with the highest 7-day volatility.
VOLATILITY_LEADERS_SQL = f"""
SELECT day, rank, symbol, rolling_vol_7d FROM (
  SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY rolling_vol_7d DESC, symbol) AS INTEGER) AS rank,
         symbol, rolling_vol_7d
  FROM ({PRICE_DAILY_SQL}) WHERE rolling_vol_7d IS NOT NULL) WHERE rank <= 5
"""

# Span, missing days and longest gap of each pair's daily history.
PRICE_GAP_SQL = f"""
WITH p AS (SELECT symbol, day, price_usd, date_diff('day', lag(day) OVER (PARTITION BY symbol ORDER BY day), day) - 1 AS gap
           FROM ({PRICE_DAILY_SQL}))
SELECT symbol, MIN(day) AS first_day, MAX(day) AS last_day, COUNT(*) AS n_days,
       date_diff('day', MIN(day), MAX(day)) + 1 - COUNT(*) AS n_missing, CAST(coalesce(MAX(gap), 0) AS INTEGER) AS longest_gap,
       COUNT(*) FILTER (WHERE price_usd IS NULL) AS n_null_price
FROM p GROUP BY symbol
"""

# Correlation of each pair's daily return with the ether return on the same day.
SYMBOL_RETURN_CORRELATION_SQL = f"""
WITH p AS ({PRICE_DAILY_SQL}),
e AS (SELECT day, daily_return AS base FROM p WHERE symbol = 'ETHUSDT'),
o AS (SELECT symbol, day, daily_return FROM p WHERE symbol <> 'ETHUSDT'),
j AS (SELECT o.symbol, o.daily_return AS r, e.base FROM o JOIN e ON e.day = o.day
      WHERE o.daily_return IS NOT NULL AND e.base IS NOT NULL),
s AS (SELECT symbol, COUNT(*) AS n, regr_sxx(r, base) AS sxx, regr_syy(r, base) AS syy, corr(r, base) AS c
      FROM j GROUP BY symbol)
SELECT d.symbol, coalesce(s.n, 0) AS n_pairs, CASE WHEN s.n >= 3 AND s.sxx > 0 AND s.syy > 0 THEN s.c END AS corr
FROM (SELECT DISTINCT symbol FROM o) d LEFT JOIN s USING (symbol)
"""
