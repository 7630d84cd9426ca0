"""Scalar column expressions: addresses, wei amounts, hex quantities, labels.

Everything here is a native Spark expression, so it runs inside whole-stage
codegen; nothing is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exchange brand names searched for, in this order, inside lower-cased label
# names; the first one found is the label's exchange term.
EXCHANGE_TERMS = (
    "binance", "kraken", "coinbase", "okx", "kucoin", "bybit", "gate",
    "huobi", "htx", "bitfinex", "bitstamp", "gemini", "mexc",
)

WEI_PER_ETH = 10 ** 18
_WEI_DIGITS = 38


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_address(c) -> Column:
    """Lower-cased address text; a ``0X`` prefix becomes ``0x``. Nothing trimmed."""
    return F.lower(col(c))


def exchange_term(name, terms=EXCHANGE_TERMS) -> Column:
    """First term contained in the lower-cased name, or NULL (also for a NULL name)."""
    lowered = F.lower(col(name))
    return F.coalesce(*[F.when(F.instr(lowered, t) > 0, F.lit(t)) for t in terms])


def is_wei_text(c) -> Column:
    """True when the text is 1 to 38 ASCII digits, the only accepted wei form.

    Uses ``translate`` rather than a regex: it is exact about ASCII digits and
    has no end-of-line corner cases.
    """
    v = col(c)
    return (
        v.isNotNull()
        & (F.length(v) >= 1)
        & (F.length(v) <= _WEI_DIGITS)
        & (F.translate(v, "0123456789", "") == "")
    )


def wei_value(c) -> Column:
    """Exact wei amount as decimal(38,0); NULL unless the text is valid."""
    return F.when(is_wei_text(c), col(c).try_cast("decimal(38,0)"))


def wei_high(wei) -> Column:
    """Whole ether part of a wei amount (wei div 10^18), as decimal(38,0).

    Flow totals are summed as separate whole-ether and remainder parts, so the
    sums are exact, cannot overflow decimal(38,0) and do not depend on how the
    rows are partitioned.
    """
    # the remainder goes first: a quotient is rounded to six places, which would lift 0.9999999 to a whole ether
    return ((col(wei) - wei_low(wei)) / F.lit(WEI_PER_ETH).cast("decimal(38,0)")).cast("decimal(38,0)")


def wei_low(wei) -> Column:
    """Remainder of a wei amount below one ether (wei mod 10^18), as decimal(38,0)."""
    return F.pmod(col(wei), F.lit(WEI_PER_ETH).cast("decimal(38,0)")).cast("decimal(38,0)")


def eth_from_parts(high_sum, low_sum) -> Column:
    """Ether as double from summed whole-ether and remainder parts."""
    return col(high_sum).cast("double") + col(low_sum).cast("double") / F.lit(1e18)


def wei_to_eth(wei) -> Column:
    """One wei amount as ether, double."""
    return col(wei).cast("double") / F.lit(1e18)


def hex_quantity(c) -> Column:
    """Decode ``0x`` + 1 to 16 hex digits (either case) worth at most 2^63-1 to bigint.

    Anything else - other text, more digits, a larger value - gives NULL, so a
    caller can reject it. ``conv`` alone would accept junk and overflow.
    """
    v = col(c)
    ok = F.regexp_extract(v, "^0[xX][0-9a-fA-F]{1,16}", 0) == v
    return F.when(ok, F.conv(F.substring(v, 3, 16), 16, 10).try_cast("bigint"))


def day_of(ts) -> Column:
    """UTC day of a timestamp (the session zone is UTC)."""
    return F.to_date(col(ts))


def hour_of(ts) -> Column:
    return F.date_trunc("hour", col(ts))


def week_start(day) -> Column:
    """Monday of the week holding the day."""
    return F.to_date(F.date_trunc("week", col(day)))


def nan_to_null(c) -> Column:
    v = col(c)
    return F.when(~F.isnan(v), v)
