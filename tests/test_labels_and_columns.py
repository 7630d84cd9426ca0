"""Exchange label matching, address sets and the scalar column expressions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from flowlens.functions.columns import exchange_term, hex_quantity, is_wei_text, wei_value
from flowlens.operators import labels as L
from tests.rows import UTC, label, labels_df


def test_label_terms_match_substrings_only_after_unicode_lowercasing(spark):
    # made-up label names for the test
    names = ["BINANCE 7", "Stargate", "Alice", None, "KUCOİN 4", "Ｂinance", "Coin​base",
             "bit​finex", "Delegate Vault", "Kraken: Hot Wallet"]
    rows = [label(f"0x{i:040x}", n) for i, n in enumerate(names)]
    out = {r["name"]: r["matched_term"] for r in L.exchange_labels(labels_df(spark, rows)).collect()}
    assert out == {"BINANCE 7": "binance", "Stargate": "gate", "Delegate Vault": "gate",
                   "Kraken: Hot Wallet": "kraken"}


def test_first_term_in_list_order_wins(spark):
    df = spark.createDataFrame([("gate to binance",), ("mexc okx",)], "name string")
    got = [r[0] for r in df.select(exchange_term("name")).collect()]
    assert got == ["binance", "okx"]


def test_exchange_set_drops_null_and_keeps_leading_space(spark):
    rows = [label(None, "Binance 1"), label(" 0xAB", "Binance 2"), label("0xAB", "Kraken 1"),
            label("0xab", "Alice"), label("0xAB", "Kraken 1")]
    got = sorted(r["address"] for r in L.exchange_address_set(labels_df(spark, rows)).collect())
    assert got == [" 0xab", "0xab"]


def test_label_conflicts_and_brand_choice(spark):
    rows = [label("0xA", "Gate.io 1"), label("0xa", "MEXC hot"), label("0xB", "Binance"),
            label("0xb", "wallet"), label("0xC", "Kraken"), label("0xc", "Kraken")]
    got = {r["address"]: (r["terms"], r["has_non_exchange"], r["n_labels"])
           for r in L.label_conflicts(labels_df(spark, rows)).collect()}
    assert got == {"0xa": (["gate", "mexc"], False, 2), "0xb": (["binance"], True, 2)}
    brands = {r["address"]: r["exchange"] for r in L.address_exchange(labels_df(spark, rows)).collect()}
    assert brands == {"0xa": "gate", "0xb": "binance", "0xc": "kraken"}


def test_latest_label_takes_greatest_time_then_smallest_name(spark):
    t1, t2 = dt.datetime(2024, 1, 1, tzinfo=UTC), dt.datetime(2024, 6, 1, tzinfo=UTC)
    rows = [label("0xA", "b", created_at=t1, updated_at=t2), label("0xa", "a", created_at=t2),
            label("0xa", None, created_at=t2), label("0xB", "old", created_at=t1)]
    got = {r["address"]: r["name"] for r in L.latest_label(labels_df(spark, rows)).collect()}
    assert got == {"0xa": "a", "0xb": "old"}


def test_wei_text_accepts_only_1_to_38_ascii_digits(spark):
    # made-up malformed amounts, as they appear in landed traces
    texts = ["1", "10000000000000000000", "9" * 38, "9" * 39, "", " 12", "12 ", "1.5", "-1", "1e18",
             "0x10", "NaN", "١٢", "12\n", None]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [(r[0], r[1]) for r in df.select(is_wei_text("v"), wei_value("v")).collect()]
    assert [g[0] for g in got] == [True, True, True] + [False] * 12
    assert got[1][1] == Decimal(10 ** 19)
    assert all(g[1] is None for g in got[3:])


def test_hex_quantity_validates_before_decoding(spark):
    texts = ["0x1a", "0X1A", "0xZZ", "0x" + "1" * 17, "0x7fffffffffffffff", "0x8000000000000000", "1a", "0x",
             None, "0x1a\n"]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(hex_quantity("v")).collect()]
    assert got == [26, 26, None, None, 2 ** 63 - 1, None, None, None, None, None]


def test_nan_close_is_null(spark):
    from flowlens.functions.columns import nan_to_null
    df = spark.createDataFrame([("1.5",), ("x",), ("NaN",)], "v string")
    got = [r[0] for r in df.select(nan_to_null(F.col("v").try_cast("double"))).collect()]
    assert got == [1.5, None, None]
