"""Decoding of landed JSON payloads: block responses, candle pages, query answers.

Bodies are parsed with ``from_json`` against declared schemas.  A field
declared as a string keeps the raw JSON text of whatever it holds, which lets
a job tell an object from a string, a null or a missing key before parsing
the object itself.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.functions.columns import col

BLOCK_ENVELOPE = T.StructType([
    T.StructField("result", T.StringType()),
    T.StructField("error", T.StringType()),
])

BLOCK_RESULT = T.StructType([
    T.StructField("number", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("hash", T.StringType()),
    T.StructField("gasUsed", T.StringType()),
    T.StructField("gasLimit", T.StringType()),
    T.StructField("baseFeePerGas", T.StringType()),
    # hashes, or whole transaction objects kept as raw JSON text: only the length is used
    T.StructField("transactions", T.ArrayType(T.StringType())),
])

CANDLES = T.ArrayType(T.ArrayType(T.StringType()))

QUERY_ANSWER = T.StructType([
    T.StructField("result", T.StructType([
        T.StructField("rows", T.ArrayType(T.MapType(T.StringType(), T.StringType()))),
        T.StructField("metadata", T.StructType([
            T.StructField("column_names", T.ArrayType(T.StringType())),
        ])),
    ])),
])


def is_json_object(body) -> Column:
    """True when the text is one well-formed JSON object (cut-off text is not)."""
    return F.json_object_keys(col(body)).isNotNull()


def python_repr_to_json(body) -> Column:
    """Turn a Python dict repr (single quotes, True/False/None) into JSON text.

    Spark's JSON reader already accepts single quotes; only the three literals
    need rewriting, and only where they stand as values.
    """
    b = col(body)
    for word, lit in (("True", "true"), ("False", "false"), ("None", "null")):
        b = F.regexp_replace(b, rf"([:\[,]\s*){word}(?=\s*[,}}\]])", f"$1{lit}")
    return b
