"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's fingerprint has 64 bits, each the majority of that bit over the
hashes of its shingles.  Documents whose fingerprints differ in at most
``radius`` bits are linked, and linked documents form components.

Finding all such pairs needs no luck.  Every bit position gets a non-zero vector of
``radius + 1`` binary digits, and every non-zero vector v makes one table, which
keeps the positions whose vector has an odd number of digits in common with v.
For any ``radius`` positions there is a v that is even with all of them, so two
fingerprints that differ only there agree on all bits that this table keeps.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.corpus import read_table
from flowlens.operators.graph import connected_components
from flowlens.operators.joins import look_up
from flowlens.session import checkpoint_root

HASH_SEED = 42
_CHUNK = 1 << 16
_MAX_LOOKUP_ROWS = 500_000      # fingerprints that are broadcast; more are joined by a shuffle


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text as a signed 64-bit number; 0 if it has no word.

    ASCII letters are lower-cased and ASCII white space separates words, which
    is what ``bytes.lower`` and ``bytes.split`` do.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        words, shingle = [b" ".join(words)], 1
    shingles = map(b" ".join, zip(*[islice(words, k, None) for k in range(shingle)]))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    count, ones = 0, np.zeros(64, dtype=np.int64)
    while len(chunk := np.fromiter(islice(hashes, _CHUNK), dtype="<u8")):
        count += len(chunk)
        bits = np.unpackbits(chunk.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def covering_masks(radius: int) -> list[int]:
    """The bits that each table keeps, as signed 64-bit numbers: 2^(radius+1) - 1 of them."""
    vectors = (1 << (radius + 1)) - 1
    masks = []
    for v in range(1, vectors + 1):
        kept = sum(1 << bit for bit in range(64) if ((1 + bit % vectors) & v).bit_count() % 2)
        masks.append(kept - (1 << 64) if kept >> 63 else kept)
    return masks


def _bits(positions) -> list[int]:
    return [-(1 << 63) if p == 63 else 1 << p for p in positions]


def fingerprint_links(prints: DataFrame, radius: int = 2) -> DataFrame:
    """prints(print), distinct -> links (a, b) whose components are those of all pairs within ``radius`` bits.

    A fingerprint that shares no table's kept bits with another is done.  Of the
    others, each is listed under itself and under its neighbours at half the
    radius, changed only in bits that a shared table leaves open.  Two
    fingerprints within the radius meet at such a neighbour, and those that meet
    are within the radius, so linking each to the smallest one there is exact.
    At most 65 fingerprints can meet at one neighbour (for a radius of 2), so
    no group is large, and no pair of a table's group is ever formed.  For a
    radius of 1 only one end moves, so a group counts only if the fingerprint at
    which the others meet is itself there.
    """
    if radius not in (1, 2):
        raise ValueError("the radius must be 1 or 2 bits")
    masks = F.array(*[F.lit(m).cast("long") for m in covering_masks(radius)])
    filed = prints.select("print", F.posexplode(masks).alias("table", "mask")) \
        .withColumn("kept", F.col("print").bitwiseAND(F.col("mask")))
    shared = (filed.groupBy("table", "kept").agg(F.min("print").alias("low"), F.max("print").alias("high"))
              .where("low != high").select(F.col("table").alias("table_s"), F.col("kept").alias("kept_s")))
    open_bits = (filed.join(shared, (F.col("table") == F.col("table_s")) & (F.col("kept") == F.col("kept_s")))
                 .groupBy("print").agg(F.bit_or(F.bitwise_not("mask")).alias("open")))
    each_bit = F.array(*[F.lit(b).cast("long") for b in [0, *_bits(range(64))]])
    listed = open_bits.select("print", F.explode(F.filter(
        each_bit, lambda bit: bit.bitwiseAND(F.col("open")) == bit)).alias("bit")) \
        .select("print", F.col("print").bitwiseXOR(F.col("bit")).alias("meets"))
    met = listed.groupBy("meets").agg(F.collect_list("print").alias("prints")).where(F.size("prints") > 1)
    if radius == 1:
        met = met.where(F.array_contains("prints", F.col("meets")))
    return (met.select(F.array_min("prints").alias("a"), F.explode("prints").alias("b")).where("a != b"))


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """docs(doc_id, text) -> (doc_id, fingerprint, component_id), one row per document.

    ``component_id`` is the smallest doc_id that can be reached over links,
    itself included.  Documents without words have fingerprint zero and are
    linked like any other.  Equal fingerprints are merged before the search, so
    any number of copies costs one search.  A row without an id gets the
    component of its text like any other.
    """
    checkpoint_root(docs.sparkSession)

    def prints(batches):
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "print": [fingerprint(t, shingle) for t in batch["text"]]})

    # ids travel as text: pandas would round large numbers in a column that has a NULL
    printed = (docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(prints, "doc_id string, print long")
               .withColumn("doc_id", F.col("doc_id").cast("long")).checkpoint())
    distinct = printed.groupBy("print").agg(F.min("doc_id").alias("first_doc"))
    components = connected_components(fingerprint_links(distinct.select("print"), radius), "a", "b")
    grouped = distinct.join(components.select(F.col("vertex").alias("print"), "component"), "print", "left") \
        .withColumn("component", F.coalesce("component", "print")).checkpoint()
    smallest = grouped.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    members = grouped.join(smallest, "component").select("print", "component_id").checkpoint()
    return look_up(printed, "print", members, "print", F.col("component_id"), "component_id", max_rows=_MAX_LOOKUP_ROWS).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate component."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
