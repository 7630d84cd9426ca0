"""Training sequences of fixed length, packed from tokenized documents with hardly any room left.

Documents are cut only where they are longer than a sequence.  Best fit puts the
pieces into sequences, and a local search exchanges pieces between those that are
not full until some are empty.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.bins import pack
from flowlens.llm.corpus import read_table
from flowlens.llm.tokens import word_tokenizer
from flowlens.session import checkpoint_root

CAPACITY = 4096
END_OF_DOCUMENT = 1
_GROUP = 1 << 16            # pieces packed by one task: some 10,000 sequences, of which one or two stay underfull
_MOST_CHARACTERS = 1 << 20  # text encoded at once; one document may have more


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end: int = END_OF_DOCUMENT) -> DataFrame:
    """docs(doc_id, text) -> (doc_id, piece, start, length, ids): every text's token ids and ``end``, cut at multiples of ``capacity``.

    ``ids`` are unsigned 32-bit numbers, lowest byte first.  A NULL or empty text
    has the one id ``end``.  Repeated rows are documents of their own.
    """
    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_tokenizer(tokenizer)
        for batch in batches:
            size = batch["text"].str.len().fillna(0).cumsum() // _MOST_CHARACTERS
            for _, docs in batch.groupby(size):
                rows = []
                for doc_id, ids in zip(docs["doc_id"], encoder.encode(docs["text"].tolist())):
                    ids = np.append(ids, np.uint32(end)).astype("<u4")
                    rows += [(doc_id, start // capacity, start, min(capacity, len(ids) - start), ids[start:start + capacity].tobytes())
                             for start in range(0, len(ids), capacity)]
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])

    # doc_id travels as text: pandas would round large numbers in a column that has a NULL
    return (docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
            .mapInPandas(pieces, "doc_id string, piece int, start long, length long, ids binary").withColumn("doc_id", F.col("doc_id").cast("long")))


def place(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of ``length`` 1 to ``capacity``, filling as few sequences as possible.

    Only lengths are shuffled for the search: random groups of about 65,000
    pieces, each packed by one task.
    """
    spark = pieces.sparkSession
    checkpoint_root(spark)
    rows = pieces.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    groups = rows.count() // _GROUP + 1

    def packed(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("_row", ignore_index=True)
        bins = pack(group["length"].tolist(), capacity)
        order = np.concatenate([np.array(b) for b in bins])
        numbers = np.repeat(np.arange(len(bins)), [len(b) for b in bins])
        found = pd.DataFrame({"_of": group["_row"].to_numpy()[order], "sequence_id": numbers + (int(group["_group"][0]) << 32),
                              "length": group["length"].to_numpy()[order]})
        found["offset"] = found.groupby("sequence_id")["length"].cumsum() - found["length"]
        return found[["_of", "sequence_id", "offset"]]

    placed = (rows.select("_row", "length", F.pmod(F.xxhash64("_row"), F.lit(groups)).alias("_group"))
              .groupBy("_group").applyInPandas(packed, "_of long, sequence_id long, offset long"))
    return rows.join(placed, F.col("_row") == F.col("_of")).drop("_row", "_of")


def sequences(placed: DataFrame) -> DataFrame:
    """placed(sequence_id, offset, ids) -> (sequence_id, ids): the packed sequences, ready for training."""
    in_order = F.sort_array(F.collect_list(F.struct("offset", F.hex("ids").alias("ids"))))
    return placed.groupBy("sequence_id").agg(F.unhex(F.array_join(in_order["ids"], "")).alias("ids"))


def document_sequences(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of every document stands in the packed sequences, with a checksum of its ids.

    ``tokenizer`` is a tokenizer file; by default the lower-casing one of the folder in TOKENIZER_DIR.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(read_table(spark, data_dir, "documents"), path)
    return place(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
