"""Document quality by regularised quadratic discriminant analysis.

Each text is described by a few transformed statistics.  Good and bad documents
get a normal distribution each, whose covariance is shrunk towards its own
diagonal, and a document's score is the probability of "good" that follows from
the difference of the two log densities.  The sums behind means and covariances
are gathered by Spark over all labelled rows; the Cholesky factors made from
them are a few numbers, computed once and sent with the scoring function.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log, log1p, sqrt
from string import ascii_uppercase, digits

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.corpus import read_table
from flowlens.session import checkpoint_root


# Every text is measured as if so many more ordinary words stood in it: a text of
# a few words says little about itself, so its statistics stay near the usual.
_USUAL_WORDS, _USUAL_WORD_BYTES = 20, 5


def text_features(text: str | None) -> list[float]:
    """Statistics of a whole text, transformed to be closer to normal; an empty text has the usual ones.

    The last one compares the logarithms of distinct words and words, a ratio
    that hardly depends on the length.
    """
    data = (text or "").encode()
    words = data.split()
    count, size = len(words) + _USUAL_WORDS, sum(map(len, words)) + _USUAL_WORDS * _USUAL_WORD_BYTES

    def share(chars: bytes) -> float:
        return (len(data) - len(data.translate(None, chars))) / size

    return [log1p(20 * share(b"#*$%&|<>=~^_{}[]\\")), log1p(20 * share(b"!?")), sqrt(share(ascii_uppercase.encode())),
            sqrt(share(digits.encode())), log(size / count), log(len(set(words)) + _USUAL_WORDS) / log(count)]


@dataclass(frozen=True)
class Discriminant:
    means: np.ndarray       # class x feature
    factors: np.ndarray     # class x feature x feature: inverses of the covariances' Cholesky factors
    offsets: np.ndarray     # class: log prior less half the covariance's log determinant

    def good(self, features: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        logs = [self.offsets[c] - 0.5 * np.square((features - self.means[c]) @ self.factors[c].T).sum(axis=1) for c in (0, 1)]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


def fit_discriminant(described: DataFrame, shrinkage: float = 0.1) -> Discriminant | None:
    """described(features, quality) -> the model, or None unless both classes have rows.

    Counts, sums and products are added up by Spark, one row per class.  A
    covariance keeps its diagonal; its other entries shrink by ``shrinkage``, and
    a small part of the variance over all rows is added so that a statistic
    which never varies in a class stays usable.
    """
    width = len(described.select("features").first()[0]) if not described.isEmpty() else 0
    x = [F.get("features", F.lit(i)) for i in range(width)]
    sums = described.where(F.col("quality").isin(0, 1)).groupBy("quality").agg(
        F.count(F.lit(1)), *[F.sum(a) for a in x], *[F.sum(x[i] * x[j]) for i in range(width) for j in range(i + 1)])
    found = {row[0]: np.array(row[1:], dtype=float) for row in sums.collect()}
    if len(found) < 2:
        return None
    lower = np.tril_indices(width)
    moments = []
    for c in (0, 1):
        n, mean, products = found[c][0], found[c][1:width + 1] / found[c][0], np.zeros((width, width))
        products[lower] = found[c][width + 1:] / n
        products = products + np.tril(products, -1).T
        moments.append((n, mean, products - np.outer(mean, mean)))
    total = sum(m[0] for m in moments)
    spread = sum(m[0] * np.diag(m[2]) for m in moments) / total + 1e-6
    factors, offsets = [], []
    for n, _, covariance in moments:
        own = np.diag(np.diag(covariance))
        shrunk = (1 - shrinkage) * covariance + shrinkage * own + np.diag(0.02 * spread)
        factor = np.linalg.cholesky(shrunk)
        factors.append(np.linalg.inv(factor))
        offsets.append(np.log(n / total) - np.log(np.diag(factor)).sum())
    return Discriminant(np.array([m[1] for m in moments]), np.array(factors), np.array(offsets))


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """docs(doc_id, text), labels(doc_id, quality) -> (doc_id, held_out, score, predicted).

    A fifth of the documents, by a checksum of their id, is held out: their
    labels are never learned from.  Every document gets a score, NULL and empty
    texts included.  Without labels of both classes every score is 0.5.
    """
    checkpoint_root(docs.sparkSession)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0

    def features(batches):
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "held_out": batch["held_out"],
                                "features": [text_features(text) for text in batch["text"]]})

    described = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text") \
        .mapInPandas(features, "doc_id long, held_out boolean, features array<double>").checkpoint()
    known = labels.select(F.col("doc_id").alias("of_doc"), "quality")
    model = fit_discriminant(described.where("not held_out").join(known, F.col("doc_id") == F.col("of_doc")))

    def scored(batches):
        for batch in batches:
            features = np.array(batch["features"].tolist(), dtype=float).reshape(len(batch), -1)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "held_out": batch["held_out"],
                                "score": model.good(features) if model else 0.5})

    return (described.mapInPandas(scored, "doc_id long, held_out boolean, score double")
            .withColumn("predicted", F.when(F.col("score") >= threshold, 1).otherwise(0)))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score."""
    return score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
