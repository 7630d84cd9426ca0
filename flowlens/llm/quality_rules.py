"""Quality rules learned from labelled documents, as an ordered list of threshold conditions.

Every document gets a few counts and shares (symbols, capitals, repeats and the
like).  Sequential covering then learns a decision list from the labelled ones:
grow a conjunction of thresholds that picks out bad documents, prune it on rows
held back for that, keep it if it is precise enough, set aside what it covers,
and go on with the rest.  The rules read as they are applied: a chain of Spark
``when`` conditions, the first that holds naming the reason for a rejection.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.corpus import SPACES, bind, read_table, words
from flowlens.session import checkpoint_root

SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# The shares that rules may test: one count over another, 0 where there is nothing to divide by.
SHARES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "chars_per_word": ("word_chars", "n_words"),
    "repeats_per_word": ("n_repeat_words", "n_words"),
    "duplicates_per_line": ("n_dup_lines", "n_lines"),
}


def share_columns() -> dict[str, Column]:
    return {name: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0)) for name, (part, whole) in SHARES.items()}


def _joined(hashes: Column, step: int) -> Column:
    """Hashes of runs twice as long, from those of runs of ``step`` words."""
    count = F.greatest(F.size(hashes) - step, F.lit(0))
    return F.zip_with(F.slice(hashes, 1, count), F.slice(hashes, step + 1, count), lambda a, b: F.xxhash64(a, b))


def _covered(hashes: Column) -> Column:
    """How many words lie in a run of ``WINDOW`` words whose hash occurs twice or more.

    Sorted, equal runs are neighbours; their starts, sorted again, tell how much
    of each run the next one does not cover as well.
    """
    runs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    starts = bind(runs, lambda r: F.sort_array(F.transform(
        F.filter(r, lambda x, k: (x["h"].eqNullSafe(F.get(r, k - 1)["h"])) | (x["h"].eqNullSafe(F.get(r, k + 1)["h"]))),
        lambda x: x["i"])))
    # least() skips the NULL that stands behind the last start
    gaps = bind(starts, lambda s: F.zip_with(s, F.slice(s, 2, F.size(s)), lambda a, b: F.least(F.lit(WINDOW), b - a)))
    return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the counts of each whole text; a NULL text counts as empty.

    Runs of eight words are compared by 64-bit hash, built up from single words
    by doubling.  Most texts repeat no run, which a count of distinct hashes
    tells; only the others take the way over sorted runs.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select("doc_id", text.alias("text"), words(text).alias("words"),
                        F.filter(F.split(text, "\n"), lambda line: F.length(F.trim(F.translate(line, SPACES, " "))) > 0).alias("lines"))
    hashed = split.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace("text", "[^!]+", "")).cast("long").alias("n_exclamations"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("runs"))
    for step in (1, 2, 4):
        hashed = hashed.withColumn("runs", _joined(F.col("runs"), step))
    return hashed.withColumn("n_repeat_words", F.when(
        F.size(F.array_distinct("runs")) == F.size("runs"), F.lit(0).cast("long")).otherwise(_covered(F.col("runs")))).drop("runs")


def base_failed() -> Column:
    """Too short, or mostly made of repeated passages; no label can save such a text."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    share: str
    above: bool
    threshold: float

    def holds(self) -> Column:
        value = F.col(self.share)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.share} {'>' if self.above else '<='} {self.threshold:.4g}"


def _all(rule: list[Condition]) -> Column:
    out = F.lit(True)
    for condition in rule:
        out = out & condition.holds()
    return F.coalesce(out, F.lit(False))


def _gain(before: tuple[int, int], after: tuple[int, int]) -> float:
    """Information gained about the bad rows that stay covered, in bits."""
    (bad0, good0), (bad, good) = before, after
    if not bad:
        return 0.0
    return bad * (math.log2(bad / (bad + good)) - math.log2(bad0 / (bad0 + good0)))


def _place(share: str, cuts: list[float]) -> Column:
    """How many of the cuts lie below the row's share."""
    return F.size(F.filter(F.array(*[F.lit(c) for c in cuts]), lambda c: c < F.col(share)))


def _strictest(best: tuple[float, Condition], cuts: list[float], counts: dict[int, tuple[int, int]], now: list[int]) -> Condition:
    """The threshold furthest into the bad rows' side that gains nearly as much as the best.

    It leaves room to good documents that are a little unlike the labelled ones.
    """
    gain, condition = best
    found, below = condition, [0, 0]
    for k, threshold in enumerate(cuts):
        below = [a + b for a, b in zip(below, counts.get(k, (0, 0)))]
        kept = [a - b for a, b in zip(now, below)] if condition.above else below
        if _gain(tuple(now), tuple(kept)) >= 0.97 * gain:
            found = Condition(condition.share, condition.above, threshold)
            if not condition.above:
                break
    return found


def _grow(rows: DataFrame, cuts: dict[str, list[float]], max_conditions: int) -> list[Condition]:
    """Add the threshold that gains most until no good row is covered or nothing is gained.

    One job per condition: each row falls between two neighbouring cuts of each
    share, and running sums over these few counts give every threshold's result.
    """
    rule: list[Condition] = []
    places = F.explode(F.array(*[F.struct(F.lit(name).alias("share"), _place(name, at).alias("place"))
                                 for name, at in cuts.items()]))
    while len(rule) < max_conditions:
        counts = (rows.where(_all(rule)).select("bad", places.alias("p")).groupBy("p.share", "p.place")
                  .agg(F.sum("bad"), F.sum(1 - F.col("bad"))).collect())
        by_share: dict[str, dict[int, tuple[int, int]]] = {name: {} for name in cuts}
        for share, place, bad, good in counts:
            by_share[share][place] = (bad, good)
        now = [sum(x) for x in zip(*next(iter(by_share.values())).values())] or [0, 0]
        if not now[0] or not now[1]:
            break
        best = (0.0, None)
        for share, at in cuts.items():
            below = [0, 0]
            for k, threshold in enumerate(at):
                below = [a + b for a, b in zip(below, by_share[share].get(k, (0, 0)))]
                for above, kept in ((False, below), (True, [a - b for a, b in zip(now, below)])):
                    best = max(best, (_gain(tuple(now), tuple(kept)), Condition(share, above, threshold)),
                               key=lambda x: x[0])
        if best[1] is None:
            break
        rule.append(_strictest(best, cuts[best[1].share], by_share[best[1].share], now))
    return rule


def _prune(rows: DataFrame, rule: list[Condition]) -> tuple[list[Condition], int, int]:
    """The shortest beginning of the rule that is most precise on rows it was not grown on, with its counts."""
    sums = [F.coalesce(F.sum(F.when(_all(rule[:k]), side)), F.lit(0))
            for k in range(1, len(rule) + 1) for side in (F.col("bad"), 1 - F.col("bad"))]
    found = tuple(rows.agg(*sums).first())
    results = [(found[2 * k], found[2 * k + 1]) for k in range(len(rule))]
    k = max(range(len(rule)), key=lambda k: ((results[k][0] + 1) / (sum(results[k]) + 2), -k))
    return rule[:k + 1], *results[k]


def learn_rules(statistics: DataFrame, labels: DataFrame, max_rules: int = 8, max_conditions: int = 3,
                min_precision: float = 0.95, min_covered: int = 5) -> list[list[Condition]]:
    """Rules that pick out documents labelled ``quality`` 0, most telling first.

    All labelled documents that pass the base rules take part; a third of them
    are held back for pruning.  A rule counts only if ``min_precision`` of the
    held-back rows that it covers are bad, so clean documents stay.  Without
    labels, or without bad documents among them, there are no rules.
    """
    known = labels.where(F.col("quality").isin(0, 1)).groupBy(F.col("doc_id").alias("of_doc")) \
        .agg((1 - F.min("quality")).alias("bad"))
    rows = (statistics.where(~base_failed()).join(known, F.col("doc_id") == F.col("of_doc"))
            .select("bad", (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("held_back"),
                    *[share.alias(name) for name, share in share_columns().items()]).checkpoint())
    fiftieths = [k / 50 for k in range(50)]
    at = rows.where("bad = 1").agg(*[F.percentile_approx(name, fiftieths, 1000) for name in SHARES]).first()
    if at[0] is None:
        return []
    cuts = {name: sorted(set(x)) for name, x in zip(SHARES, at)}
    # a threshold lies a little below the bad rows' own values, so that the lowest of them is still above it
    cuts = {name: sorted({round(0.98 * x, 6) for x in xs} | set(xs)) for name, xs in cuts.items()}
    rules: list[list[Condition]] = []
    while len(rules) < max_rules:
        rule = _grow(rows.where("not held_back"), cuts, max_conditions)
        if not rule:
            break
        rule, bad, good = _prune(rows.where("held_back"), rule)
        if bad < min_covered or bad < min_precision * (bad + good):
            break
        rules.append(rule)
        rows = rows.where(~_all(rule))
    return rules


def reason(rules: list[list[Condition]]) -> Column:
    """Why a document is rejected, by the first rule that holds; NULL if it is kept."""
    out = F.when(base_failed(), F.lit("too short or repetitive"))
    for rule in rules:
        out = out.when(_all(rule), F.lit(" and ".join(map(str, rule))))
    return out


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """docs(doc_id, text), labels(doc_id, quality) -> statistics, ``base_failed``, ``kept`` and ``reason``.

    A NULL or empty text has no words and is rejected.  Repeated rows are judged
    alike.
    """
    checkpoint_root(docs.sparkSession)
    statistics = text_statistics(docs).checkpoint()
    rules = learn_rules(statistics, labels)
    return (statistics.withColumns(share_columns())
            .withColumn("reason", reason(rules))
            .select(*statistics.columns, base_failed().alias("base_failed"), F.col("reason").isNull().alias("kept"), "reason"))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's statistics and whether the learned rules keep it."""
    judged = judge_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "reason")
