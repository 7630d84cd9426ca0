"""Remove passages that an earlier document already has, byte for byte, by suffix arrays.

A byte goes if a string of ``LENGTH`` bytes covers it that also starts in a
document with a smaller doc_id.  Comparing all documents with each other would
not scale, so equal strings are first brought together:

* Every string of LENGTH bytes has an anchor, the smallest hash of the shorter
  strings in it.  Equal strings have equal anchors, and neighbouring strings
  mostly share theirs, so a text has few anchors.
* Anchors of a single document are done with.  For the others, the stretches of
  text around them are dealt out by anchor.
* Each task sorts its stretches shard by shard with a suffix array; common
  prefixes of LENGTH bytes show the equal strings and the first document of
  each.  An anchor that goes on in the next shard is merged by binary search in
  the sorted strings seen so far.
* A phrase that stands in very many documents would give one task too much to
  hold.  A sample of the documents shows such common anchors beforehand, and the
  strings around them are grouped one by one instead.  The sample only decides
  how a string is compared, never whether.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.llm.corpus import read_table
from flowlens.llm.suffixes import common_prefixes, suffix_order
from flowlens.session import checkpoint_root

LENGTH = 50
_GRAM = 16                      # bytes per hashed string inside a string of LENGTH bytes
_PER_STRING = LENGTH - _GRAM + 1
_STEP = 1 << 17                 # bytes looked at in one go
_SAMPLE = 64                    # one document in so many is searched for common anchors
_COMMON = 512                   # places in the sample that make an anchor common: about 32,000 in all, or 70 MB of strings
_MIX, _MIX2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _strings(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column and the offsets of its values in them, without a copy."""
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8), offsets


def _anchors(data: np.ndarray) -> np.ndarray:
    """The anchor of the string of LENGTH bytes at each position that has one."""
    n = len(data) - _GRAM + 1
    wide = data.astype(np.uint64)
    for shift in (1, 2, 4):
        wide = wide[:-shift] | (wide[shift:] << np.uint64(8 * shift))
    least = wide[:n] * _MIX
    for k in range(8, _GRAM, 8):
        least = (least ^ (least >> np.uint64(29))) * _MIX2 + wide[k:n + k] * _MIX
    least = (least ^ (least >> np.uint64(32))) * _MIX2
    least ^= least >> np.uint64(29)
    width = 1
    while width < _PER_STRING:
        step = min(width, _PER_STRING - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return least >> np.uint64(16)


def _runs(data: np.ndarray, offsets: np.ndarray):
    """Runs of neighbouring strings with one anchor, step by step: anchors, texts, starts in the text, counts."""
    for low in range(int(offsets[0]), int(offsets[-1]) - LENGTH + 1, _STEP):
        anchors = _anchors(data[low:min(low + _STEP + LENGTH - 1, int(offsets[-1]))])
        valid = np.ones(len(anchors), dtype=bool)
        first, last = np.searchsorted(offsets, [low, low + len(anchors) + LENGTH])
        for end in offsets[first:last] - low:       # strings that would run into the next text
            valid[max(end - LENGTH + 1, 0):max(end, 0)] = False
        changes = np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (valid[1:] != valid[:-1])])
        runs = np.nonzero(changes)[0]
        counts = np.diff(np.append(runs, len(anchors)))
        runs, counts = runs[valid[runs]], counts[valid[runs]]
        text = np.searchsorted(offsets, low + runs, side="right") - 1
        yield anchors[runs].astype(np.int64), text, low + runs - offsets[text], counts


def _anchor_places(batches):
    """(anchor, places, low, high): how often an anchor comes in a part of the texts, and the range of its doc_ids."""
    for batch in batches:
        if not len(batch):
            continue
        ids = batch.column("doc_id").to_numpy()
        for anchors, text, _, _ in _runs(*_strings(batch.column("text"))):
            order = np.lexsort((ids[text], anchors))
            anchors, docs = anchors[order], ids[text[order]]
            ends = np.nonzero(np.append(anchors[1:] != anchors[:-1], [True] * (len(anchors) > 0)))[0]
            begins = np.concatenate([[0], ends[:-1] + 1])[:len(ends)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (anchors[ends], ends - begins + 1, docs[begins], docs[ends])],
                                             names=["anchor", "places", "low", "high"])


def common_anchors(texts: DataFrame) -> np.ndarray:
    """The anchors, sorted, that come too often in texts(doc_id, text) for one task to hold all strings around them."""
    sample = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(_SAMPLE)) == 0)
    found = (sample.mapInArrow(_anchor_places, "anchor long, places long, low long, high long").groupBy("anchor")
             .agg(F.sum("places").alias("places"), F.min("low").alias("low"), F.max("high").alias("high"))
             .where((F.col("places") >= _COMMON) & (F.col("low") < F.col("high"))).select("anchor").collect())
    return np.sort(np.array([r["anchor"] for r in found], dtype=np.int64))


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in ``known``, which is sorted."""
    if not len(known):
        return np.zeros(len(values), dtype=bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _common_strings(batches, common: np.ndarray):
    """(string, doc_id, start) of each string whose anchor is common."""
    for batch in batches:
        if not len(batch):
            continue
        ids = batch.column("doc_id").to_numpy()
        data, offsets = _strings(batch.column("text"))
        for anchors, text, starts, counts in _runs(data, offsets):
            found = _among(anchors, common)
            text, starts, counts = text[found], starts[found], counts[found]
            owner = np.repeat(text, counts)
            starts = np.arange(len(owner)) + np.repeat(starts - (np.cumsum(counts) - counts), counts)
            strings, ends = _gather(data, offsets[owner] + starts, np.full(len(owner), LENGTH))
            yield pa.RecordBatch.from_arrays([
                pa.Array.from_buffers(pa.binary(), len(owner), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(strings)]),
                pa.array(ids[owner]), pa.array(starts.astype(np.int32)),
            ], names=["string", "doc_id", "start"])


def _text_anchors(batches, common: np.ndarray):
    """(anchor, doc_id) of all strings of the texts but those with common anchors; one that comes again soon is left out."""
    for batch in batches:
        if not len(batch):
            continue
        ids = batch.column("doc_id").to_numpy()
        for anchors, text, _, _ in _runs(*_strings(batch.column("text"))):
            order = np.lexsort((anchors, text))
            anchors, text = anchors[order], text[order]
            new = np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])])[:len(text)]
            new &= ~_among(anchors, common)
            yield pa.RecordBatch.from_arrays([pa.array(anchors[new]), pa.array(ids[text[new]])], names=["anchor", "doc_id"])


def _gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches of ``data`` one after another, and their offsets."""
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)], offsets


def _stretches(batches):
    """(anchor, doc_id, start, stretch) for each run whose anchor is in the text's ``shared``: all bytes of its strings."""
    for batch in batches:
        if not len(batch):
            continue
        ids, shared = batch.column("doc_id").to_numpy(), batch.column("shared")
        data, offsets = _strings(batch.column("text"))
        # anchors are spread evenly, so one with its text's number mixed in tells both apart
        owner = np.repeat(np.arange(len(batch)), shared.value_lengths().to_numpy())
        wanted = np.sort(shared.flatten().to_numpy() ^ (owner << 48))
        for anchors, text, starts, counts in _runs(data, offsets):
            key = anchors ^ (text << 48)
            found = wanted[np.minimum(np.searchsorted(wanted, key), len(wanted) - 1)] == key
            anchors, text, starts, counts = anchors[found], text[found], starts[found], counts[found]
            stretches, ends = _gather(data, offsets[text] + starts, counts + LENGTH - 1)
            yield pa.RecordBatch.from_arrays([
                pa.array(anchors), pa.array(ids[text]), pa.array(starts.astype(np.int32)),
                pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(stretches)]),
            ], names=["anchor", "doc_id", "start", "stretch"])


def _string_table(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The strings at ``positions`` as sortable values; a closing 1 keeps zero bytes at their ends."""
    table = np.ones((len(positions), LENGTH + 1), dtype=np.uint8)
    table[:, :LENGTH] = data[positions[:, None] + np.arange(LENGTH)]
    return table.reshape(-1).view(f"S{LENGTH + 1}")


def _first_documents(data: np.ndarray, offsets: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each position, the smallest doc_id with the same string; where no string starts, the largest number."""
    order, rank = suffix_order(data)
    shared = common_prefixes(data, order, rank, offsets[:-1], LENGTH)
    holder = np.repeat(docs, np.diff(offsets))
    for k in range(1, LENGTH):
        holder[offsets[1:] - k] = np.iinfo(np.int64).max
    begins = np.nonzero(shared < LENGTH)[0]
    least = np.minimum.reduceat(holder[order], begins)
    first = np.empty(len(data), dtype=np.int64)
    first[order] = np.repeat(least, np.diff(np.append(begins, len(data))))
    return np.where(holder == np.iinfo(np.int64).max, holder, first)


def _repeats(batches):
    """Stretches sorted by anchor and doc_id -> (doc_id, start, end) of bytes that an earlier document has."""
    seen_anchor, seen, seen_docs = None, np.zeros(0, dtype=f"S{LENGTH + 1}"), np.zeros(0, dtype=np.int64)
    for batch in batches:
        if not len(batch):
            continue
        anchors, docs, starts, digests = (batch.column(c).to_numpy() for c in ("anchor", "doc_id", "start", "digest"))
        data, offsets = _strings(batch.column("stretch"))
        lengths = np.diff(offsets)
        # equal stretches: all but those of the first document go as a whole
        _, firsts, variant = np.unique(anchors * np.int64(0x1E3779B97F4A7C15) ^ digests, return_index=True, return_inverse=True)
        whole = docs > docs[firsts[variant]]
        out = [(docs[whole], starts[whole].astype(np.int64), starts[whole] + lengths[whole])]
        # different stretches around one anchor may still share strings
        firsts = np.sort(firsts)
        own = anchors[firsts]
        several = np.concatenate([own[1:] == own[:-1], [False]]) | np.concatenate([[False], own[1:] == own[:-1]])
        goes_on = anchors[-1]
        compared = firsts[several | (own == seen_anchor) | (own == goes_on)]
        text, ends = _gather(data, offsets[compared], lengths[compared])
        first = _first_documents(text, ends, docs[compared])
        holder, anchor = np.repeat(docs[compared], np.diff(ends)), np.repeat(anchors[compared], np.diff(ends))
        has_string = first < np.iinfo(np.int64).max
        again = np.nonzero(has_string & (anchor == seen_anchor))[0] if len(seen) else np.zeros(0, dtype=np.int64)
        if len(again):
            strings = _string_table(text, again)
            place = np.minimum(np.searchsorted(seen, strings), len(seen) - 1)
            known = seen[place] == strings
            first[again[known]] = np.minimum(first[again[known]], seen_docs[place[known]])
        repeated = has_string & (first < holder)
        # neighbouring strings of one stretch make one span
        at = np.nonzero(repeated)[0]
        stretch = np.searchsorted(ends, at, side="right") - 1
        breaks = np.concatenate([[True], (at[1:] != at[:-1] + 1) | (stretch[1:] != stretch[:-1])]) if len(at) else np.zeros(0, bool)
        begin, last = at[breaks], at[np.append(breaks[1:], True)] if len(at) else at
        # a span holds wherever its document has that stretch
        stretch = stretch[breaks]
        places = np.nonzero(~whole)[0]
        places = places[np.argsort(variant[places], kind="stable")]
        held = np.bincount(variant[places], minlength=len(firsts))
        which = variant[compared[stretch]]
        times = held[which]
        span = np.repeat(np.arange(len(which)), times)
        row = places[np.arange(len(span)) + np.repeat((np.cumsum(held) - held)[which] - (np.cumsum(times) - times), times)]
        shift = starts[row] - ends[stretch[span]]
        out.append((docs[row], begin[span] + shift, last[span] + shift + LENGTH))
        # the last anchor may go on in the next batch
        keep = np.nonzero(has_string & (anchor == goes_on))[0]
        strings, held = _string_table(text, keep), first[keep]
        if seen_anchor == goes_on:
            strings, held = np.concatenate([seen, strings]), np.concatenate([seen_docs, held])
        order = np.lexsort((held, strings))
        new = np.concatenate([[True], strings[order][1:] != strings[order][:-1]]) if len(order) else np.zeros(0, bool)
        seen_anchor, seen, seen_docs = goes_on, strings[order][new], held[order][new]
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(t)) for c, t in zip(
            zip(*out), (np.int64, np.int32, np.int32))], names=["doc_id", "start", "end"])


def _merged(batches):
    """(doc_id, starts, ends), each document's spans sorted by start -> the same without overlaps."""
    for batch in batches:
        if not len(batch):
            continue
        starts, ends = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("start", "end"))
        doc = np.repeat(np.arange(len(batch)), batch.column("start").value_lengths().to_numpy())
        reach = np.maximum.accumulate((doc << 32) + ends)
        begins = np.concatenate([[True], (doc[1:] << 32) + starts[1:] > reach[:-1]])
        lasts = np.append(begins[1:], True)
        offsets = np.concatenate([[0], np.cumsum(np.bincount(doc[begins], minlength=len(batch)))]).astype(np.int32)
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(starts[begins].astype(np.int32))),
            pa.ListArray.from_arrays(pa.array(offsets), pa.array((reach[lasts] & 0xFFFFFFFF).astype(np.int32))),
        ], names=["doc_id", "start", "end"])


def _of(docs: DataFrame, other: DataFrame, how: str) -> DataFrame:
    """docs with the columns of ``other``, one row per doc_id.

    Always a merge join on doc_id, so that all joins with the texts deal them out
    alike, and Spark shuffles them once.
    """
    other = other.withColumnRenamed("doc_id", "_of")
    return docs.join(other.hint("merge"), F.col("doc_id") == F.col("_of"), how).drop("_of")


def later_copies(docs: DataFrame) -> DataFrame:
    """(doc_id, size) of the texts that a document with a smaller doc_id has as a whole, if they are long enough."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    digests = docs.where(F.octet_length("text") >= LENGTH).select("doc_id", F.sha1(text).alias("digest"), F.octet_length("text").alias("size"))
    firsts = (digests.groupBy(F.col("digest").alias("of_digest")).agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
              .where("low < high").select("of_digest", "low"))
    return (digests.join(firsts, F.col("digest") == F.col("of_digest")).where("doc_id > low")
            .groupBy("doc_id").agg(F.max("size").alias("size")))


def _merged_by(spans: DataFrame, *keys: str) -> DataFrame:
    """spans(doc_id, start, end, ...) -> (doc_id, start, end): arrays of spans without overlaps, per document and ``keys``."""
    return (spans.groupBy("doc_id", *keys).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
            .select("doc_id", "spans.start", "spans.end")
            .mapInArrow(_merged, "doc_id long, start array<int>, end array<int>"))


def _common_spans(texts: DataFrame, common: np.ndarray) -> DataFrame:
    """(doc_id, start, end) of the strings with common anchors that an earlier document has.

    The first document of each string comes from partial aggregates, so even a
    string that stands in most documents does not meet in one task.
    """
    strings = texts.mapInArrow(partial(_common_strings, common=common), "string binary, doc_id long, start int")
    firsts = (strings.groupBy(F.col("string").alias("shared")).agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
              .where("low < high").select("shared", "low"))
    later = strings.join(firsts, F.col("string") == F.col("shared")).where("doc_id > low")
    spans = later.select("doc_id", "start", (F.col("start") + LENGTH).alias("end"), F.shiftright("start", 12).alias("part"))
    return (_merged_by(spans, "part").select("doc_id", F.explode(F.arrays_zip("start", "end")).alias("span"))
            .select("doc_id", "span.start", "span.end"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """docs(doc_id, text) -> (doc_id, start, end): arrays of the byte ranges to remove, in order, apart from each other.

    No doc_id may be NULL.  Documents without any such range have no row.  Later copies of a whole text
    are known by its digest and take no part in the search.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")
    copies = later_copies(docs).checkpoint()
    originals = _of(docs, copies, "left").where("size is null").select("doc_id", text)
    common = common_anchors(originals)
    # which documents share an anchor; groups are small, as common anchors are left out
    around = Window.partitionBy("anchor")
    shared = (originals.mapInArrow(partial(_text_anchors, common=common), "anchor long, doc_id long")
              .withColumn("low", F.min("doc_id").over(around)).withColumn("high", F.max("doc_id").over(around))
              .where("low < high").groupBy("doc_id").agg(F.collect_list("anchor").alias("shared")))
    spans = (_of(docs, shared, "inner").select("doc_id", text, "shared")
             .mapInArrow(_stretches, "anchor long, doc_id long, start int, stretch binary")
             .repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start")
             .withColumn("digest", F.xxhash64("stretch"))
             .mapInArrow(_repeats, "doc_id long, start int, end int")
             .union(copies.select("doc_id", F.lit(0), "size")))
    if len(common):
        spans = spans.union(_common_spans(originals, common))
    return _merged_by(spans)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """docs(doc_id, text, ...) -> the same rows with ``kept``, the remaining bytes, and ``n_spans``, the ranges removed.

    Texts count as UTF-8 bytes, NULL as empty; shorter ones than LENGTH stay
    whole.  ``kept`` may begin or end inside a character.  Strings are judged on
    the input, not on what is left of earlier documents.  doc_ids are unique or
    belong to equal rows, which do not remove each other; a text without one stays
    whole and removes nothing.  Other columns join the spans first, so that texts
    are shuffled once, for the search and for the cuts.
    """
    checkpoint_root(docs.sparkSession)
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    known = docs.where("doc_id is not null")
    texts = known.select("doc_id", "text")
    found = repeated_spans(texts).select("doc_id", F.col("start").alias("_start"), F.col("end").alias("_end"))
    if set(docs.columns) > {"doc_id", "text"}:
        found = _of(known.drop("text").dropDuplicates(["doc_id"]), found, "left")
    joined = _of(texts, found, "left").withColumn("_data", data)
    no_int = F.array().cast("array<int>")
    froms = F.concat(F.array(F.lit(0)), F.coalesce("_end", no_int))
    tos = F.concat(F.coalesce("_start", no_int), F.array(F.octet_length("_data")))
    pieces = F.zip_with(froms, tos, lambda a, b: F.substring(F.col("_data"), a + 1, b - a))
    kept = F.when(F.col("_start").isNull(), F.col("_data")).otherwise(
        F.aggregate(pieces, F.lit(b""), lambda whole, piece: F.concat(whole, piece)))
    cleaned = joined.select(*docs.columns, kept.alias("kept"), F.coalesce(F.size("_start"), F.lit(0)).cast("long").alias("n_spans"))
    return cleaned.union(docs.where("doc_id is null").select(*docs.columns, data.alias("kept"), F.lit(0).cast("long").alias("n_spans")))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages of earlier documents are removed."""
    cleaned = remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cleaned.select("doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept")).alias("n_removed"),
                          "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
