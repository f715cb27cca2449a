"""Remove every byte that lies in a long byte string occurring twice or more in the corpus.

Buckets of positions in a sparse suffix array are refined step by step. Initial buckets hold the positions that share
a q-gram; each step splits them by the further bytes that their strings have in common, and names a new bucket by a hash
of the one before and these bytes. Three facts keep it small enough for a whole corpus:

* Of each text only anchors enter the global buckets: q-grams with the smallest hash in some window. Any two equal
  strings of ``length`` bytes have an anchor in common, at the same place.
* An anchor whose q-gram is unique leaves at once. One whose whole surroundings occur again needs no refinement.
* Only the rest, at the ends of repeated passages, is refined, from ranges of starts down to single strings.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.rolling import SubstringHashes, mix
from quire.session import materialize


def sliding(values: np.ndarray, width: int, extreme: np.ufunc) -> np.ndarray:
    """Extreme value of every ``width`` neighbours."""
    count = len(values) - width + 1
    blocks = np.concatenate((values, np.repeat(values[-1:], -len(values) % width))).reshape(-1, width)
    from_left = extreme.accumulate(blocks, axis=1).ravel()
    from_right = extreme.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return extreme(from_right[:count], from_left[width - 1 : width - 1 + count])


def anchors_of(data: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of a text's anchors, hashes of their q-grams, and hashes of all that strings through them can reach."""
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    hashes = SubstringHashes(data)
    every = np.arange(len(data) - gram + 1)
    grams = hashes.of(every, every + gram)
    width = length - gram + 1
    smallest = sliding(grams, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    at = np.flatnonzero(sliding(np.concatenate((edge, smallest, edge)), width, np.maximum) == grams)
    first, past = np.maximum(at - (length - gram), 0), np.minimum(at + length, len(data))
    cut = (at - first) * 2 * length + (past - at)
    return at, grams[at], hashes.of(first, past) + mix(cut.astype(np.uint64))


def anchors(docs: DataFrame, length: int, gram: int) -> DataFrame:
    """``doc_id, at, gram, around`` for every anchor."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches):
        for batch in batches:
            for row in range(0, batch.num_rows, 64):
                part = batch.slice(row, 64)
                found = [anchors_of(np.frombuffer(t or b"", np.uint8), length, gram) for t in part.column(1).to_pylist()]
                owners = np.repeat(np.arange(len(found)), [len(at) for at, _, _ in found])
                at, grams, around = (np.concatenate(values) for values in zip(*found))
                columns = [part.column(0).take(pa.array(owners)), *map(pa.array, (at.astype(np.int32), grams.view(np.int64), around.view(np.int64)))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "at", "gram", "around"])

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(run, f"doc_id {id_type}, at int, gram bigint, around bigint")


def refine_buckets(surroundings: DataFrame, length: int, gram: int, ways: int = 11) -> DataFrame:
    """``doc_id, first, past`` of the repeated bytes around anchors that share a q-gram (``gram``, ``doc_id``, ``at``, ``from``, ``bytes``).

    All strings that start within a range of places share a core: the bytes from its last start to its first string's end.
    At first the range holds every string over the anchor, the core is the q-gram and names the bucket. Each step cuts the
    ranges into ``ways`` shorter ones, whose cores reach further; the new bucket is named by the one before and the bytes
    that the core gained. A member alone in its bucket leaves. If even all bytes of a range occur again, so do all its
    strings. The last step has single strings.

    Equal ranges are told by two hashes, 95 bits in all, so that chance hits stay out of the largest corpora.
    """
    width = ways
    while width <= length - gram:
        width *= ways
    # Starts count from the anchor, so that the ranges of all members of a bucket lie alike.
    anchor = F.col("at") - F.col("from")
    ranges, found = surroundings.select("*", F.col("gram").alias("bucket"), F.lit(1 - width).alias("start")), None

    def between(first: Column, past: Column) -> Column:
        return F.substring("bytes", anchor + first + 1, past - first)

    while width > 1:
        before, width = width, width // ways
        last, end = F.col("start") + (before - 1), F.greatest(F.lit(gram), F.col("start") + length)
        parts = ranges.select("*", last.alias("old_last"), end.alias("old_end"))
        parts = parts.withColumn("start", F.explode(F.sequence(F.col("start"), F.col("start") + (before - width), F.lit(width))))
        start, last = F.col("start"), F.col("start") + (width - 1)
        latest = F.length("bytes") - length - anchor
        parts = parts.where((anchor + last >= 0) & (start <= latest))
        gained = between(last, F.col("old_last")), between(F.col("old_end"), end)
        every = F.xxhash64("gram", "start", between(start, last + length))
        own = F.xxhash64("doc_id", "at", "start")
        parts = materialize(
            parts.select(
                "doc_id",
                "at",
                "start",
                F.xxhash64("bucket", "start", *gained).alias("bucket"),
                F.when((anchor + start >= 0) & (last <= latest), every).otherwise(own).alias("whole"),
            )
        )
        # Equal ranges share their bucket, so its lower bits serve as the second hash.
        parts = parts.withColumn("check", F.col("bucket").bitwiseAND(F.lit(0x7FFFFFFF)).cast("int"))
        same = ["whole", "check"]
        alike = parts.groupBy(*same).agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "at", "start", "bucket")).alias("one"))
        again = parts.select("doc_id", (F.col("at") + start).cast("long").alias("first"), *same).join(alike.where("n > 1"), same, "left_semi")
        again = again.select("doc_id", "first", (F.col("first") + (length + width - 1)).alias("past"))
        found = again if found is None else found.union(again)
        if width > 1:
            # One copy of each range stays, for the others to be compared with.
            ones = alike.select("one.*")
            rest = ones.join(ones.groupBy("bucket").count().where("count > 1"), "bucket", "left_semi")
            ranges = rest.join(surroundings, ["doc_id", "at"])
    return found


def repeated_ranges(docs: DataFrame, length: int, gram: int) -> DataFrame:
    """``doc_id, first, past``: byte ranges that together are all bytes of strings occurring twice or more."""
    found = anchors(docs, length, gram)
    shared = materialize(found.join(found.groupBy("gram").count().where("count > 1"), "gram", "left_semi"))
    alike = shared.groupBy("gram", "around").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "at")).alias("one"))
    alike = materialize(alike)
    reach = length - gram
    # Surroundings that occur again as a whole: every string through the anchor does.
    whole = shared.join(alike.where("n > 1").select("gram", "around"), ["gram", "around"], "left_semi")
    ranges = whole.select("doc_id", F.greatest(F.col("at") - reach, F.lit(0)).cast("long").alias("first"), (F.col("at") + length).cast("long").alias("past"))
    # The others are compared with one copy of each different surroundings of their q-gram.
    mixed = alike.groupBy("gram").count().where("count > 1")
    places = alike.join(mixed, "gram", "left_semi").select("gram", "one.doc_id", "one.at")
    start = F.greatest(F.col("at") - reach, F.lit(0))
    surroundings = places.join(docs.select("doc_id", F.col("text").cast("binary").alias("text")), "doc_id").select(
        "gram", "doc_id", "at", start.alias("from"), F.substring("text", start + 1, F.col("at") + length - start).alias("bytes")
    )
    # Neighbours share most of their bytes, so in this order they take little room.
    surroundings = materialize(surroundings.sortWithinPartitions("doc_id", "at"))
    return ranges.union(refine_buckets(surroundings, length, gram))


def remove_repeated_bytes(docs: DataFrame, length: int = 400, gram: int | None = None) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every document; ``kept`` is binary, as a cut may split a character.

    A byte goes if a string of ``length`` bytes over it also starts anywhere else in the corpus, in the same document or
    another one; all copies go. Null texts read as empty, and shorter texts stay whole.

    ``gram`` is the length of the anchors' q-grams and doesn't change the result. Longer ones make more anchors, of which
    fewer need refinement; seven tenths of ``length`` shuffle the least.
    """
    ranges = repeated_ranges(docs, length, gram or max(1, length * 7 // 10)).groupBy("doc_id").agg(F.collect_list("first").alias("first"), F.collect_list("past").alias("past"))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def cut(text: bytes, first: np.ndarray, past: np.ndarray) -> tuple[int, int, int, bytes]:
        data = np.frombuffer(text, np.uint8)
        change = np.bincount(first, minlength=len(data) + 1) - np.bincount(np.minimum(past, len(data)), minlength=len(data) + 1)
        gone = np.cumsum(change)[:-1] > 0
        return len(data), int(gone.sum()), int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum()), data[~gone].tobytes()

    def run(batches):
        for batch in batches:
            for row in range(0, batch.num_rows, 64):
                part = batch.slice(row, 64)
                made = []
                for text, first, past in zip(*(part.column(k) for k in (1, 2, 3))):
                    text = text.as_py() or b""
                    if first.is_valid:
                        made.append(cut(text, first.values.to_numpy(), past.values.to_numpy()))
                    else:
                        made.append((len(text), 0, 0, text))
                columns = [pa.array(values, kind) for values, kind in zip(zip(*made), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(ranges, "doc_id", "left").select("doc_id", "text", "first", "past")
    return texts.mapInArrow(run, f"doc_id {id_type}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
