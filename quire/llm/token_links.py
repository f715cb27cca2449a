"""Alignment of two tokenizers: which of their tokens cover the same text, and how usual each such pair is.

Texts are encoded by a byte-level BPE vocabulary (A) and a piece vocabulary (B). Two tokens are linked
where their bytes overlap. For every pair of ids an inverted index holds which documents link it: one
compressed bitmap of places per block of documents, and, for documents that link a pair several times,
more bitmaps ("planes") with the binary digits of what exceeds one. Blocks hold different documents, so
that merging a pair's bitmaps by OR comes down to adding up their bit counts. The counts then return to
the documents along the same bitmaps.
"""

from __future__ import annotations

import base64
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from quire.llm.batches import text_slices
from quire.llm.byte_bpe import SPLIT_PATTERN
from quire.llm.piece_bpe import SPACE
from quire.session import materialize

REMEMBERED_PARTS = 400_000
# A block ends with the slice of texts that takes it past so many links, or before its places exceed two bytes.
BLOCK_LINKS = 4_000_000
BLOCK_DOCS = 1 << 16
# Bits of a link's number: id of A, id of B, place in the block.
ID_BITS, PLACE_BITS = 23, 16

ENTRY = "block long, place int, n_a long, n_b long, n_groups long, n_links long, groups string, a int, b int, plane int, n int, bits binary"


class Aligner:
    """Links the tokens that two vocabularies give for the same text.

    Texts are cut where both vocabularies begin a new token, so that a part met before needn't be encoded again.
    """

    def __init__(self, rank_file: bytes, model: bytes) -> None:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.a = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.a_bytes = {rank: token for token, rank in ranks.items()}
        self.b = SentencePieceProcessor(model_proto=model)
        ids = range(self.b.get_piece_size())
        pieces = [self.b.id_to_piece(i) for i in ids]
        self.b_bytes = [bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in zip(ids, pieces, strict=True)]
        self.names = [str(i) for i in range(max(*ranks.values(), len(ids)) + 1)]
        self.space = [self.b.piece_to_id(SPACE)]
        # No piece holds one of these characters after another one. A begins a new token at any white space after a word.
        cuts = "".join(c for c in " \n" if not any(c in p.replace(SPACE, " ").lstrip(c) for p in pieces))
        self.parts = regex.compile(rf"\s*+\S++(?:[^\S{cuts}]\s*+\S*+)*+|\s++").findall
        self.known = lru_cache(REMEMBERED_PARTS)(self.align_part)

    def encode_b(self, part: str) -> list[int]:
        """Ids of a part of a text. The library puts a space in front of what it encodes."""
        if part[0] == " ":
            return self.b.encode(part[1:]) or self.space
        return self.b.encode(part)[1:]

    def align_part(self, text: str) -> tuple[int, int, int, str, bytes] | None:
        """Tokens of A and of B, groups, the groups' ids as text, and links; None if B does not keep the text."""
        a, b = self.a.encode_ordinary(text), self.encode_b(text)
        a_bytes, b_bytes, names = self.a_bytes, self.b_bytes, self.names
        if b"".join([b_bytes[i] for i in b]) != text.encode():
            return None
        links, groups = [], []
        i = j = 0
        x, y = a[0], b[0]
        ours, theirs, ahead = names[x], names[y], len(a_bytes[x]) - len(b_bytes[y])
        while True:
            links.append((x << ID_BITS | y) << PLACE_BITS)
            if ahead == 0:
                groups.append(ours + "|" + theirs)
                i, j = i + 1, j + 1
                if i == len(a):
                    return len(a), len(b), len(groups), ";".join(groups), array("q", links).tobytes()
                x, y = a[i], b[j]
                ours, theirs, ahead = names[x], names[y], len(a_bytes[x]) - len(b_bytes[y])
            elif ahead < 0:
                i += 1
                x = a[i]
                ours += "," + names[x]
                ahead += len(a_bytes[x])
            else:
                j += 1
                y = b[j]
                theirs += "," + names[y]
                ahead -= len(b_bytes[y])

    def align(self, text: str | None) -> tuple[int, int, int, str, np.ndarray]:
        parts = [self.known(part) if len(part) <= 64 else self.align_part(part) for part in self.parts(" " + text)] if text else []
        if not parts or None in parts:
            return 0, 0, 0, "", np.zeros(0, np.int64)
        n_a, n_b, n_groups, groups, links = zip(*parts, strict=True)
        return sum(n_a), sum(n_b), sum(n_groups), ";".join(groups), np.frombuffer(b"".join(links), np.int64)


@lru_cache(maxsize=1)
def aligner_of(ranks: bytes, model: bytes) -> Aligner:
    """One aligner per Python worker, kept over its tasks."""
    return Aligner(ranks, model)


def bitmaps(links: np.ndarray, size: int):
    """Index entries of one block of ``size`` documents: for each pair its documents, then its planes.

    Few documents are written as places of two bytes each, many as a bitmap, whichever is shorter.
    """
    links = np.sort(links)
    first = np.flatnonzero(np.r_[True, links[1:] != links[:-1]])
    surplus = np.diff(np.r_[first, len(links)]) - 1
    links = links[first]
    for plane in range(1 + int(surplus.max()).bit_length()):
        held = links if plane == 0 else links[surplus >> (plane - 1) & 1 == 1]
        if not len(held):
            continue
        pair, places = held >> PLACE_BITS, (held & (BLOCK_DOCS - 1)).astype("<u2")
        starts = np.flatnonzero(np.r_[True, pair[1:] != pair[:-1]])
        n = np.diff(np.r_[starts, len(pair)]).astype(np.int32)
        offsets = np.r_[starts, len(pair)].astype(np.int32) * 2
        listed = pa.BinaryArray.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(offsets), pa.py_buffer(places)])
        dense = 2 * n > (size + 7) // 8
        packed = []
        for start, count in zip(starts[dense], n[dense], strict=True):
            held_by = np.zeros(size, bool)
            held_by[places[start : start + count]] = True
            packed.append(np.packbits(held_by, bitorder="little").tobytes())
        pair = pair[starts]
        for chosen, bits in ((~dense, listed.filter(pa.array(~dense))), (dense, pa.array(packed, pa.binary()))):
            ids = pair[chosen]
            yield {"a": ids >> ID_BITS, "b": ids & ((1 << ID_BITS) - 1), "plane": np.full(len(ids), plane), "n": n[chosen], "bits": bits}


def link_index(docs: DataFrame, rank_path: str, model_path: str, groups: Column) -> DataFrame:
    """One entry per document (``a`` is null) and one per block, pair and plane (``doc_id`` is null), written once."""
    context = docs.sparkSession.sparkContext
    with open(rank_path, "rb") as ranks, open(model_path, "rb") as model:
        files = context.broadcast((ranks.read(), model.read()))
    id_field = docs.schema["doc_id"]

    def run(batches):
        aligner = aligner_of(*files.value)
        schema = None
        block, size, held, n_held = TaskContext.get().partitionId() << 32, 0, [], 0

        def entries(columns):
            rows = len(next(iter(columns.values())))
            filled = {**columns, "block": np.full(rows, block)}
            return pa.RecordBatch.from_arrays(
                [pa.array(filled[f.name]).cast(f.type) if f.name in filled else pa.nulls(rows, f.type) for f in schema], schema=schema
            )

        for part in text_slices(batches):
            if schema is None:
                kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
                own = [pa.field(name, kinds[kind]) for name, kind in (column.split() for column in ENTRY.split(", "))]
                schema = pa.schema([pa.field("doc_id", part.schema.field(0).type), *own])
            for at in range(0, part.num_rows, BLOCK_DOCS):
                some = part.slice(at, BLOCK_DOCS)
                if held and (n_held > BLOCK_LINKS or size + some.num_rows > BLOCK_DOCS):
                    yield from map(entries, bitmaps(np.concatenate(held), size))
                    held, n_held = [], 0
                if not held:
                    block, size = block + 1, 0
                found = [aligner.align(text) for text in some.column(1).to_pylist()]
                n_a, n_b, n_groups, texts, links = zip(*found, strict=True)
                sizes = np.fromiter(map(len, links), np.int64, len(links))
                places = np.arange(size, size + len(links))
                yield entries(
                    {"doc_id": some.column(0), "place": places, "n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": sizes, "groups": texts}
                )
                size += len(links)
                n_held += int(sizes.sum())
                if sizes.any():
                    held.append(np.concatenate(links) | np.repeat(places, sizes))
        if held:
            yield from map(entries, bitmaps(np.concatenate(held), size))

    found = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_field.dataType.simpleString()}, {ENTRY}")
    return materialize(found.withColumn("groups", groups), "token-links")


def pair_counts(index: DataFrame) -> DataFrame:
    """For every linked pair of ids: ``documents`` that link it, ``links`` in all, and whether it is ``best`` for its id of A."""
    weight = F.expr("IF(plane = 0, 1L, shiftleft(1L, plane - 1))")
    pairs = index.where("a IS NOT NULL").groupBy("a", "b")
    counts = pairs.agg(F.sum(F.when(F.col("plane") == 0, F.col("n"))).alias("documents"), F.sum(F.col("n") * weight).alias("links"))
    # One id of A has at most as many partners as B has ids.
    return counts.withColumn("best", F.col("documents") == F.max("documents").over(Window.partitionBy("a")))


def align_tokens(docs: DataFrame, rank_path: str, model_path: str, groups: Column | None = None) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups`` for every document.

    A text is encoded with a space in front. Where tokens of A and B end together, a group ends: ``groups``
    lists the ids of each, as in ``a1,a2|b1;a3|b2,b3``; an expression over this column may replace it, so that
    long lists needn't be stored. ``n_best`` counts the links whose pair no other pair of the same id of A
    exceeds in documents (ties included), ``count_sum`` adds up the documents of all links' pairs. A null or
    empty text, or one that B does not keep byte for byte, has no tokens: zeros and an empty list. Repeated
    rows count as documents of their own; other columns are left out.
    """
    index = link_index(docs, rank_path, model_path, F.col("groups") if groups is None else groups)
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups"]
    texts = index.where("a IS NULL").select("block", "place", *columns)
    scores = pair_counts(index).select("a", "b", "documents", "best")
    postings = index.where("a IS NOT NULL").select(F.col("block").alias("held_in"), "a", "b", "plane", "n", "bits").join(scores, ["a", "b"]).drop("a", "b")

    def settle(texts: pa.Table, postings: pa.Table) -> pa.Table:
        places = texts["place"].to_numpy()
        count_sum, n_best = np.zeros((2, places.max() + 1), np.int64)
        n, plane, documents = (postings[c].to_numpy() for c in ("n", "plane", "documents"))
        times = 1 << np.maximum(plane.astype(np.int64) - 1, 0)
        score, best = documents * times, postings["best"].to_numpy() * times
        bits = postings["bits"]
        listed = pc.binary_length(bits).to_numpy() == 2 * n
        at = np.frombuffer(b"".join(bits.filter(pa.array(listed)).to_pylist()), "<u2")
        np.add.at(count_sum, at, np.repeat(score[listed], n[listed]))
        np.add.at(n_best, at, np.repeat(best[listed], n[listed]))
        for i in np.flatnonzero(~listed):
            at = np.flatnonzero(np.unpackbits(np.frombuffer(bits[i].as_py(), np.uint8), bitorder="little"))
            count_sum[at] += score[i]
            n_best[at] += best[i]
        return texts.select(columns).append_column("n_best", pa.array(n_best[places])).append_column("count_sum", pa.array(count_sum[places]))

    id_type, groups_type = (texts.schema[c].dataType.simpleString() for c in ("doc_id", "groups"))
    schema = f"doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, groups {groups_type}, n_best long, count_sum long"
    settled = texts.groupBy("block").cogroup(postings.groupBy("held_in")).applyInArrow(settle, schema)
    return settled.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
