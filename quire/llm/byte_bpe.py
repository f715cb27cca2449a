"""Byte-level BPE: encode whole texts to token ids and decode ids back to bytes.

Merges are taken from a hierarchical-bitmap rank queue. Every merge rank has a bucket of
positions in the pre-token's linked list of symbols; a bitmap in words of 256 bits tells which
buckets are filled, and one word above it which of these words are not zero. Two find-first-set
steps give the next rank however long the pre-token is. Entries that a later merge made stale are
skipped when they come up.
"""

from __future__ import annotations

import base64
from functools import lru_cache
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from quire.llm.batches import text_slices

# Split pattern of the GPT-2 family; every match is encoded on its own.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED_PIECES = 400_000


class PieceIds(dict):
    """Token ids by pre-token. Keeps the pieces met lately, in two generations of bounded size."""

    def __init__(self, encode) -> None:
        super().__init__()
        self.encode, self.older = encode, {}

    def __missing__(self, piece: str) -> tuple[int, ...]:
        ids = self.older.get(piece) or self.encode(piece.encode())
        if len(piece) <= 64:
            if len(self) >= REMEMBERED_PIECES:
                self.older = dict(self)
                self.clear()
            self[piece] = ids
        return ids


class BytePairCodec:
    """Encoder and decoder of one rank file (lines of base64 token and rank)."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN) -> None:
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        size = max(self.ranks.values()) + 1
        self.tokens = [b""] * size
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.buckets: list[list[int]] = [[] for _ in range(size)]
        self.filled = [0] * (size // 256 + 1)
        self.pieces = PieceIds(self.encode_piece)
        self.split = regex.compile(pattern).findall

    def encode_piece(self, piece: bytes) -> tuple[int, ...]:
        """Token ids of one pre-token."""
        rank_of, buckets, filled, size = self.ranks.get, self.buckets, self.filled, len(piece)
        if piece in self.ranks:
            return (self.ranks[piece],)
        # The symbol that begins at i ends at after[i]; the one to its left begins at before[i].
        # pair[i] is the rank of this symbol joined with the next one.
        after, before, pair = list(range(1, size + 1)), list(range(-1, size)), [None] * size
        words = 0
        changed = range(size - 1)
        while True:
            for i in changed:
                pair[i] = rank = rank_of(piece[i : after[after[i]]]) if after[i] < size else None
                if rank is not None:
                    bucket = buckets[rank]
                    if not bucket:
                        filled[rank >> 8] |= 1 << (rank & 255)
                        words |= 1 << (rank >> 8)
                    heappush(bucket, i)
            if not words:
                break
            word = (words & -words).bit_length() - 1
            bits = filled[word]
            rank = word << 8 | (bits & -bits).bit_length() - 1
            i = heappop(buckets[rank])
            if not buckets[rank]:
                filled[word] = bits = bits & (bits - 1)
                if not bits:
                    words &= words - 1
            if pair[i] != rank:
                changed = ()
                continue
            gone = after[i]
            pair[gone] = None
            after[i] = after[gone]
            before[after[i]] = i
            changed = (before[i], i) if i else (i,)
        ids, i = [], 0
        while i < size:
            ids.append(self.ranks[piece[i : after[i]]])
            i = after[i]
        return tuple(ids)

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self.pieces.__getitem__, self.split(text))))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def codec_of(rank_file: bytes, pattern: str) -> BytePairCodec:
    """One codec per Python worker, kept over its tasks."""
    return BytePairCodec(rank_file, pattern)


def encode_texts(docs: DataFrame, rank_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id``, token ``ids`` and the bytes ``decoded`` from these ids for every document.

    ``rank_path`` is read where the job is submitted and sent to the executors; a vocabulary has a fixed size.
    Special tokens are plain text. A null or empty text has no ids. No shuffle: a lost task is simply run again.
    """
    with open(rank_path, "rb") as file:
        rank_file = docs.sparkSession.sparkContext.broadcast(file.read())
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches):
        codec = codec_of(rank_file.value, pattern)
        for part in text_slices(batches):
            ids = [codec.encode(text or "") for text in part.column(1).to_pylist()]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            flat = np.fromiter(chain.from_iterable(ids), np.int32, ends[-1])
            columns = [part.column(0), pa.ListArray.from_arrays(ends, flat), pa.array(map(codec.decode, ids), pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, ids array<int>, decoded binary")
