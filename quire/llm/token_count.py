"""Token counts of whole texts under a word-level BPE vocabulary (a ``tokenizers`` JSON file).

Pre-tokens are merged many at a time: their symbols lie end to end in one numpy array, every
round applies each sequence's lowest-ranked pair wherever it occurs in it, and what survives
when no sequence has a known pair left is the token count.
"""

from __future__ import annotations

import json
import unicodedata
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame

from quire.llm.batches import map_texts

REMEMBERED_WORDS = 300_000
NO_RANK = np.iinfo(np.int64).max


def byte_characters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


def lower_case(text: str) -> str:
    """Lower-case every character by itself: str.lower() writes a word-final capital sigma differently."""
    return "σ".join(part.lower() for part in text.split("Σ"))


class TokenCounter:
    """Counts the tokens of a vocabulary with word-end suffixes."""

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        model, vocabulary = spec["model"], spec["model"]["vocab"]
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        suffix = model["end_of_word_suffix"]
        characters = byte_characters()
        self.inner = np.array([vocabulary[c] for c in characters], np.int64)
        self.final = np.array([vocabulary[c + suffix] for c in characters], np.int64)
        self.base = len(vocabulary)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocabulary[a] * self.base + vocabulary[b] for a, b in pairs], np.int64)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        self.counts: dict[str, int] = {}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left * self.base + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.order[at], NO_RANK)

    def merge(self, words: list[bytes]) -> np.ndarray:
        """Tokens left of each non-empty word."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        symbols = self.inner[data]
        ends = np.cumsum(sizes) - 1
        symbols[ends] = self.final[data[ends]]
        owner = np.repeat(np.arange(len(words)), sizes)
        counts = np.ones(len(words), np.int64)
        while len(symbols):
            rank = np.full(len(symbols), NO_RANK)
            inside = np.flatnonzero(owner[:-1] == owner[1:])
            rank[inside] = self.ranks(symbols[inside], symbols[inside + 1])
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lengths = np.diff(np.r_[starts, len(owner)])
            lowest = np.minimum.reduceat(rank, starts)
            done = lowest == NO_RANK
            counts[owner[starts[done]]] = lengths[done]
            chosen = (rank == np.repeat(lowest, lengths)) & (rank != NO_RANK)
            # Chosen pairs that overlap (as in "aaa") are taken from the left, every other one.
            at = np.flatnonzero(chosen)
            first = np.r_[True, np.diff(at) != 1] if len(at) else np.zeros(0, bool)
            run_start = at[first][np.cumsum(first) - 1] if len(at) else at
            at = at[(at - run_start) % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            keep = np.repeat(~done, lengths)
            keep[at + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        return counts

    def pieces(self, text: str) -> tuple[list[str], int]:
        """Pre-tokens of a text and the number of special tokens spelled out in it."""
        found, special, at = [], 0, 0
        for match in self.special.finditer(text):
            found += self.words(lower_case(unicodedata.normalize("NFC", text[at : match.start()])))
            special, at = special + 1, match.end()
        found += self.words(lower_case(unicodedata.normalize("NFC", text[at:])))
        return found, special

    def count(self, texts: list[str]) -> list[int]:
        split = [self.pieces(text) for text in texts]
        new = set().union(*(words for words, _ in split)) - self.counts.keys()
        if len(self.counts) + len(new) > REMEMBERED_WORDS:
            self.counts.clear()
            new = set().union(*(words for words, _ in split))
        if new:
            listed = list(new)
            self.counts.update(zip(listed, self.merge([w.encode() for w in listed]).tolist(), strict=True))
        return [special + sum(map(self.counts.__getitem__, words)) for words, special in split]


@lru_cache(maxsize=2)
def counter_of(tokenizer_json: str) -> TokenCounter:
    """One counter per Python worker, kept over its tasks."""
    return TokenCounter(tokenizer_json)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every document.

    The vocabulary is read where the job is submitted and broadcast; it has a fixed size. Special
    tokens spelled out in a text count as one token each. A null or empty text has none.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = docs.sparkSession.sparkContext.broadcast(file.read())

    def start():
        counter = counter_of(tokenizer_json.value)

        def compute(texts):
            texts = [text or "" for text in texts]
            counts = counter.count(texts)
            return [len(text.encode()) for text in texts], counts, [n > limit for n in counts]

        return compute

    return map_texts(docs, {"n_bytes": "long", "n_tokens": "long", "over_limit": "boolean"}, start)
