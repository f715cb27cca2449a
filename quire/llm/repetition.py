"""Quality rules on repetition: how much of a text lies inside repeated word runs and lines.

Words and lines are hashed with rolling hashes over the bytes of many documents at a time, all in
numpy. A run of n words can only repeat where its first three words do, so that longer runs
are looked up at those places alone.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame

from quire.llm.batches import map_texts
from quire.llm.rolling import SubstringHashes, mix

WHITE_SPACE = np.isin(np.arange(256), [*range(9, 14), 32])
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


@dataclass(frozen=True)
class RepetitionLimits:
    """Largest accepted shares of a text's characters; by words in a run, and for repeated lines."""

    min_words: int = 50
    repeat_word_percent: int = 50
    runs: dict[int, float] = field(default_factory=lambda: {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10})
    lines: float = 0.20


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which of them have an equal key before them."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    any_copy, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    any_copy[order[:-1]] = same
    return any_copy | later, later


class Sums:
    """Sums of a per-item quantity over ranges of items."""

    def __init__(self, values: np.ndarray) -> None:
        self.to = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))

    def over(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self.to[ends] - self.to[starts]


def measure(texts: list[str | None], limits: RepetitionLimits) -> list[list]:
    """The output columns of :func:`quality_rules` for a list of texts."""
    encoded = [(text or "").encode() for text in texts]
    data = np.frombuffer(b"\n".join([*encoded, b""]), np.uint8)
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
    ends = np.cumsum(sizes + 1) - 1
    begins = ends - sizes
    hashes = SubstringHashes(data)

    space = WHITE_SPACE[data]
    edges = np.flatnonzero(np.diff(np.r_[True, space, True]))
    word_start, word_end = edges[::2], edges[1::2]
    first_word, last_word = np.searchsorted(word_start, begins), np.searchsorted(word_start, ends)
    n_words = last_word - first_word
    word_doc = np.repeat(np.arange(len(texts)), n_words)
    characters = Sums(~space & ((data & 0xC0) != 0x80))
    word_size = characters.over(word_start, word_end)
    word_chars = characters.over(begins, ends)

    word_hash = hashes.of(word_start, word_end)
    doc_hash = mix(word_doc.astype(np.uint64) + np.uint64(1))

    def runs(at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts of the runs of ``length`` words among ``at`` that their document repeats: all, and all but the first."""
        at = at[at + length <= len(word_doc)]
        at = at[word_doc[at] == word_doc[at + length - 1]]
        key = np.zeros(len(at), np.uint64)
        for k in range(length):
            key = key * np.uint64(0xD1342543DE82EF95) + word_hash[at + k]
        copies, later = repeated(mix(key) ^ doc_hash[at])
        return at[copies], at[later]

    def covered(at: np.ndarray, length: int) -> np.ndarray:
        change = np.zeros(len(word_doc) + 1, np.int64)
        np.add.at(change, at, 1)
        np.add.at(change, at + length, -1)
        return np.cumsum(change)[:-1] > 0

    triples = runs(np.arange(len(word_doc)), 3)[0]
    n_repeat_words = Sums(covered(triples, 3)).over(first_word, last_word)
    least = np.maximum(word_chars, 1)
    shares = {n: Sums(covered(runs(triples, n)[1], n) * word_size).over(first_word, last_word) / least for n in limits.runs}

    line_end = np.flatnonzero(data == 10)
    line_start = np.r_[0, line_end[:-1] + 1]
    line_doc = np.searchsorted(ends, line_start)
    with_word = characters.over(line_start, line_end) > 0
    line_start, line_end, line_doc = line_start[with_word], line_end[with_word], line_doc[with_word]
    copies = repeated(hashes.of(line_start, line_end) ^ mix(line_doc.astype(np.uint64) + np.uint64(1)))[1]
    n_dup_lines = np.bincount(line_doc[copies], minlength=len(texts))
    in_lines = np.bincount(line_doc, copies * characters.over(line_start, line_end), len(texts)) / least

    base_failed = (n_words < limits.min_words) | (100 * n_repeat_words > limits.repeat_word_percent * n_words)
    within = in_lines <= limits.lines
    for n, most in limits.runs.items():
        within &= shares[n] <= most
    worst = np.max(list(shares.values()), axis=0) if shares else np.zeros(len(texts))
    n_symbols = Sums(SYMBOLS[data]).over(begins, ends)
    return [n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, ~base_failed & within, worst, in_lines]


COLUMNS = {
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
    "base_failed": "boolean",
    "kept": "boolean",
    "repeated_run_share": "double",
    "repeated_line_share": "double",
}


def quality_rules(docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether the rules keep it.

    ``base_failed``: too short, or too many words in three-word runs that occur twice or more.
    ``kept``: not so, and no larger share of the characters than ``limits`` allow lies inside
    repeats of an earlier run of any of the given lengths or inside lines equal to an earlier one. A null or
    empty text has no words and fails. No shuffle.
    """
    return map_texts(docs, COLUMNS, lambda: lambda texts: measure(texts, limits))
