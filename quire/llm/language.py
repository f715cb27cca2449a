"""Language identification with interpolated Kneser-Ney character models.

One model is fitted per language, each in a task of its own. Probabilities and back-off weights lie in
arrays sorted by n-gram hash. A text gets the language whose model gives it the lowest mean cross-entropy
per character; limits calibrated on texts held back from the fit reject what no model explains.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.batches import map_texts, text_slices

ORDER = 5
STEP = np.uint64(0x9E3779B97F4A7C15)
FACTORS = STEP ** np.arange(ORDER + 1, dtype=np.uint64)
UNDETERMINED = "und"
# Sharpness of the confidence: nats of mean cross-entropy that count as one unit of log odds.
NATS_PER_UNIT = 0.05


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """Lower-case code point of every letter, 0 for every other code point."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    for point in range(sys.maxunicode + 1):
        if (character := chr(point)).isalpha():
            table[point] = ord(character.lower()[0])
    return table


def letter_stream(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters of all texts in one array, and where each text begins and ends in it.

    Every run of other characters is one 0; ORDER zeros stand before each text.
    """
    gap = " " * ORDER
    points = np.frombuffer((gap + gap.join(t or "" for t in texts)).encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.fromiter((len(t or "") for t in texts), np.int64, len(texts))
    ends = np.cumsum(sizes + ORDER)
    codes = letters()[points]
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != 0) | (codes[:-1] != 0)
    for k in range(ORDER):
        keep[ends - sizes - 1 - k] = True
    at = np.concatenate(([0], np.cumsum(keep)))
    return codes[keep].astype(np.uint64), at[ends - sizes], at[ends]


def gram_hashes(codes: np.ndarray, order: int) -> np.ndarray:
    """Hash of the ``order`` characters that end at each position."""
    codes = codes + np.uint64(1)
    hashes = codes.copy()
    for k in range(1, order):
        hashes[k:] += codes[:-k] * FACTORS[k]
    return hashes


@dataclass
class CharacterModel:
    """Sorted hashes with log probabilities, and sorted context hashes with back-off weights, by order."""

    grams: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]
    unseen: float
    mean: float = 0.0
    per_character: float = 0.0
    between_texts: float = 0.0

    @classmethod
    def fit(cls, codes: np.ndarray, inside: np.ndarray) -> CharacterModel:
        """Fit on the characters at the positions ``inside``."""
        hashes = [None, *(gram_hashes(codes, n) for n in range(1, ORDER + 1))]
        grams, contexts = [], []
        at = inside
        levels = []
        for n in range(ORDER, 0, -1):
            # Below the highest order a count is the number of different characters to the left.
            keys, first, times = np.unique(hashes[n][at], return_index=True, return_counts=True)
            levels.append((keys, at[first], times))
            at = at[first]
        lower = None
        for n, (keys, where, counts) in enumerate(reversed(levels), 1):
            once, twice = np.count_nonzero(counts == 1), np.count_nonzero(counts == 2)
            discount = once / (once + 2 * twice) if once and twice else 0.5
            context = hashes[n - 1][where - 1] if n > 1 else np.zeros(len(where), np.uint64)
            context_keys, of = np.unique(context, return_inverse=True)
            total = np.bincount(of, counts)
            weight = discount * np.bincount(of) / total
            if n == 1:
                unseen = weight[0] / (len(keys) + 1)
                below = np.full(len(keys), 1 / (len(keys) + 1))
            else:
                below = lower[1][np.searchsorted(lower[0], hashes[n - 1][where])]
            probability = (counts - discount) / total[of] + weight[of] * below
            lower = keys, probability
            grams.append((keys, np.log(probability)))
            contexts.append((context_keys, np.log(weight)))
        return cls(grams, contexts, float(np.log(unseen)))

    def log_probability(self, hashes: list[np.ndarray], before: list[np.ndarray]) -> np.ndarray:
        """Of each character, from its n-gram hashes and those of its contexts, by order less one."""
        result = np.zeros(len(hashes[0]))
        open_ = np.arange(len(result))
        for n in range(ORDER - 1, -1, -1):
            keys, values = self.grams[n]
            wanted = hashes[n][open_]
            found = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            hit = keys[found] == wanted
            result[open_[hit]] += values[found[hit]]
            open_ = open_[~hit]
            if n:
                keys, values = self.contexts[n]
                wanted = before[n - 1][open_]
                found = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                result[open_] += np.where(keys[found] == wanted, values[found], 0.0)
        result[open_] += self.unseen
        return result


class LanguageScorer:
    """Scores texts under all models; remembers the scores of n-grams met before in a table of fixed size."""

    # Standard deviations above a language's usual cross-entropy that a text of its length may lie.
    tolerance = 8.0

    def __init__(self, models: dict[str, CharacterModel]) -> None:
        self.languages = sorted(models)
        self.models = [models[name] for name in self.languages]
        slots = 1 << max(12, 23 - len(models).bit_length())
        self.last = np.uint64(slots - 1)
        self.known = np.zeros(slots, np.uint64)
        self.scores = np.zeros((slots, len(models)), np.float32)

    def character_scores(self, codes: np.ndarray, at: np.ndarray) -> np.ndarray:
        top = gram_hashes(codes, ORDER)[at]
        slot = ((top ^ (top >> np.uint64(29))) * STEP >> np.uint64(40)) & self.last
        result = self.scores[slot]
        new = np.flatnonzero(self.known[slot] != top)
        if len(new):
            _, first, back = np.unique(top[new], return_index=True, return_inverse=True)
            where = at[new[first]]
            hashes, before = [], []
            for n in range(1, ORDER + 1):
                windows = codes[where[:, None] - np.arange(n + 1)] + np.uint64(1)
                hashes.append((windows[:, :n] * FACTORS[:n]).sum(axis=1, dtype=np.uint64))
                before.append((windows[:, 1:] * FACTORS[:n]).sum(axis=1, dtype=np.uint64))
            fresh = np.stack([m.log_probability(hashes, before) for m in self.models], axis=1).astype(np.float32)
            result[new] = fresh[back]
            kept = new[first]
            self.known[slot[kept]] = top[kept]
            self.scores[slot[kept]] = fresh
            # Where two new n-grams share a slot, both writes end with the same, last one.
        return result

    def entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Mean cross-entropy per character (texts by languages) and scored characters; 0 without a letter."""
        codes, begins, ends = letter_stream(texts)
        sizes = ends - begins
        totals = np.zeros((len(texts), len(self.models)))
        has_letter = np.diff(np.concatenate(([0], np.cumsum(codes != 0)))[np.stack([begins, ends])], axis=0)[0] > 0
        for first, last in pieces(begins, ends):
            at = np.arange(first, last)
            scores = self.character_scores(codes, at)
            sums = np.concatenate((np.zeros((1, len(self.models))), np.cumsum(scores, axis=0, dtype=np.float64)))
            low, high = np.clip(begins, first, last) - first, np.clip(ends, first, last) - first
            totals += sums[high] - sums[low]
        return -totals / np.maximum(sizes, 1)[:, None], np.where(has_letter, sizes, 0)

    def predict(self, texts: list[str | None]) -> list[list]:
        """Language, confidence, cross-entropy and acceptance of each text."""
        if not self.models:
            return [[UNDETERMINED] * len(texts), [0.0] * len(texts), [None] * len(texts), [False] * len(texts)]
        entropy, sizes = self.entropies(texts)
        best = entropy.argmin(axis=1)
        lowest = entropy[np.arange(len(texts)), best]
        odds = np.exp((lowest[:, None] - entropy) / NATS_PER_UNIT)
        own = np.array([(m.mean, m.per_character, m.between_texts) for m in self.models])[best]
        spread = np.sqrt(own[:, 1] / np.maximum(sizes, 1) + own[:, 2])
        known = sizes > 0
        return [
            [self.languages[b] if k else UNDETERMINED for b, k in zip(best, known)],
            np.where(known, 1 / odds.sum(axis=1), 0.0),
            [float(e) if k else None for e, k in zip(lowest, known)],
            known & (lowest <= own[:, 0] + self.tolerance * spread),
        ]


def pieces(begins: np.ndarray, ends: np.ndarray, size: int = 1 << 19) -> Iterator[tuple[int, int]]:
    first, last = (int(begins[0]), int(ends[-1])) if len(begins) else (0, 0)
    for at in range(first, last, size):
        yield at, min(at + size, last)


def fit_and_score(fitted: list[str], held: list[str]) -> tuple[CharacterModel, np.ndarray]:
    """A model of some texts, and how it explains others: a row of mean, variance and size for each of these."""
    codes, begins, ends = letter_stream(fitted)
    model = CharacterModel.fit(codes, np.concatenate([np.arange(b, e) for b, e in zip(begins, ends)]))
    codes, begins, ends = letter_stream(held)
    scorer, rows = LanguageScorer({"": model}), []
    for b, e in zip(begins, ends):
        if e > b:
            scores = -scorer.character_scores(codes, np.arange(b, e))[:, 0].astype(np.float64)
            rows.append((scores.mean(), scores.var(), e - b))
    return model, np.array(rows).reshape(-1, 3)


def calibrate(model: CharacterModel, unseen: np.ndarray) -> None:
    """Set the limits of rejection from the scores of texts that were not fitted; without any, nothing is rejected."""
    if not len(unseen):
        model.mean = float("inf")
        return
    means, variances, sizes = unseen.T
    model.mean, model.per_character = float(np.median(means)), float(np.mean(variances))
    rest = (means - model.mean) ** 2 - model.per_character / sizes
    model.between_texts = float(max(rest.mean(), 1e-4))


def fit_model(texts: list[str]) -> tuple[CharacterModel, np.ndarray]:
    """A calibrated model, and how models of single texts explain another text (only from three texts on).

    Four fifths of the texts are fitted and the others calibrate the rejection. Under ten texts, all are fitted, and
    each calibrates it by a model of the others. One or two texts don't tell how texts vary and leave it without limits.
    """
    pairs = list(zip(texts, texts[1:] + texts[:1]))[:10] if len(texts) > 2 else []
    of_one = np.concatenate([np.zeros((0, 3)), *(fit_and_score([one], [other])[1] for one, other in pairs)])
    if len(texts) >= 10:
        model, unseen = fit_and_score([t for k, t in enumerate(texts) if k % 5], texts[::5])
    else:
        model, _ = fit_and_score(texts, [])
        others = [texts[:k] + texts[k + 1 :] for k in range(len(texts))] if len(texts) > 2 else []
        unseen = np.concatenate([np.zeros((0, 3)), *(fit_and_score(rest, [text])[1] for rest, text in zip(others, texts))])
    calibrate(model, unseen)
    return model, of_one


def fit_models(labelled: DataFrame, texts_per_language: int = 400) -> dict[str, CharacterModel]:
    """One model per non-null ``lang``, fitted on at most ``texts_per_language`` different texts of it.

    The sample is the texts with the smallest hashes, so that it depends on the texts alone. Only the
    fitted arrays reach the driver; their size follows the sample, not the table. Texts without a
    letter teach nothing; a language that has no others isn't learned. A language with one or two
    texts gets the limits that models of single texts have in the other languages.
    """
    order = Window.partitionBy("lang").orderBy("hash")
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", F.xxhash64("text").alias("hash"), "text")
    # Copies of a text count once, however many there are. The chosen hashes are fewer numbers than the models have.
    chosen = labelled.select("lang", "hash").distinct().withColumn("place", F.row_number().over(order)).where(F.col("place") <= texts_per_language)
    sample = labelled.join(F.broadcast(chosen.drop("place")), ["lang", "hash"]).dropDuplicates(["lang", "hash"])

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        texts = rows.sort_values("hash")["text"].tolist()
        return pd.DataFrame({"lang": rows["lang"].iloc[:1], "model": [pickle.dumps(fit_model(texts))]})

    fitted = {row.lang: pickle.loads(row.model) for row in sample.groupBy("lang").applyInPandas(fit, "lang string, model binary").collect()}
    of_one = np.concatenate([np.zeros((0, 3)), *(fitted[name][1] for name in sorted(fitted))])
    for model, own in fitted.values():
        if not len(own):
            calibrate(model, of_one)
    return {name: model for name, (model, _) in fitted.items()}


_scorers: dict[int, tuple[object, LanguageScorer]] = {}


def scorer_of(models) -> LanguageScorer:
    """One scorer per Python worker and broadcast."""
    value = models.value
    if id(value) not in _scorers:
        _scorers.clear()
        _scorers[id(value)] = value, LanguageScorer(value)
    return _scorers[id(value)][1]


def identify(docs: DataFrame, models: dict[str, CharacterModel]) -> DataFrame:
    """``doc_id, lang_pred, score, cross_entropy, accepted`` for every document, from its text alone.

    A null text or one without a letter is ``und`` with score 0 and not accepted. No shuffle.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)
    columns = {"lang_pred": "string", "score": "double", "cross_entropy": "double", "accepted": "boolean"}
    return map_texts(docs, columns, lambda: scorer_of(shared).predict)


def is_accepted(docs: DataFrame, models: dict[str, CharacterModel]) -> Column:
    """Condition on ``text``: some learned language explains it."""
    shared = docs.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf("boolean")
    def accepted(texts: pd.Series) -> pd.Series:
        scorer, column = scorer_of(shared), pa.array(texts, pa.string(), from_pandas=True)
        slices = text_slices([pa.RecordBatch.from_arrays([column, column], ["doc_id", "text"])])
        parts = [scorer.predict(part.column(1).to_pylist())[3] for part in slices]
        return pd.Series(np.concatenate([np.zeros(0, bool), *parts]))

    return accepted(F.col("text"))
