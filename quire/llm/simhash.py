"""Near-duplicate groups from 64-bit SimHash fingerprints, found by the generalised pigeonhole principle.

The 64 bits are dealt into parts, correlated bits together, and every part gets a distance threshold of
its own. If the thresholds add up to ``distance - parts + 1``, then two fingerprints within ``distance`` bits
are within the threshold of at least one part. A dynamic program picks the thresholds with the
fewest expected rows and candidates; the result is the same for any choice.
"""

from __future__ import annotations

from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.batches import map_texts
from quire.llm.components import connected_components, saved

BITS = 64
SEED = 42
# Up to this size all pairs of a bucket are compared at once, above it by a search from member to member.
SMALL_BUCKET = 256


def fingerprint(text: str | None, words_per_shingle: int) -> int:
    """SimHash of the word shingles, repeats included; 0 without a word."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) <= words_per_shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(words_per_shingle))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8), bitorder="little").reshape(-1, BITS)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words_per_shingle: int) -> DataFrame:
    """``doc_id, bits``: the fingerprint of every text as a signed 64-bit number."""

    def compute(texts):
        values = np.array([fingerprint(t, words_per_shingle) for t in texts], np.uint64)
        return [values.view(np.int64)]

    return map_texts(docs, {"bits": "long"}, lambda: compute)


def bit_statistics(nodes: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints and, for each two bits, how many have both: 64 x 64 numbers however many rows."""

    def count(batches):
        total = np.zeros((BITS, BITS), np.int64)
        for batch in batches:
            values = np.array(batch.column(0).to_numpy(zero_copy_only=False), np.int64)
            for at in range(0, len(values), 1 << 16):
                bits = np.unpackbits(values[at : at + (1 << 16)].view(np.uint8), bitorder="little").reshape(-1, BITS).astype(np.float32)
                total += (bits.T @ bits).astype(np.int64)
        first, second = np.indices((BITS, BITS))
        yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (first, second, total)], ["i", "j", "n"])

    rows = nodes.select("bits").mapInArrow(count, "i bigint, j bigint, n bigint").groupBy("i", "j").agg(F.sum("n").alias("n")).collect()
    both = np.zeros((BITS, BITS))
    for row in rows:
        both[row.i, row.j] = row.n
    return nodes.count(), both


def grouped_bits(total: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits into parts of like size, each bit to the part whose bits it is most correlated with."""
    share = both / max(total, 1)
    own = np.diag(share)
    spread = np.sqrt(np.maximum(own * (1 - own), 1e-9))
    correlation = np.abs((share - np.outer(own, own)) / np.outer(spread, spread))
    free, groups = set(range(BITS)), []
    for k in range(parts):
        size = (BITS - sum(map(len, groups))) // (parts - k)
        first = max(free, key=lambda b: (correlation[b, sorted(free)].sum(), -b))
        group = [first]
        free.remove(first)
        while len(group) < size:
            best = max(free, key=lambda b: (correlation[b, group].sum(), -b))
            group.append(best)
            free.remove(best)
        groups.append(sorted(group))
    return groups


def expected_pairs(total: int, both: np.ndarray, group: list[int], distance: int) -> np.ndarray:
    """Estimated pairs within 0, 1, ... ``distance`` bits of each other in the group's bits."""
    chances = np.ones(1)
    for bit in group:
        share = both[bit, bit] / max(total, 1)
        chances = np.convolve(chances, [1 - 2 * share * (1 - share), 2 * share * (1 - share)])
    within = np.concatenate((np.cumsum(chances), np.ones(distance + 1)))[: distance + 1]
    return within * total * total / 2


def probe_plan(total: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """Parts (their bits and threshold, -1 for unused) with the least estimated work."""
    total = max(total, 1)
    best = (float("inf"), [])
    for parts in range(1, distance + 2):
        groups = grouped_bits(total, both, parts)
        # cheapest[s]: least work and thresholds of the parts so far that add up to s - parts so far.
        cheapest = {0: (0.0, [])}
        for group in groups:
            pairs = expected_pairs(total, both, group, distance)
            work = [0.0, *(comb(len(group), t) * (total + pairs[t] / max(1, comb(len(group), t)) / 20) for t in range(min(distance, len(group)) + 1))]
            following: dict[int, tuple[float, list[int]]] = {}
            for used, (cost, chosen) in cheapest.items():
                for step, more in enumerate(work):
                    if used + step <= distance + 1 and cost + more < following.get(used + step, (float("inf"),))[0]:
                        following[used + step] = cost + more, [*chosen, step - 1]
            cheapest = following
        cost, chosen = cheapest.get(distance + 1, (float("inf"), []))
        if cost < best[0]:
            best = cost, list(zip(groups, chosen))
    return best[1]


def probe_masks(plan: list[tuple[list[int], int]]) -> list[int]:
    """Bit masks (signed): two fingerprints within a part's threshold agree under one of its masks."""
    masks = []
    for group, threshold in plan:
        if threshold >= 0:
            masks += [sum(1 << b for b in group if b not in left_out) for left_out in combinations(group, threshold)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def bucket_links(bits: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all members of one bucket within ``distance`` of each other: fewer than members.

    Takes a linked member at a time and compares it with those that nothing has reached yet.
    """
    left, right, rest, queue = [], [], np.arange(len(bits)), []
    while len(rest):
        if not queue:
            queue.append(rest[0])
            rest = rest[1:]
        at = queue.pop()
        near = np.bitwise_count(bits[rest] ^ bits[at]) <= distance
        reached = rest[near]
        left.append(np.full(len(reached), at))
        right.append(reached)
        queue.extend(reached)
        rest = rest[~near]
    return np.concatenate(left), np.concatenate(right)


def links_of(mask: np.ndarray, key: np.ndarray, node: np.ndarray, bits: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the near members of each bucket, of rows sorted by mask and key."""
    starts = np.flatnonzero(np.r_[True, (mask[1:] != mask[:-1]) | (key[1:] != key[:-1])])
    sizes = np.diff(np.r_[starts, len(key)])
    bucket = np.repeat(np.arange(len(starts)), sizes)
    ends = np.where(sizes <= SMALL_BUCKET, starts + sizes, starts)[bucket]
    linked = sizes > SMALL_BUCKET
    at = np.arange(len(key))
    for step in range(1, SMALL_BUCKET):
        at = at[at + step < ends[at]]
        if not len(at):
            break
        linked[bucket[at[np.bitwise_count(bits[at] ^ bits[at + step]) <= distance]]] = True
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for start, size in zip(starts[linked], sizes[linked]):
        a, b = bucket_links(bits[start : start + size], distance)
        left.append(start + a)
        right.append(start + b)
    return node[np.concatenate(left)], node[np.concatenate(right)]


def near_links(nodes: DataFrame, distance: int) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``distance`` bits (``nodes``: ``node``, ``bits``, each once)."""
    masks = probe_masks(probe_plan(*bit_statistics(nodes), distance))
    probes = nodes.select(
        "node", "bits", F.posexplode(F.array(*[F.col("bits").bitwiseAND(F.lit(m)) for m in masks])).alias("mask", "key")
    )

    def link(batches):
        """Buckets arrive in order; the last one of a batch may go on in the next."""
        open_ = None
        for batch in batches:
            rows = [np.asarray(c.to_numpy(zero_copy_only=False)) for c in batch.columns]
            if not batch.num_rows:
                continue
            if open_ is not None:
                rows = [np.concatenate(pair) for pair in zip(open_, rows)]
            mask, key = rows[2], rows[3]
            last = np.flatnonzero((mask != mask[-1]) | (key != key[-1]))
            cut = last[-1] + 1 if len(last) else 0
            open_ = [r[cut:] for r in rows]
            if cut:
                yield linked(*[r[:cut] for r in rows])
        if open_ is not None:
            yield linked(*open_)

    def linked(node, bits, mask, key):
        a, b = links_of(mask, key, node, bits.view(np.uint64), distance)
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return probes.repartition("mask", "key").sortWithinPartitions("mask", "key").mapInArrow(link, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, words_per_shingle: int, distance: int) -> DataFrame:
    """``doc_id, bits, component_id`` for every document; the component is its smallest ``doc_id``.

    Two documents are linked if their fingerprints differ in at most ``distance`` bits, and a component
    holds all that a chain of links connects. Equal fingerprints are searched once, however
    many documents share them. Null and empty texts have fingerprint 0 and are linked like any other.
    """
    marked = saved(fingerprints(docs, words_per_shingle))
    nodes = saved(marked.groupBy("bits").agg(F.min("doc_id").cast("long").alias("node")))
    components = connected_components(near_links(nodes, distance))
    by_bits = nodes.join(components, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return marked.join(by_bits, "bits").select("doc_id", "bits", "component_id")
