"""Near-duplicate groups, components and signature sets."""

import hashlib
import random
import re

import numpy as np
import xxhash

from quire.llm.components import connected_components
from quire.llm.simhash import fingerprint, near_duplicates, near_links, probe_plan
from quire.llm.spot_signatures import compare_with_edits


def groups(pairs, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {n: find(n) for n in nodes}


def test_components_are_named_by_their_smallest_node(spark):
    rng = random.Random(2)
    edges = [(i, i + 1) for i in range(100, 160)] + [(0, i) for i in range(1, 40)] + [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)] + [(7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    nodes = {n for a, b in edges if a != b for n in (a, b)}
    assert found == groups(edges, nodes)


def test_fingerprint_by_its_definition():
    for text in ["", None, "one", "One two", "a b c d e a b c d E", "é é x\ty\nz " * 20]:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        assert fingerprint(text, 4) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_no_link_within_the_distance_is_lost(spark):
    rng = random.Random(4)
    values = {rng.getrandbits(64) for _ in range(300)}
    for centre in list(values)[:40]:
        values |= {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6))) for _ in range(4)}
    centre = rng.getrandbits(64)  # a bucket larger than those compared pair by pair
    values |= {centre ^ (1 << a) ^ (1 << b) for a in range(20) for b in range(a)} | {centre ^ (rng.getrandbits(20) << 44) for _ in range(200)}
    bits = np.array(sorted(values), np.uint64)
    pairs = [(i, int(j)) for i in range(len(bits)) for j in i + 1 + np.flatnonzero(np.bitwise_count(bits[i + 1 :] ^ bits[i]) <= 4)]
    nodes = spark.createDataFrame([(i, int(b)) for i, b in enumerate(bits.view(np.int64))], "node long, bits long")
    links = [(r.a, r.b) for r in near_links(nodes, 4).collect()]
    assert groups(links, range(len(bits))) == groups(pairs, range(len(bits)))


def test_thresholds_leave_no_gap():
    both = np.full((64, 64), 0.25) + np.eye(64) * 0.25
    for total in (10, 10**5, 10**7, 10**10):
        plan = probe_plan(total, both * total, 4)
        assert sorted(b for group, _ in plan for b in group) == list(range(64))
        assert sum(t + 1 for _, t in plan) == 5


def test_equal_and_empty_texts_share_a_group(odd_docs, no_docs, odd_texts):
    found = {r.doc_id: r.component_id for r in near_duplicates(odd_docs, 4, 4).collect()}
    assert len(found) == len(odd_texts)
    assert found[-7] == found[-4] == found[-1] == -7
    assert found[3 * 8 - 7] == found[3 * 9 - 7]
    assert near_duplicates(no_docs, 4, 4).count() == 0


def test_edits_and_successors(spark, odd_docs, no_docs, odd_texts):
    rows = {r.doc_id: r for r in compare_with_edits(odd_docs).collect()}
    texts = [t or "" for t in odd_texts]
    for i, text in enumerate(texts):
        row, quarter, following = rows[3 * i - 7], len(text) // 4, texts[(i + 1) % len(texts)]
        edited = text[: len(text) - quarter] + following[:quarter]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
    assert rows[3 * 8 - 7].fingerprint == rows[3 * 9 - 7].fingerprint and rows[3 * 8 - 7].near_next == 1
    assert compare_with_edits(no_docs).count() == 0
    only = compare_with_edits(spark.createDataFrame([(5, "the cat sat on the mat")], "doc_id long, text string")).first()
    assert only.near_next == 1
