"""Signatures and their likeness against a plain version on sets of words."""

import re
from collections import Counter

import pytest

from quire.llm.spot_signatures import ANCHORS, compare_with_edits

BREAK = r"[ \t\n\x0b\f\r!-/:-@\[-`{-~]+"


def chains(text, anchors):
    words = re.split(BREAK, text.lower())
    content = [i for i, w in enumerate(words) if w and w not in anchors]
    bare = not anchors & set(words)
    found = set()
    for k, at in enumerate(content):
        before = content[k - 1] if k else -2
        if bare or at - before > 1:
            found.add((words[at - 1] if at else None, words[at], words[content[k + 1]] if k + 1 < len(content) else None))
    return found


def jaccard(a, b):
    return len(a & b) / len(a | b) if a | b else 1.0


def test_fingerprints_and_likeness_by_their_definition(spark):
    # Made-up texts; the last ones have no common word of the corpus: Russian, a list and a table.
    common = [f"c{i}" for i in range(ANCHORS)]
    prose = [" ".join(f"{common[(7 * i + k) % ANCHORS]} word{(i * k) % 23} thing{k % (i + 2)}" for k in range(60)) for i in range(12)]
    rare = ["Съешь же ещё этих мягких французских булок да выпей чаю " * 2, "apples\npears\n- plums\n- figs\n" * 3, "| 1 | 2 |\n| 3 | 4 |"]
    rare += ["first second " + " ".join(f"u{i}" for i in range(300)), "first second " + " ".join(f"v{i}" for i in range(300))]
    texts = prose + rare + ["", prose[3], prose[3] + " tail"]
    counts = Counter(w for t in texts for w in re.split(BREAK, t.lower()) if w)
    anchors = set(sorted(counts, key=lambda w: (-counts[w], w))[:ANCHORS])
    assert not anchors & set(re.split(BREAK, rare[3]))
    rows = compare_with_edits(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    written = {}
    for i, row in enumerate(rows):
        text, after = texts[i], texts[(i + 1) % len(texts)]
        cut = len(text) // 4
        edited = text[: len(text) - cut] + after[:cut]
        own, changed, following = (chains(t, anchors) for t in (text, edited, after))
        assert (len(row.fingerprint), len(row.edited_fingerprint)) == (8 * len(own), 8 * len(changed))
        assert row.near_edited == pytest.approx(jaccard(own, changed)) and row.near_next == pytest.approx(jaccard(own, following))
        assert row.copied_next == (jaccard(own, following) >= 0.8)
        assert written.setdefault(row.fingerprint, own) == own
    assert len(written) == len({frozenset(s) for s in written.values()})
    assert rows[15].near_next < 0.02
