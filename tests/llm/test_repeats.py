"""Repeated strings, lines and word runs against brute force over small made-up texts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from quire.llm.line_dedup import WORD, delete_repeated_lines, drop_repeated_lines
from quire.llm.repeated_bytes import remove_repeated_bytes
from quire.llm.repetition import quality_rules


def without_repeats(texts, length):
    seen = Counter(t[p : p + length] for t in texts.values() for p in range(len(t) - length + 1))
    result = {}
    for key, t in texts.items():
        gone = bytearray(len(t))
        for p in range(len(t) - length + 1):
            if seen[t[p : p + length]] > 1:
                gone[p : p + length] = b"\1" * length
        spans = sum(1 for j, g in enumerate(gone) if g and not (j and gone[j - 1]))
        result[key] = len(t), sum(gone), spans, bytes(c for c, g in zip(t, gone) if not g)
    return result


@pytest.mark.parametrize("length", [16, 17, 40])
def test_repeated_strings_go_and_nothing_else(spark, length):
    rng = random.Random(length)
    passages = ["".join(rng.choice("abc é") for _ in range(rng.randint(3, 60))) for _ in range(12)]
    rows = [(i, "".join(rng.choice(passages) for _ in range(rng.randint(0, 8)))) for i in range(120)]
    rows += [(900, None), (901, ""), (902, "a" * 100), (903, "a" * 45), (904, "ab" * 30), (905, "q" * length), (906, "q" * length + "r"), (907, "w" * length)]
    found = remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string"), length).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == without_repeats({i: (t or "").encode() for i, t in rows}, length)


def test_repeated_strings_of_odd_documents(odd_docs, no_docs, odd_texts):
    rows = {r.doc_id: r for r in remove_repeated_bytes(odd_docs).collect()}
    assert len(rows) == len(odd_texts)
    assert bytes(rows[3 * 8 - 7].kept) == bytes(rows[3 * 9 - 7].kept) == b""  # the long text and its copy
    assert rows[-7].n_bytes == 0
    assert remove_repeated_bytes(no_docs).count() == 0


def lines_kept(rows, min_words):
    seen, result = set(), {}
    for key, text in sorted(rows):
        lines = (text or "").split("\n")
        filled = [(at, line, len(re.findall(WORD, line))) for at, line in enumerate(lines) if re.search(WORD, line)]
        gone = set()
        for a in range(len(filled)):
            words = 0
            for b in range(a, len(filled)):
                words += filled[b][2]
                if words >= min_words:
                    run = tuple(x[1] for x in filled[a : b + 1])
                    if run in seen:
                        gone |= set(range(filled[a][0], filled[b + 1][0] if b + 1 < len(filled) else len(lines)))
                    seen.add(run)
        result[key] = "\n".join(x for k, x in enumerate(lines) if k not in gone), len(lines), len(gone), sum(k - 1 not in gone for k in gone)
    return result


@pytest.mark.parametrize("min_words", [3, 9])
def test_later_copies_of_line_runs_go(spark, min_words):
    rng = random.Random(min_words)
    rows = [(1, None), (2, ""), (3, "a b\nc\n\nd e f"), (4, "x\nc\n\nd e f"), (5, "c\nd e f\n\n"), (6, "a b\nc\nz\na b\nc")]
    rows += [(i + 10, "\n".join(rng.choice(["a", "b c", "", "d e f"]) for _ in range(rng.randint(0, 12)))) for i in range(60)]
    found = delete_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), min_words).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == lines_kept(rows, min_words)


def test_copied_passages_go_to_their_last_line(spark):
    passage = " ".join(f"w{i}" for i in range(60)) + "\nand five more words here"
    rows = [(1, passage), (2, passage), (3, "\n\n" + passage), (4, passage + "\nnew")]
    kept = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), 50).collect()
    assert {r.doc_id: r.text for r in kept} == {1: passage, 4: "new"}


def test_dropping_lines_keeps_columns_and_clean_documents(odd_docs, no_docs, odd_texts):
    kept = drop_repeated_lines(odd_docs, 50)
    assert kept.columns == odd_docs.columns
    texts = {r.doc_id: r.text for r in kept.select("doc_id", "text").collect()}
    assert texts[-7] is None and texts[-4] == ""
    assert texts[3 * 8 - 7] == odd_texts[8] and 3 * 9 - 7 not in texts  # first copy stays whole, the second goes
    assert drop_repeated_lines(no_docs).count() == 0


def counts(text):
    words = re.findall(WORD, text or "")
    triples, inside = defaultdict(list), set()
    for i in range(len(words) - 2):
        triples[tuple(words[i : i + 3])].append(i)
    for places in triples.values():
        if len(places) > 1:
            inside |= {i + k for i in places for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside)


def test_repetition_counts_and_verdict(spark, odd_docs, no_docs, odd_texts):
    found = {r.doc_id: r for r in quality_rules(odd_docs).collect()}
    for i, text in enumerate(odd_texts):
        assert tuple(found[3 * i - 7])[1:6] == counts(text)
    assert quality_rules(no_docs).count() == 0
    prose = [f"word{i} is{i * 7 % 31} here{i * i % 97}" for i in range(40)]
    rows = [(1, "\n".join(prose)), (2, "\n".join(prose[:20] + [" ".join(prose[20:30])] * 2)), (3, "buy it now " * 60), (4, "too short")]
    verdicts = {r.doc_id: (r.base_failed, r.kept) for r in quality_rules(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert verdicts == {1: (False, True), 2: (False, False), 3: (True, False), 4: (True, False)}
