"""Hash trees against a plain recursive version."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from quire.llm.merkle import prove_rows

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def leaf_of(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes):
    """The root, and for each node its siblings level by level as (place in the run, siblings)."""
    paths = [[] for _ in nodes]
    members = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, joined = [], []
        for start in range(0, len(nodes), 8):
            run = nodes[start : start + 8]
            for place in range(len(run)):
                for i in members[start + place]:
                    paths[i].append((place, run[:place] + run[place + 1 :]))
            above.append(digest(*run))
            joined.append([i for m in members[start : start + 8] for i in m])
        nodes, members = above, joined
    return nodes[0], paths


def expected(rows, changed):
    """Made-up rows to (leaf, subroot, root, proof, folded root)."""
    langs = sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    grouped = {lang: sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0], leaf_of(r))) for lang in langs}
    trees = {lang: tree([leaf_of(r) for r in members]) for lang, members in grouped.items()}
    root, tops = tree([trees[lang][0] for lang in langs])
    found = []
    for lang, top in zip(langs, tops, strict=True):
        for row, path in zip(grouped[lang], trees[lang][1], strict=True):
            node = leaf_of(changed(row))
            for place, others in path + top:
                node = digest(*others[:place], node, *others[place:])
            proof = "".join(h for _, others in path + top for h in others)
            found.append((row[0], leaf_of(row), trees[lang][0], root, proof, node, node == root))
    return found


@pytest.mark.parametrize("sizes", [{"en": 1}, {None: 3, "": 1, "en": 70, "é": 9}, {"en": 4097, "de": 600, None: 8}, {str(i): 2 for i in range(20)}])
def test_proofs_are_those_of_the_plain_tree(spark, sizes):
    langs = [lang for lang, n in sizes.items() for _ in range(n)]
    rows = [(i * 7 % 10_007 - 50, "web" if i % 3 else None, lang, i if i % 5 else None, f"Text É {i}" if i % 4 else None) for i, lang in enumerate(langs)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    docs = docs.withColumns({"tree": F.lit("x"), "node": F.lit(1), "at": F.lit(2), "got": F.lit(3)}).repartition(5)
    received = {"text": F.when(F.col("doc_id") % 3 == 0, F.translate("text", "TE", "te")).otherwise(F.col("text"))}

    def changed(row):
        return row[:4] + (row[4].replace("T", "t"),) if row[4] and row[0] % 3 == 0 else row

    found = prove_rows(docs, FIELDS, "lang", received).collect()
    assert sorted(map(tuple, found)) == sorted(expected(rows, changed))


def test_odd_rows(odd_docs, no_docs):
    assert prove_rows(no_docs, FIELDS, "lang", {}).count() == 0
    twice = prove_rows(odd_docs.unionAll(odd_docs), FIELDS, "lang", {})
    assert twice.where("verified").count() == 2 * odd_docs.count()
    nameless = odd_docs.withColumn("doc_id", F.lit(None).cast("long"))
    assert prove_rows(nameless, FIELDS, "lang", {}).where("verified AND doc_id IS NULL").count() == odd_docs.count()
