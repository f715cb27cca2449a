"""Language models, source mixing and license notices."""

import pytest
import regex
from pyspark.sql import functions as F

from quire.llm import queries
from quire.llm.language import fit_models, identify, is_accepted
from quire.llm.license_scan import TEMPLATES, TERMS, compile_templates, scan_licenses, scan_text
from quire.llm.source_mix import mix_sources, take_mix


def test_held_out_languages_are_recognised(spark, sf001):
    found = queries.identify_languages(spark, sf001).join(queries.documents(spark, sf001).select("doc_id", "lang"), "doc_id")
    held_out = found.where("held_out and lang is not null")
    assert held_out.where("lang_pred = lang").count() >= 0.98 * held_out.count()
    assert found.where("not accepted").count() <= 0.01 * found.count()


def test_texts_without_a_letter_and_foreign_scripts_are_rejected(spark, sf001, odd_docs, no_docs):
    docs = queries.documents(spark, sf001)
    models = fit_models(docs, texts_per_language=60)
    rows = [(1, None), (2, ""), (3, " 12 -"), (4, "Съешь ещё этих мягких французских булок"), (5, docs.where("lang = 'de'").first().text)]
    few = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.lang_pred, r.accepted) for r in identify(few, models).collect()}
    assert [found[i] for i in (1, 2, 3)] == [("und", False)] * 3
    assert not found[4][1] and found[5] == ("de", True)
    assert [r.doc_id for r in few.where(is_accepted(few, models)).collect()] == [5]
    assert identify(odd_docs, models).count() == odd_docs.count() and identify(no_docs, models).count() == 0
    assert fit_models(no_docs) == {}
    assert {r.lang_pred for r in identify(few, {}).collect()} == {"und"}


@pytest.mark.parametrize("n_texts", [1, 2, 3, 4, 9])
def test_unseen_texts_of_rare_languages_are_accepted(spark, sf001, n_texts):
    docs = queries.documents(spark, sf001).where("length(text) > 200").dropDuplicates(["text"])
    spanish = docs.where("lang = 'es'").orderBy("doc_id").limit(n_texts + 60).collect()
    learned = docs.where("lang in ('de', 'en')").unionByName(spark.createDataFrame(spanish[:n_texts], docs.schema))
    models = fit_models(learned, texts_per_language=60)
    unseen = spark.createDataFrame(spanish[n_texts:], docs.schema)
    assert unseen.where(is_accepted(unseen, models)).count() >= 0.9 * unseen.count() > 0
    # Made-up text in a script that no model knows.
    foreign = spark.createDataFrame([(1, "Съешь ещё этих мягких французских булок, да выпей же чаю. " * 5)], "doc_id long, text string")
    assert foreign.where(is_accepted(foreign, models)).count() == 0


def test_shortages_go_to_siblings_before_ancestors(spark):
    # Each document has ten words. Budget 400 of 1,000: half for each form, where source b is short of documents.
    rows = [(i, "w " * 10, form, source) for i, (form, source) in enumerate([("x", "a")] * 50 + [("x", "b")] * 5 + [("y", "c")] * 45)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, source string")
    levels = {"form": F.col("form"), "source": F.col("source")}

    def taken(weights, share, epochs):
        mix = mix_sources(docs, levels, weights, share, epochs).groupBy("form", "source").agg(F.sum(F.col("tokens") * F.col("copies")).alias("n"))
        return {(r.form, r.source): r.n for r in mix.collect()}

    assert taken({}, 0.4, 1) == {("x", "a"): 150, ("x", "b"): 50, ("y", "c"): 200}
    assert taken({"form": {"y": 0.0}}, 0.4, 1) == {("x", "a"): 350, ("x", "b"): 50, ("y", "c"): 0}
    assert taken({}, 1.2, 1) == {("x", "a"): 500, ("x", "b"): 50, ("y", "c"): 450}
    assert taken({"form": {"x": 0.0}}, 1.0, 3) == {("x", "a"): 0, ("x", "b"): 0, ("y", "c"): 1000}


def test_scarce_documents_are_repeated_up_to_their_weight(spark):
    # Each document has ten words: the mix of 800 takes the 200 of source b twice.
    rows = [(i, "w " * 10, "b" if i % 5 == 0 else "a") for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = take_mix(docs, {"source": F.col("source")}, {"source": {"a": 0.5, "b": 0.5}}, 0.8, 4)
    assert {r.source: (r.n, r.different) for r in mix.groupBy("source").agg(F.count("*").alias("n"), F.countDistinct("doc_id").alias("different")).collect()} == {
        "a": (40, 40),
        "b": (40, 20),
    }


def test_mix_of_odd_documents(odd_docs, no_docs):
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    first, again = (sorted(map(tuple, mix_sources(odd_docs, levels, {}, 0.5, 2, seed=9).collect())) for _ in range(2))
    assert first == again and len(first) == odd_docs.count()
    assert take_mix(odd_docs, levels, {}, 0.5, 2).columns == odd_docs.columns
    assert mix_sources(no_docs, levels, {}, 0.5, 2).count() == 0


def test_license_notices_are_found_by_wording(spark, odd_docs, no_docs):
    wrapped = "# " + TEMPLATES["MIT"][1].replace(", ", ",\n# ")
    rows = [
        (1, "Made-up text.\nReleased under the MIT License."),
        (2, wrapped + "\nLicensed under the Apache License, Version 2.0."),
        (3, "This work is licensed under the GNU General Public License, version 7."),
        (4, "The license fee is due in May. Ask for permission."),
        (5, "word " * 5000 + "Licensed under CC BY-NC 4.0. " + "word " * 5000),
        (6, None),
    ]
    found = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: r.licenses for i, r in found.items()} == {1: ["MIT"], 2: ["Apache-2.0", "MIT"], 3: [], 4: [], 5: ["CC-BY-NC-4.0"], 6: []}
    notice = found[1].notices[0]
    assert rows[0][1][notice.start : notice.end] == "Released under the MIT License" and notice.different_words == 0
    assert scan_licenses(odd_docs).count() == odd_docs.count() and scan_licenses(no_docs).count() == 0


def test_sister_licenses_are_told_apart():
    def licenses(text):
        return [n["license"] for n in scan_text(text, compile_templates(TEMPLATES), regex.compile(TERMS), 0.1)]

    line = "This work is licensed under the GNU {}General Public License, version {}."
    assert licenses(line.format("Lesser ", "3")) == ["LGPL-3.0"]
    assert licenses(line.format("Affero ", "3")) == ["AGPL-3.0"]
    assert licenses(line.format("Affero ", "7")) == []
    assert licenses(line.format("Affero ", "7") + " " + line.format("", "3")) == ["GPL-3.0"]
    assert licenses(" ".join([line.format("Lesser ", "2.1"), line.format("", "2"), line.format("", "3")])) == ["LGPL-2.1", "GPL-2.0", "GPL-3.0"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("This project is licensed under the MIT License", ["MIT"]),
        ("Distributed under the terms of the Apache License 2.0.", ["Apache-2.0"]),
        ("Available under the GNU LGPL v2.1 or later", ["LGPL-2.1"]),
        ("Code is under the 2-clause BSD licence, texts are under CC BY-SA 4.0.", ["BSD-2-Clause", "CC-BY-SA-4.0"]),
        ("// SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR MIT\nint x;", ["GPL-2.0", "MIT"]),
        (TEMPLATES["BSD-2-Clause"][0], ["BSD-2-Clause"]),
        (TEMPLATES["BSD-3-Clause"][2], ["BSD-3-Clause"]),
        ("The license of the driver is under review by MIT.", []),
    ],
)
def test_usual_wordings_are_found(text, expected):
    assert [n["license"] for n in scan_text(text, compile_templates(TEMPLATES), regex.compile(TERMS), 0.1)] == expected


def test_pipeline_stages_keep_the_columns(spark, sf001):
    import corpus_pipeline

    docs = queries.documents(spark, sf001)
    sizes, before = [docs.count()], docs
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, sf001)
        if name != corpus_pipeline.STAGES[-1][0]:
            assert result.columns == docs.columns
            before, docs = docs, result.checkpoint()
            sizes.append(docs.count())
    # Only the mix, the last stage before the ids, may repeat documents.
    assert sizes[:-1] == sorted(sizes[:-1], reverse=True) and sizes[-2] < sizes[0]
    copies = queries.source_mix.mix_sources(before, queries.mix_levels(), queries.MIX_WEIGHTS, queries.MIX_SHARE, queries.MIX_EPOCHS).where("copies > 0")
    expected = {r.doc_id: r.copies for r in copies.collect()}
    assert {r.doc_id: r["count"] for r in result.groupBy("doc_id").count().collect()} == expected and sum(expected.values()) == sizes[-1]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("This file is not licensed under the MIT License.", []),
        ("It is no longer available under the terms of the MPL 2.0.", []),
        ("Permission is not hereby granted, free of charge, to any person obtaining a copy of this software", []),
        ("Why not? Licensed under the MIT License.", ["MIT"]),
        ("// SPDX-License-Identifier: Foo-Bar", []),
        ("// SPDX-License-Identifier: Zlib OR EPL-2.0", ["Zlib", "EPL-2.0"]),
        ("# Project\n\nMIT License\n\nSome text.", ["MIT"]),
        ("Licensed under the GPL.", ["GPL"]),
        ("Released under the Eclipse Public License 2.0, parts under the Boost Software License 1.0.", ["EPL-2.0", "BSL-1.0"]),
        ("Photos: licensed under CC BY-ND 4.0", ["CC-BY-ND-4.0"]),
    ],
)
def test_denied_and_unknown_licenses_are_left_out(text, expected):
    assert [n["license"] for n in scan_text(text, compile_templates(TEMPLATES), regex.compile(TERMS), 0.1)] == expected
