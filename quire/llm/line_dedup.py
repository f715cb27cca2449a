"""Delete repeated runs of lines, keeping their first copy.

The lines of all documents form sequences of line ids. Prefix doubling ranks the suffixes of these sequences
by their first 1, 2, 4, ... lines: a suffix's rank over twice as many lines is the pair of its own rank and
that of the suffix so many lines on. Suffixes that share their first n lines are an interval of the suffix
array whose longest common prefix is n or more; a suffix alone in its interval leaves the table. Only tight runs are
looked up: those of ``min_words`` words or more that have fewer without their first or without their last line. Every
line of a maximal repeated run with so many words lies in a tight run within it, so these cover exactly the same lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.components import saved

WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once for each row even where ``use`` needs it in a lambda."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def text_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_suffixes(docs: DataFrame, min_words: int) -> DataFrame:
    """One row per line with a word, numbered by ``line``: its id as ``rank`` and the tight ``runs`` that begin with it.

    A run has its number of lines with words as ``depth`` and ends before the line ``past``, counted like ``first`` among
    all lines; lines without a word go with the line above them. ``runs`` is null if the text ends before ``min_words``.
    """

    def suffixes(text: Column) -> Column:
        def suffix(line: Column, i: Column) -> Column:
            def longer(sofar: Column, x: Column) -> Column:
                words = sofar["words"] + x["words"]
                short = sofar["words"] < min_words
                return F.struct(
                    (sofar["least"] + short.cast("int")).alias("least"),
                    (sofar["most"] + (short | (words - line["words"] < min_words)).cast("int")).alias("most"),
                    words.alias("words"),
                )

            # Tight runs from one line have all numbers of lines from ``least`` to ``most``, at most ``min_words``.
            depths = F.aggregate(
                F.slice(text["lines"], i + 1, F.lit(min_words)),
                F.struct(F.lit(0).alias("least"), F.lit(0).alias("most"), F.lit(0).alias("words")),
                longer,
                lambda r: F.when(r["words"] >= min_words, F.sequence(r["least"], r["most"])),
            )
            runs = F.transform(depths, lambda n: F.struct(n.alias("depth"), F.coalesce(F.get(text["lines"], i + n)["at"], text["total"]).alias("past")))
            return F.struct(line["id"].alias("rank"), line["at"].alias("first"), runs.alias("runs"))

        return F.transform(text["lines"], suffix)

    def with_words(lines: Column) -> Column:
        numbered = F.transform(
            lines,
            lambda line, i: F.struct(i.alias("at"), F.xxhash64(line, F.length(line)).alias("id"), F.regexp_count(line, F.lit(WORD)).alias("words")),
        )
        return F.struct(F.filter(numbered, lambda line: line["words"] > 0).alias("lines"), F.size(lines).alias("total"))

    found = let(let(text_lines(F.col("text")), with_words), suffixes)
    return docs.select("doc_id", F.posexplode(found).alias("line", "suffix")).select("doc_id", "line", "suffix.*")


def shared_ranks(suffixes: DataFrame) -> DataFrame:
    """The suffixes that are not alone with their rank."""
    return suffixes.join(suffixes.groupBy("rank").count().where("count > 1").select("rank"), "rank", "left_semi")


def repeated_runs(docs: DataFrame, min_words: int) -> DataFrame:
    """``doc_id, runs`` for the documents with lines to delete: ranges ``first`` to ``past`` of lines, in order.

    Each range is a tight run that also begins earlier: in a document with a smaller
    ``doc_id``, or further up in the same one.
    """
    ranks = saved(shared_ranks(line_suffixes(docs, min_words)))
    size, found = 1, None
    while True:
        # A run of n lines, size <= n < 2 * size, is known by the ranks of its first and last ``size`` lines.
        last = ranks.select("doc_id", F.col("line").alias("end"), F.col("rank").alias("last_rank"))
        of_size = F.filter("runs", lambda run: run["depth"].between(size, 2 * size - 1))
        whole = ranks.select("doc_id", "line", "rank", "first", F.explode(of_size).alias("run")).select("doc_id", "line", "rank", "first", "run.*")
        whole = whole.withColumn("end", F.col("line") + F.col("depth") - size).join(last, ["doc_id", "end"]).drop("end")
        found = whole if found is None else found.unionByName(whole)
        if ranks.where(F.exists("runs", lambda run: run["depth"] >= 2 * size)).isEmpty():
            break
        following = ranks.select("doc_id", (F.col("line") - size).alias("line"), F.col("rank").alias("next_rank"))
        longer = ranks.join(following, ["doc_id", "line"]).withColumn("rank", F.xxhash64("rank", "next_rank")).drop("next_rank")
        ranks = saved(shared_ranks(longer))
        size *= 2
    found = saved(found)
    interval = ["depth", "rank", "last_rank"]
    earliest = found.groupBy(*interval).agg(F.min(F.struct("doc_id", "line")).alias("earliest"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = found.join(earliest, interval).where(F.struct("doc_id", "line") > F.col("earliest"))
    return later.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("first", "past"))).alias("runs"))


def cut_runs(text: Column, runs: Column) -> Column:
    """Struct of the text without these runs of lines (``kept``), and its lines, deleted lines and deleted stretches."""

    def new_lines(runs: Column, run: Column, i: Column) -> Column:
        """Lines kept before the run and deleted by it. Of tight runs, one that begins later never ends earlier."""
        before = F.when(i == 0, F.lit(0)).otherwise(F.get(runs, i - 1)["past"])
        return F.struct(F.greatest(run["first"] - before, F.lit(0)).alias("kept"), (run["past"] - F.greatest(run["first"], before)).alias("gone"))

    def cut(given: Column) -> Column:
        flags = F.flatten(F.transform(given["steps"], lambda s: F.concat(F.array_repeat(F.lit(False), s["kept"]), F.array_repeat(F.lit(True), s["gone"]))))
        kept = let(flags, lambda gone: F.filter(given["lines"], lambda line, i: ~F.coalesce(F.get(gone, i), F.lit(False))))
        return let(
            kept,
            lambda lines: F.struct(
                F.array_join(lines, "\n").alias("kept"),
                F.size(given["lines"]).cast("long").alias("n_lines"),
                (F.size(given["lines"]) - F.size(lines)).cast("long").alias("n_removed"),
                F.size(F.filter(given["steps"], lambda s, i: (i == 0) | (s["kept"] > 0))).cast("long").alias("n_spans"),
            ),
        )

    steps = let(F.coalesce(runs, F.array().cast("array<struct<first: int, past: int>>")), lambda r: F.transform(r, lambda run, i: new_lines(r, run, i)))
    return let(F.struct(text_lines(text).alias("lines"), steps.alias("steps")), cut)


def delete_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``doc_id, kept, n_lines, n_removed, n_spans`` for every document.

    A line goes if it lies in a run of lines with ``min_words`` words or more that also begins earlier. Lines without a
    word count in no run and go with the line above them. A null or empty text is one empty line, which stays.
    """
    runs = repeated_runs(docs, min_words)
    return docs.select("doc_id", "text").join(runs, "doc_id", "left").select("doc_id", cut_runs(F.col("text"), F.col("runs")).alias("cut")).select("doc_id", "cut.*")


def drop_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` with its own columns and the shortened texts; a document of which no word is left goes."""
    runs = repeated_runs(docs, min_words).withColumnRenamed("doc_id", "in_doc")
    joined = docs.join(runs, docs["doc_id"] == runs["in_doc"], "left")
    text = F.when(runs["runs"].isNull(), docs["text"]).otherwise(cut_runs(docs["text"], runs["runs"])["kept"])
    kept = joined.select(*[text.alias(c) if c == "text" else docs[c] for c in docs.columns], runs["runs"].isNotNull().alias("was cut"))
    return kept.where(~F.col("was cut") | F.col("text").rlike(WORD)).drop("was cut")
