"""SpotSigs fingerprints: chains of content words after common words.

A signature is a common word (the anchor) with the two content words that follow it. The set of a text's
signatures is its fingerprint: passages keep their signatures wherever they stand, and layout or punctuation
don't matter. Common words are those of the corpus itself, whatever its languages. Two fingerprints are
compared by Jaccard similarity; where only near copies are wanted, sets of too different sizes are passed over.
Everything is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.components import saved
from quire.llm.line_dedup import let

# How many of the corpus's most frequent words are anchors.
ANCHORS = 100
WORD_BREAK = r"[\s\p{Punct}]+"


def words_of(text: Column) -> Column:
    return F.split(F.lower(F.coalesce(text, F.lit(""))), WORD_BREAK)


def common_words(docs: DataFrame, count: int = ANCHORS) -> list[str]:
    """The ``count`` most frequent words of all texts; of equally frequent ones, the first by code points."""
    words = docs.select(F.explode(words_of(F.col("text"))).alias("word")).where("word != ''").groupBy("word").count()
    return [row["word"] for row in words.orderBy(F.desc("count"), "word").limit(count).collect()]


def signatures(text: Column, anchors: list[str]) -> Column:
    """Sorted distinct signature hashes of a text; empty if it has no content word.

    The beginning of the text counts as an anchor. In a text without any anchor, such as a list or one in a rare
    language, every word does.
    """

    def chains(words: Column) -> Column:
        content = F.filter(F.transform(words, lambda w, i: F.struct(i.alias("at"), w.alias("word"))), lambda w: ~w["word"].isin(anchors) & (w["word"] != ""))

        def after_anchor(content: Column) -> Column:
            linked = F.transform(
                content,
                lambda w, k: F.struct(
                    w["at"].alias("at"),
                    F.when(k > 0, F.get(content, k - 1)["at"]).otherwise(F.lit(-2)).alias("before"),
                    w["word"].alias("first"),
                    F.get(content, k + 1)["word"].alias("second"),
                ),
            )
            bare = ~F.exists(words, lambda w: w.isin(anchors))
            spots = F.filter(linked, lambda c: (c["at"] - c["before"] > 1) | bare)
            return F.transform(spots, lambda c: F.hash(F.get(words, c["at"] - 1), c["first"], c["second"]))

        return let(content, after_anchor)

    return F.array_sort(F.array_distinct(let(words_of(text), chains)))


def size_partition(size: Column, least: float) -> Column:
    """Sets whose partitions are more than one apart differ so much in size that their Jaccard similarity is below ``least``."""
    return F.floor(F.log(F.greatest(size, F.lit(1)).cast("double")) / F.log(F.lit(1 / least)))


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two signature sets. Two empty sets are alike."""
    exact = let(F.size(F.array_intersect(a, b)), lambda n: n / F.greatest(F.size(a) + F.size(b) - n, F.lit(1)))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), F.lit(1.0)).otherwise(exact)


def near_copies(a: Column, b: Column, least: float) -> Column:
    """Whether two signature sets are alike by ``least`` or more; sets are only compared if their sizes allow it."""
    apart = F.abs(size_partition(F.size(a), least) - size_partition(F.size(b), least)) > 1
    return F.when(apart, F.lit(False)).otherwise(likeness(a, b) >= least)


def written(signature_set: Column) -> Column:
    """Eight hexadecimal digits per signature."""
    digits = F.transform(signature_set, lambda h: F.lpad(F.hex(h.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0"))
    return F.array_join(digits, "")


def successors(docs: DataFrame) -> DataFrame:
    """``doc_id, n_chars, next_id, previous_id, previous_chars`` in ascending order of ``doc_id``; the first follows the last.

    Only ids and lengths are ordered: within ranges of ids, and then across the ends of the ranges.
    """
    ids = docs.select("doc_id", F.length(F.coalesce("text", F.lit(""))).alias("n_chars"))
    ids = saved(ids.repartitionByRange("doc_id").withColumn("range", F.spark_partition_id()))
    ends = ids.groupBy("range").agg(F.min("doc_id").alias("low"), F.max(F.struct("doc_id", "n_chars")).alias("high"))
    # One row per partition of the sort, whatever the number of documents.
    by_range = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ends = ends.select(
        "range",
        F.coalesce(F.lead("low").over(Window.orderBy("range")), F.first("low").over(by_range)).alias("next_low"),
        F.coalesce(F.lag("high").over(Window.orderBy("range")), F.last("high").over(by_range)).alias("previous_high"),
    )
    order = Window.partitionBy("range").orderBy("doc_id")
    near = ids.withColumn("next", F.lead("doc_id").over(order)).withColumn("previous", F.lag(F.struct("doc_id", "n_chars")).over(order))
    previous = F.coalesce("previous", "previous_high")
    return near.join(ends, "range").select(
        "doc_id", "n_chars", F.coalesce("next", "next_low").alias("next_id"), previous["doc_id"].alias("previous_id"), previous["n_chars"].alias("previous_chars")
    )


def compare_with_edits(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """Fingerprint of every text, of an edited copy, and their likeness and that of the next document.

    In the edited copy the last quarter of the characters is replaced by the beginning of the next document. Columns:
    ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``, and whether the next
    document is a near copy (``copied_next``: alike by ``least`` or more). A null text reads as empty; the only document
    of a table is its own successor.
    """
    anchors = common_words(docs)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(successors(docs), "doc_id")
    texts = texts.withColumn("signatures", signatures(F.col("text"), anchors))
    # Every document hands its beginning and its fingerprint to the one before it.
    heads = texts.select(
        F.col("previous_id").alias("doc_id"),
        F.substring(F.col("text"), F.lit(1), F.floor(F.col("previous_chars") / 4).cast("int")).alias("head"),
        F.col("signatures").alias("next_signatures"),
    )
    own = F.substring(F.col("text"), F.lit(1), (F.col("n_chars") - F.floor(F.col("n_chars") / 4)).cast("int"))
    edited = texts.join(heads, "doc_id").withColumn("edited", F.concat(own, "head")).withColumn("edited_signatures", signatures(F.col("edited"), anchors))
    return edited.select(
        "doc_id",
        F.col("n_chars").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        written(F.col("signatures")).alias("fingerprint"),
        written(F.col("edited_signatures")).alias("edited_fingerprint"),
        likeness(F.col("signatures"), F.col("edited_signatures")).alias("near_edited"),
        likeness(F.col("signatures"), F.col("next_signatures")).alias("near_next"),
        near_copies(F.col("signatures"), F.col("next_signatures"), least).alias("copied_next"),
    )
