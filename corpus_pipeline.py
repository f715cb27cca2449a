"""Prepare a training corpus from the table ``documents``: a list of stages, each a function of the documents before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm import byte_bpe, language, line_dedup, queries, simhash, source_mix
from quire.session import new_run_folder


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that no learned language explains."""
    models = language.fit_models(docs.where(~queries.held_out(F.col("doc_id"))))
    return docs.where(language.is_accepted(docs, models))


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut runs of lines of 50 words or more that occur earlier; a document that held nothing else goes."""
    return line_dedup.drop_repeated_lines(docs, min_words=50)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    groups = simhash.near_duplicates(docs, words_per_shingle=4, distance=4)
    first = groups.where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(docs.columns)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Thin out over-represented sources and repeat the documents of scarce ones."""
    return source_mix.take_mix(docs, queries.mix_levels(), queries.MIX_WEIGHTS, queries.MIX_SHARE, queries.MIX_EPOCHS)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return byte_bpe.encode_texts(docs, queries.tokenizer_file("byte_bpe_50k.tiktoken")).select("doc_id", "ids")


STAGES = [
    ("language", keep_known_languages),
    ("line_dedup", delete_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("source_mix", mix_to_target_weights),
    ("token_ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is written before the next one reads it."""
    docs, run_folder = queries.documents(spark, folder), new_run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{run_folder}/{name}")
        docs = spark.read.parquet(f"{run_folder}/{name}")
    return docs
