"""Corpus jobs over the table ``documents`` of a folder, each with its production parameters."""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm import byte_bpe, language, license_scan, line_dedup, merkle, piece_bpe, repeated_bytes, repetition, simhash, source_mix
from quire.llm import spot_signatures, token_count, token_links

# Target weights of the training mix; groups that aren't named weigh 1.
MIX_WEIGHTS = {"form": {"long": 0.5, "short": 0.5}, "lang": {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}}
MIX_SHARE = 0.8
MIX_EPOCHS = 4


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, which no model learns from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def mix_levels() -> dict[str, Column]:
    """Long and short form, then language, then source."""
    form = F.when(F.length("text") >= 4000, "long").otherwise("short")
    return {"form": form, "lang": F.col("lang"), "source": F.col("source")}


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices of every document."""
    return license_scan.scan_licenses(documents(spark, folder))


def remove_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur twice or more."""
    kept = repeated_bytes.remove_repeated_bytes(documents(spark, folder), 400)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def encode_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE ids of every document and the text that they decode to, as digests."""
    encoded = byte_bpe.encode_texts(documents(spark, folder), tokenizer_file("byte_bpe_50k.tiktoken"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, from models that never saw the held-out quarter."""
    docs = documents(spark, folder)
    models = language.fit_models(docs.where(~held_out(F.col("doc_id"))))
    found = language.identify(docs, models)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "cross_entropy", "accepted")


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of 2,048 tokens."""
    return token_count.count_tokens(documents(spark, folder), tokenizer_file("word_bpe_49k.json"), 2048)


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Signature sets of every document, tried against an edited copy and the next document."""
    return spot_signatures.compare_with_edits(documents(spark, folder))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How often the training mix takes each document."""
    return source_mix.mix_sources(documents(spark, folder), mix_levels(), MIX_WEIGHTS, MIX_SHARE, MIX_EPOCHS)


def check_repetition(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures and verdict of every document."""
    return repetition.quality_rules(documents(spark, folder))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(documents(spark, folder), words_per_shingle=4, distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def delete_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without runs of lines that occur earlier."""
    cut = line_dedup.delete_repeated_lines(documents(spark, folder), min_words=50)
    return cut.select("doc_id", "n_lines", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def prove_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Hash tree over all documents, tried against copies of which a third lost their capital letters."""
    text, changed = F.col("text"), F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    received = F.when(changed, F.translate(text, ascii_uppercase, ascii_lowercase)).otherwise(text)
    proven = merkle.prove_rows(documents(spark, folder), ["doc_id", "source", "lang", "n_chars", "text"], "lang", {"text": received})
    return proven.select("doc_id", "leaf", "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"), "folded_root", "verified")


def align_vocabularies(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies overlap in every document, and how usual their pairs are in all documents."""
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = token_links.align_tokens(documents(spark, folder), tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model"), digest)
    return aligned.withColumnRenamed("groups", "groups_sha256")


def encode_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document and the text that they decode to, as digests."""
    encoded = piece_bpe.encode_texts(documents(spark, folder), tokenizer_file("piece_bpe_32k.model"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
