"""The text operators applied to whole tables: each job takes a session and the tables' folder.

Tokenizer files come from the folder in the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crestline.llm import bpe, content_sort, fingerprints, language, lexical_search, packing, quality, secrets, substrings, token_counts
from crestline.llm import near_duplicates as near


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how much of it repeats 20 words that occur earlier, and a digest of the rest."""
    kept = substrings.remove_repeats(_documents(spark, root).select("doc_id", "text"), width=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its language; a fifth of the documents is held out of the training sample."""
    docs = _documents(spark, root)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.fit(docs.where(~held_out))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "phrase_length")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The pieces of all documents in training sequences of 2048 tokens."""
    docs = _documents(spark, root)
    tokens = packing.tokenized(docs, _tokenizer("word_bpe_49k.json"))
    return packing.pack(tokens, rows=docs.count()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its group of near copies: at least 80% of distinct 4-word shingles shared."""
    return near.near_duplicates(_documents(spark, root), size=4, percent=80)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its strong secrets by kind and the spans of all parts of credentials."""
    found = secrets.find_secrets(_documents(spark, root).select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base_spans", lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")

    return found.select("doc_id", *map(count, ("assign", "access", "hex")), F.sha2(listed("base_spans"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def version_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its fingerprint beside those of an edited version and of another document.

    The edited version has its last third replaced by the beginning of the document that follows by falling id.
    """
    pairs = fingerprints.with_next(_documents(spark, root))
    size, third = F.length("text"), F.floor(F.length("text") / 3)
    pairs = pairs.select("doc_id", *(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "next_text"))).select(
        "doc_id", size.cast("long").alias("n_chars"), "text", "next_text",
        F.concat(F.substring("text", F.lit(1), (size - third).cast("int")), F.substring("next_text", F.lit(1), third.cast("int"))).alias("edited"),
    ).withColumn("edited_sha256", F.sha2("edited", 256))
    found = fingerprints.compare_versions(pairs, "text", ["edited", "next_text"])
    return found.select(
        "doc_id", "n_chars", "edited_sha256", F.col("text_fingerprint").alias("fingerprint"), "edited_fingerprint",
        F.col("edited_likeness").alias("near_edited"), F.col("next_text_likeness").alias("near_next"))


def unigram_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its words and the tokens of their most likely unigram segmentation."""
    return token_counts.count_tokens(_documents(spark, root), token_counts.piece_scores(_tokenizer("piece_bpe_32k.model")))


def byte_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Per document, digests of its byte-level BPE ids and of the text decoded from them."""
    path = _tokenizer("byte_bpe_50k.json")
    ids = bpe.encode(_documents(spark, root).select("doc_id", "text"), path)
    return bpe.decode(ids, path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def host_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its quality measures, whether it fails by itself, and whether it and its host pass."""
    return quality.host_verdicts(_documents(spark, root).select("doc_id", "source", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rate")


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per benchmark item, the ten documents that share the most telling terms with it."""
    return lexical_search.best_documents(spark.read.parquet(f"{root}/benchmark.parquet"), _documents(spark, root), k=10)


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the group of documents with the same text, of which the latest one (by id) stays."""
    return content_sort.mark_copies(_documents(spark, root).select("doc_id", "text"), keep="largest").select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")
