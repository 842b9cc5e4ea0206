"""Turns raw documents into packed training sequences, one written table per stage.

Stages take and return documents with the columns of the first table; the last returns the pieces
of the sequences. Run all with `run(spark, folder)`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crestline.llm import language, near_duplicates, packing, secrets, substrings
from crestline.llm.frames import saved


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose text reads like one of the labelled languages; fills in missing labels.

    Texts too short to judge stay, and so do all if no document has a label to learn from."""
    found = language.identify(docs, language.fit(docs)).where(~F.col("is_noise"))
    known = F.when(F.col("lang_pred") != language.UNKNOWN, F.col("lang_pred"))
    return found.withColumn("lang", F.coalesce("lang", known)).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies, and one of each set of equal rows.

    Rows without an id stay, and so do different texts that share an id, as the groups can't tell them apart."""
    groups = near_duplicates.near_duplicates(docs, size=5, percent=80)
    digest = F.xxhash64("text")
    repeated = docs.groupBy("doc_id").agg(F.count("*").alias("n"), (F.min(digest) != F.max(digest)).alias("differ")).where("n > 1 AND doc_id IS NOT NULL")
    repeated = saved(repeated, "repeated_ids")
    gone = groups.where(~F.col("kept")).select("doc_id").distinct().join(repeated.where("differ"), "doc_id", "left_anti")
    rest = docs.join(gone, "doc_id", "left_anti")
    # Only rows whose id occurs again are compared, so that no other text is shuffled.
    again = rest.join(repeated, "doc_id", "left_semi").withColumn("_text", F.sha2("text", 256))
    once = again.dropDuplicates([c for c in again.columns if c != "text"]).select(docs.columns)
    return rest.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents less passages of 50 words and more that occur earlier; documents with nothing left go."""
    found = substrings.remove_repeats(docs, width=50, keep_layout=True)
    return _retexted(found.where("n_removed < n_words"), F.col("kept_text")).select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with secrets and the parts of credentials blanked out."""
    found = secrets.find_secrets(docs, replacement="[removed]")
    return _retexted(found, F.col("text")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The pieces of all documents in sequences of 2048 tokens."""
    return packing.pack(packing.tokenized(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), rows=docs.count())


def _retexted(docs: DataFrame, text) -> DataFrame:
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("repeated_passages", without_repeated_passages),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over `<root>/documents.parquet`, each written to the shared checkpoint folder."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), name)
    return docs
