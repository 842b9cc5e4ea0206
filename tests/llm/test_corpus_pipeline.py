"""The stages that turn documents into training sequences, on rows made up for the tests."""

import os
import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n=120):
    rnd = random.Random(seed)
    stems = ["wand", "er", "ing", "the", "ou", "st", "re", "ble"]
    return " ".join("".join(rnd.choices(stems, k=rnd.randint(1, 3))) for _ in range(n))


def table(spark, texts, lang="aa"):
    rows = [(i, x, lang, "s", len(x or "")) for i, x in (texts if isinstance(texts, list) else texts.items())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def ids(df):
    assert df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    return sorted((r["doc_id"] for r in df.collect()), key=str)


def test_only_noise_is_rejected(spark):
    texts = {i: prose(i) for i in range(20)} | {20: "".join(random.Random(1).choices("abdeghilnorstuw ", k=900)), 21: "", 22: None, 23: "Hi", 24: "7 7 7"}
    assert ids(pipeline.known_language(spark, table(spark, texts), "")) == sorted([*range(20), 23], key=str)
    unlabelled = pipeline.known_language(spark, table(spark, texts, None), "")
    assert ids(unlabelled) == sorted(texts, key=str) and unlabelled.where("lang IS NOT NULL").isEmpty()
    assert ids(pipeline.known_language(spark, table(spark, {}), "")) == []


def test_texts_that_share_an_id_survive(spark):
    copy = prose(1)
    rows = [(1, copy), (2, copy + " end"), (3, prose(3)), (3, prose(3)), (4, prose(4)), (4, copy), (None, copy), (None, copy), (5, None), (6, "")]
    kept = pipeline.one_of_each_group(spark, table(spark, rows), "")
    assert ids(kept) == sorted([1, 3, 4, 4, None, None, 5, 6], key=str)


def test_repeats_and_secrets_are_cut_out(spark):
    passage = prose(9, 60)
    docs = table(spark, {1: f"{prose(1)} {passage}", 2: f"start {passage}\nend", 3: passage, 4: None, 5: "password = hunter2222 x"})
    rest = {r["doc_id"]: r["text"] for r in pipeline.without_repeated_passages(spark, docs, "").collect()}
    assert rest[1] == f"{prose(1)} {passage}" and passage not in rest[2] and rest[2].split() == ["start", "end"] and 3 not in rest
    clean = pipeline.without_secrets(spark, docs, "")
    assert ids(clean) == [1, 2, 3, 4, 5]
    assert {r["text"] for r in clean.where("doc_id = 5").collect()} == {"[removed] x"}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs TOKENIZER_DIR")
def test_all_stages_run_on_odd_rows(spark, tmp_path):
    texts = [(i, prose(i)) for i in range(30)] + [(3, prose(3)), (40, None), (None, prose(50)), (41, "x " * 9000)]
    table(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    pieces = pipeline.run(spark, str(tmp_path))
    assert set(range(30)) <= {r["doc_id"] for r in pieces.collect()}
    assert pieces.groupBy("sequence_id").agg({"length": "sum"}).where("`sum(length)` > 2048").isEmpty()
    table(spark, {}).write.mode("overwrite").parquet(f"{tmp_path}/documents.parquet")
    assert pipeline.run(spark, str(tmp_path)).count() == 0
