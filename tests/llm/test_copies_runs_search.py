"""Exact copies, periodic runs and ranked search against brute-force versions, on rows made up for the tests."""

import collections
import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from crestline.llm import content_sort, lexical_search, periodic_runs

SCHEMA = "doc_id long, text string, row string, edge long, kept string, item long, n_words string"


def table(spark, rows, parts=3):
    return spark.createDataFrame([(d, t, "r", 5, "old", 1, "x") for d, t in rows], SCHEMA).repartition(parts)


def mixed_rows():
    rnd = random.Random(3)
    words = ["alpha", "Beta", "beta", "café", "x1", "of", "the", "the", "the", "end.", "so-so"]
    rows = [(i, " ".join(rnd.choices(words, k=rnd.choice((1, 2, 5, 40))))) for i in range(120)]
    rows += [(200 + i, "one text of many copies") for i in range(90)]
    rows += [(300, None), (301, ""), (302, " \n"), (303, "alpha " * 30_000), (304, "alpha " * 30_000), (305, "alpha " * 29_999 + "omega ")]
    return rows


@pytest.mark.parametrize("keep", ["smallest", "largest"])
@pytest.mark.parametrize("parts", [1, 8, 60])
def test_copies_are_grouped_over_any_number_of_ranges(spark, keep, parts):
    pick = min if keep == "smallest" else max
    groups = collections.defaultdict(list)
    for d, text in mixed_rows():
        groups[text or ""].append(d)
    before = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    spark.conf.set("spark.sql.adaptive.enabled", parts == 1)
    try:
        got = content_sort.mark_copies(table(spark, mixed_rows()), keep=keep).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before[0])
        spark.conf.set("spark.sql.adaptive.enabled", before[1])
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in got} == {
        d: (pick(groups[t or ""]), len(groups[t or ""]), d == pick(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest()) for d, t in mixed_rows()}
    assert len(got) == len(mixed_rows()) and {(r["row"], r["edge"]) for r in got} == {("r", 5)}


def test_copies_with_repeated_and_missing_ids(spark):
    rows = [(1, "a"), (1, "a"), (2, "a"), (None, "a"), (None, "b"), (None, "b"), (4, "A "), (5, "a ")]
    got = content_sort.mark_copies(table(spark, rows), normalised=F.trim("text")).collect()
    assert sorted((r["keep_id"], r["group_size"]) for r in got if r["kept"] and r["keep_id"]) == [(1, 5), (4, 1)]
    assert [(r["doc_id"], r["group_size"]) for r in got if r["kept"] and r["keep_id"] is None] == [(None, 2)]
    assert content_sort.mark_copies(table(spark, [])).count() == 0
    with pytest.raises(ValueError):
        content_sort.mark_copies(table(spark, rows), keep="any")


def brute_runs(words, least_length, least_repeats):
    found = []
    for q in range(1, len(words) // least_repeats + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            stretch = words[i : j + q]
            shorter = any(all(a == b for a, b in zip(stretch, stretch[p:], strict=False)) for p in range(1, q))
            if j > i and len(stretch) >= max(least_length, least_repeats * q) and not shorter:
                found.append((i, len(stretch), q))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def looping_texts():
    rnd = random.Random(5)
    texts = []
    for size in (3, 8, 30, 120):
        for _ in range(40):
            words = rnd.choices("ab" if rnd.random() < 0.5 else "abcdef", k=size)
            at, step = rnd.randrange(size), rnd.randint(1, 1 + size // 5)
            texts.append(" ".join(words[:at] + (words[at : at + step] * rnd.randint(1, 9)) + words[at:]))
    return [*texts, None, "", " \t ", "a", "a a a a a", "a a a a a a", "é\x0bé\x0cé é\ré\né", "a b " * 5000 + "a"]


@pytest.mark.parametrize(("least_length", "least_repeats"), [(6, 4), (1, 3), (20, 5)])
def test_runs_are_found_whole(spark, least_length, least_repeats):
    rows = list(enumerate(looping_texts()))
    got = {r["doc_id"]: r for r in periodic_runs.find_runs(table(spark, rows), "text", least_length, least_repeats).collect()}
    for d, text in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        want = [(0, 10_001, 2)] if len(words) > 10_000 else brute_runs(words, least_length, least_repeats)
        repeats = {i for start, length, period in want for i in range(start + period, start + length)}
        assert [tuple(r) for r in got[d]["runs"]] == want
        assert got[d]["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in repeats)
        assert got[d]["n_words"] == len(words) and got[d]["row"] == "r"
    assert periodic_runs.find_runs(table(spark, [])).count() == 0
    with pytest.raises(ValueError):
        periodic_runs.find_runs(table(spark, []), least_repeats=2)


def brute_search(items, docs, k):
    def terms(text):
        return re.findall("[0-9a-z\x80-\U0010ffff]+", "".join(c.lower() if c.isascii() else c for c in text or ""))

    held = [(d, collections.Counter(terms(t))) for d, t in docs if terms(t)]
    total = sum(sum(c.values()) for _, c in held)
    spread = collections.Counter(t for _, c in held for t in c)
    out = []
    for i in {i for i, _ in items}:
        scored = []
        for d, c in held:
            size = 10 + 90 * sum(c.values()) * len(held) // total
            own = {t for j, text in items if i == j for t in terms(text)}
            score = sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * spread[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * size)) for t in own)
            scored += [(-score, d is None, d)] if score else []
        out += [(i, n + 1, d, -s) for n, (s, _, d) in enumerate(sorted(scored, key=lambda x: (x[0], x[1], x[2] or 0))[:k])]
    return sorted(out, key=str)


@pytest.mark.parametrize("block", [1 << 15, 7])
def test_search_finds_the_best_documents(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block)
    docs = [*mixed_rows(), (7, "café x1"), (7, "café x1"), (None, "café x1")]
    items = [(1, "CAFÉ, x1!"), (1, "Beta"), (2, "the the of"), (3, None), (4, "-- !"), (5, "unseen words"), (None, "café"), (6, "caFÉ x1 end one")]
    found = lexical_search.best_documents(table(spark, items, 2).withColumnRenamed("doc_id", "item_id").drop("item"), table(spark, docs), k=6)
    assert sorted((tuple(r) for r in found.collect()), key=str) == brute_search(items, docs, 6)
    assert lexical_search.best_documents(found.selectExpr("item_id", "'a' AS text"), table(spark, [])).count() == 0
    assert lexical_search.best_documents(found.where("false").selectExpr("item_id", "'a' AS text"), table(spark, docs)).count() == 0


def test_pairs_under_the_bound_are_left_out():
    rnd = np.random.default_rng(1)
    docs, items = rnd.integers(0, 100, (300, 40)) * (rnd.random((300, 40)) < 0.1), rnd.integers(0, 50, (90, 40)) * (rnd.random((90, 40)) < 0.1)
    best, ids = np.zeros((90, 3), np.int64), np.full((90, 3), -1)
    lexical_search._descend(lexical_search._tree(items.astype(float)), lexical_search._tree(docs.astype(float)), np.arange(300), best, ids)
    assert (best == -np.sort(-(items @ docs.T), axis=1)[:, :3]).all()
