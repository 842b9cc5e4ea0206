"""Generic operators checked against brute-force versions on small built rows."""

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from crestline.operators.joins import next_event
from crestline.operators.json_paths import leaf_paths
from crestline.operators.rowid import with_row_id
from crestline.plans.staging import meta_union


def test_next_event_matches_brute_force_with_a_hot_key(spark):
    rng = random.Random(7)
    base = dt.datetime(2024, 1, 1)
    left, right = [], []
    for i in range(600):
        key = "hot" if i % 3 == 0 else f"k{rng.randrange(20)}"
        left.append((f"l{i}", key, base + dt.timedelta(hours=rng.randrange(24 * 40))))
    for i in range(300):
        key = "hot" if i % 3 == 0 else f"k{rng.randrange(20)}"
        right.append((key, base + dt.timedelta(hours=rng.randrange(24 * 40))))
    right.append(("k1", left[1][2]))  # an exact tie counts as "at or after"
    left.append(("lnull", None, base))
    left += [("lnotime", "k1", None), ("lnone", None, None)]
    events = spark.createDataFrame(left + [(None, *r) for r in [*right, (None, base), ("k1", None)]], "id string, k string, t timestamp_ntz")
    is_left = F.col("id").isNotNull()
    got = {r["id"]: r["nxt"] for r in next_event(events, "k", "t", is_left, ~is_left, "nxt").collect()}
    want = {}
    for lid, k, t in left:
        cands = [t2 for k2, t2 in right if k2 == k and k is not None and t is not None and t2 >= t]
        want[lid] = min(cands) if cands else None
    assert got == want


def test_row_ids_are_consecutive_and_follow_the_order(spark):
    rows = [(i % 7, f"id{i % 50}") for i in range(400)] + [(3, "dup")] * 5
    df = spark.createDataFrame(rows, "a int, b string")
    out = with_row_id(df, [F.col("a"), F.col("b")], partitions=5).collect()
    ids = sorted(r["row_id"] for r in out)
    assert ids == list(range(1, len(rows) + 1))
    by_id = sorted(out, key=lambda r: r["row_id"])
    keys = [(r["a"], r["b"]) for r in by_id]
    assert keys == sorted(keys)


def test_meta_union_keeps_the_largest_multiplicity(spark):
    e = {"name": "n", "value": "v", "status": None}
    f = {"name": "m", "value": "w", "status": "s"}
    rows = [("i1", "s1", json.dumps([e, e, f])), ("i2", "s1", json.dumps([e, f, f, f])), ("i3", "s2", None),
            ("i4", "s3", "not json")]
    df = spark.createDataFrame(rows, "install_id string, shop_subdomain string, meta string")
    got = {r["shop_subdomain"]: [tuple(x) for x in r["meta"]] for r in meta_union(df).collect()}
    assert got == {"s1": [("m", "w", "s")] * 3 + [("n", "v", None)] * 2}


def _brute_paths(docs):
    counts = {}

    def walk(obj, prefix):
        for k, v in obj.items():
            p = f"{prefix}.{k}" if prefix else k
            if isinstance(v, dict):
                walk(v, p)
            else:
                counts[p] = counts.get(p, 0) + 1

    for d in docs:
        try:
            obj = json.loads(d) if d is not None else None
        except ValueError:
            obj = None
        if isinstance(obj, dict):
            walk(obj, "")
    return counts


def test_leaf_paths_match_a_recursive_walk(spark):
    docs = ['{"a": 1, "b": {"C-x": null, "d": {"e": [1, {"f": 2}]}}, "g": "{not an object}"}',
            '{"a": {"z": 1}}', "[1, 2]", "broken {", None, '{"b": {"d": {}}}']
    df = spark.createDataFrame([(d,) for d in docs], "j string")
    got = {r["path"]: (r["column_name"], r["n_rows"]) for r in leaf_paths(df, "j").collect()}
    want = _brute_paths(docs)
    assert {p: n for p, (_, n) in got.items()} == want
    assert got["b.C-x"][0] == "b_c_x"


def test_meta_union_sorts_null_fields_first(spark):
    els = [{"name": "n", "value": "v", "status": "s"}, {"name": "n", "value": "v", "status": None},
           {"name": "a", "value": None, "status": None}]
    df = spark.createDataFrame([("i1", "s1", json.dumps(els))], "install_id string, shop_subdomain string, meta string")
    got = [tuple(x) for x in meta_union(df).first()["meta"]]
    assert got == [("a", None, None), ("n", "v", None), ("n", "v", "s")]
