"""Column utilities, lookups, unions, periods, sorting and checks on small built rows."""

import datetime as dt

from pyspark.sql import functions as F

from crestline.functions import text, times
from crestline.operators import checks, columns
from crestline.operators.joins import id_lookup, union_tagged
from crestline.operators.windows import global_sort
from crestline.sources.seeds import read_seed


def test_reshape_groom_prefix_and_drop(spark):
    df = spark.createDataFrame(
        [("s1", "a", "", dt.datetime(2024, 1, 1), "x", "y")],
        "shop_subdomain string, name string, note string, created_at timestamp_ntz, `GROUP` string, Loaded_At string",
    )
    assert columns.reshape(df, exclude=["note"], rename={"name": "title"}, replace={"title": F.upper("title")}).columns == [
        "shop_subdomain", "title", "created_at", "GROUP", "Loaded_At"]
    assert columns.groom(df, exclude=["NOTE"]).columns == ["shop_subdomain", "name", "created_at"]
    p = columns.prefixed(df.drop("GROUP", "Loaded_At"), "flow")
    assert p.columns == ["flow_name", "flow_note", "flow_at_pt"]
    assert p.first()["flow_note"] is None
    assert columns.drop_prefixed(df, ["na", "no"]).columns == ["shop_subdomain", "created_at", "GROUP", "Loaded_At"]


def test_id_lookup_collapses_unmatched_accounts(spark):
    keys = spark.createDataFrame([("k1",), ("k2",)], "k string")
    accounts = spark.createDataFrame([("k1", 3), ("k1", 7), ("zz", 5), ("yy", 9)], "k string, id int")
    got = {r["k"]: r["max_id"] for r in id_lookup(keys, accounts, "k", "id", "max_id").collect()}
    assert got == {"k1": 7, None: 9}


def test_union_tagged_and_deep_links(spark):
    a = spark.createDataFrame([("s1",)], "shop string")
    b = spark.createDataFrame([("s2", 1)], "shop string, n int")
    out = union_tagged({"flow": a, "workflow": b}).orderBy("shop").collect()
    assert [(r["shop"], r["n"], r["source"]) for r in out] == [("s1", None, "flow"), ("s2", 1, "workflow")]
    link = a.select(text.deep_link("https://admin.example.test/shops/{}/apps", F.col("shop"))).first()[0]
    assert link == "https://admin.example.test/shops/s1/apps"


def test_relative_periods_are_half_open(spark):
    as_of = dt.datetime(2024, 3, 15, 10)
    rows = [(dt.datetime(2024, 2, 1),), (dt.datetime(2024, 2, 29, 23),), (dt.datetime(2024, 3, 1),),
            (dt.datetime(2024, 3, 8),), (dt.datetime(2024, 3, 15, 1),)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    got = df.select(times.in_last_full_month(F.col("t"), as_of), times.in_last_days(F.col("t"), as_of, 7)).collect()
    assert [tuple(r) for r in got] == [(True, False), (True, False), (False, False), (False, True), (False, False)]


def test_global_sort_places_nulls_last(spark):
    df = spark.createDataFrame([(1, "b"), (None, "a"), (2, "a"), (1, "a")], "x int, y string")
    got = [tuple(r) for r in global_sort(df, [("x", "desc"), ("y", "asc")]).collect()]
    assert got == [(2, "a"), (1, "a"), (1, "b"), (None, "a")]


def test_checks_on_small_tables(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "zz")], "n int, v string")
    assert checks.accepted_values(df, "v", ["a", "b"]).count() == 1
    assert checks.accepted_range(df, "n", 1, 2).count() == 1
    assert checks.equal_rowcount(df, df.limit(2)).first()["passed"] is False
    assert checks.row_count_between(df, 2, 3).first()["passed"] is True


def test_seed_csv_trims_and_blanks(spark, tmp_path):
    # A made-up lookup file for the test.
    path = tmp_path / "contracts.csv"
    path.write_text("shop_subdomain,daily_plan_revenue,first_dt,last_dt\n  shop-a , 12.50,2020-01-01,\nshop-b,3,2021-02-03,2022-01-01\n")
    df = read_seed(spark, str(path), "shop_subdomain string, daily_plan_revenue decimal(10,2), first_dt date, last_dt date")
    rows = sorted(tuple(r) for r in df.collect())
    assert rows[0][0] == "shop-a" and rows[0][3] is None and float(rows[0][1]) == 12.5
