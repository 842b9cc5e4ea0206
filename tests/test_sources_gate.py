"""Lookup files, changed source columns, flattened documents and the tests that guard published tables.

All rows here are made up for the tests."""

import datetime as dt
import decimal
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from crestline import jobs
from crestline.operators import json_paths
from crestline.plans import  lookups
from crestline.sources.tables import schema_drift, Sources
from tests.conftest import data_dir
from tests.fixtures import install, make, ts


def scratch(name):
    return os.path.join(tempfile.mkdtemp(prefix=f"{name}-", dir="/tmp"), name)


LINES = [
    ("contract_shops.csv", ["ignored header", '  a-shop ,"1.50", 2020-01-31 ,', "a-shop,2,2020-01-01,", "A-shop,2,2020-01-01,2021-01-01", "b,2,2020-02-30,",
                            "c,two,2020-01-01,", "d,2,2020-01-01", "e,2,2020-01-01,,", 'f,"2,2020-01-01,', "g,2,20200101,", "", "  \t", ",2,2020-01-01,", "h,2,2020-01-01,soon"]),
    ("funnel_steps.csv", ["x", '" Said ""hi"", twice ",act,1,flow', "n,act,2,flow", "n,act,2,other", "n,late,2.5,flow"]),
    ("staff_shops.csv", ["x", '""', "q"]),
    ("unknown.csv", ["x", "y"]),
]


def test_lookup_lines_are_typed_and_checked(spark):
    rows = [(f"{name}{i}", name, i + 1, line) for name, lines in LINES for i, line in enumerate(lines)]
    target = scratch("lookups")
    got = {r["line_id"]: r for r in lookups.load(spark.createDataFrame(rows, "line_id string, file_name string, line_no int, line string"), target).collect()}
    valid = {k: tuple(v for v in r[2:-1] if v is not None) for k, r in got.items() if r["is_valid"]}
    assert valid == {
        "contract_shops.csv1": ("a-shop", decimal.Decimal("1.50"), dt.date(2020, 1, 31)),
        "contract_shops.csv3": ("A-shop", 2, dt.date(2020, 1, 1), dt.date(2021, 1, 1)),
        "funnel_steps.csv1": ('Said "hi", twice', "act", 1, "flow"), "funnel_steps.csv3": ("n", "act", 2, "other"), "staff_shops.csv2": ("q",)}
    assert len(got) == 18 - 1 + 0 and all(v is None for r in got.values() if not r["is_valid"] for v in r[2:-1])
    assert [tuple(r) for r in lookups.read(spark, target, "staff_shops").collect()] == [("q",)]
    assert spark.read.parquet(f"{target}/quarantine").count() == len(got) - len(valid)


def test_an_added_column_reaches_the_staged_shops(spark):
    root = scratch("raw")
    for name in os.listdir(data_dir("0.001")):
        df = spark.read.parquet(f"{data_dir('0.001')}/{name}")
        if name == "shop_installs.parquet":
            df = df.withColumns({"Referral": F.concat(F.lit("r-"), "install_id"), "Status_": F.lit(1), "loader_id": F.lit(1)})
        if name == "fx_rates.parquet":
            df = df.limit(0).select(F.col("value").cast("string").alias("VALUE"), "base_currency_id", "rate_date")
        df.write.parquet(f"{root}/{name}")
    changed = {(r[0], r[1]): tuple(r[2:]) for r in jobs.source_schema_drift(spark, root).where("change <> 'none'").collect()}
    assert changed == {
        ("shop_installs", "referral"): (None, "string", "added"), ("shop_installs", "status_"): (None, "int", "added"), ("shop_installs", "loader_id"): (None, "int", "added"),
        ("fx_rates", "value"): ("double", "string", "retyped"), ("fx_rates", "quote_currency_id"): ("string", None, "missing")}
    shops = jobs.stg_shops(spark, root)
    assert shops.columns == [*jobs.stg_shops(spark, data_dir("0.001")).columns, "referral", "status_"]
    assert shops.where("install_id IS NOT NULL AND referral <> concat('r-', install_id)").isEmpty()
    assert shops.where("referral IS NOT NULL").count() == shops.where("install_id IS NOT NULL").count() > 0


def test_declared_columns_can_be_given(spark):
    rows = schema_drift(Sources(spark, data_dir("0.001")), {"fx_rates": "value double, note string"}).collect()
    assert {r["column_name"]: r["change"] for r in rows} == {
        "value": "none", "note": "missing", "base_currency_id": "added", "quote_currency_id": "added", "rate_date": "added"}


def test_documents_of_any_depth_are_flattened(spark):
    deep = {"end": "x"}
    for _ in range(70):
        deep = {"d": deep}
    docs = [json.dumps({"a": {"b": 99.0, "C-d": [1.5, {"e": None}]}, "a_b": "", "id": 5, "t": True, "n": None}), json.dumps({"a": "text", "deep": deep}),
            '{"a":{"b":1e3,"c":0.00000010,"g":1.2e-9,"q\\"x\'":"odd"}}', '{"lost":1} junk', '{"lost":1}] junk', '{"lost":', None, "[1]", '{"empty":{}}']
    df = spark.createDataFrame(list(enumerate(docs)), "id long, doc string")
    flat = json_paths.flatten(df, "doc", ["id"])
    long = "_".join(["deep", *["d"] * 70, "end"])
    assert flat.columns == ["id", "a", "a_c_d", "a_b", "a_c", "a_g", 'a_q"x', "a_b_2", long, "id_2", "n", "t"]
    got = [{k: v for k, v in r.asDict().items() if v is not None and k != "id"} for r in flat.orderBy("id").collect()]
    assert got == [
        {"a_c_d": '[1.5,{"e":null}]', "a_b": "99", "a_b_2": "", "id_2": "5", "t": "true"}, {"a": "text", long: "x"},
        {"a_b": "1000", "a_c": "0.0000001", "a_g": "0.0000000012", 'a_q"x': "odd"}, {}, {}, {}, {}, {}, {}]
    counts = {r["path"]: r["n_rows"] for r in json_paths.leaf_paths(df, "doc").collect()}
    assert counts["a.b"] == 2 and counts["n"] == 1 and len(counts) == len(flat.columns) - 1


def sources(spark, ids, charges, shops):
    charge = {"shop_subdomain": "s", "subscription_id": "x", "billed_count": 1, "created_at": ts("2024-01-01 00:00:00")}
    return {
        "shop_installs": make(spark, "shop_installs", [install(i, "s", "2024-01-01 00:00:00") for i in ids]),
        "usage_charges": make(spark, "usage_charges", [charge | {"charge_id": c} for c in charges]),
        "stg_profiles": spark.createDataFrame([(s,) for s in shops], "shop_subdomain string")}
