"""Parsing of awkward input, also in a session zone with summer time. All input is made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crestline.functions import documents, text, times
from crestline.plans.revenue import payout_rows
from crestline.plans.staging import daily_plan_revenue


@pytest.fixture(params=["UTC", "America/New_York"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def _one(spark, value, column):
    return spark.createDataFrame([(value,)], "x string").select(column(F.col("x")).alias("y")).first()["y"]


def test_times_do_not_depend_on_the_session_zone(spark, zone):
    assert _one(spark, "2024-11-03T06:30:00Z", times.parse_iso_utc) == dt.datetime(2024, 11, 3, 6, 30)
    assert _one(spark, "2024-03-10T02:30:00Z", times.parse_iso_utc) == dt.datetime(2024, 3, 10, 2, 30)
    lines = spark.createDataFrame([("a", "2024-03-10 02:30:00 UTC", "1", "x")], "shop string, charge_creation_time string, partner_sale string, charge_type string")
    assert payout_rows(lines).first()["charged_at"] == dt.datetime(2024, 3, 10, 2, 30)


def test_parameters_behind_the_fragment_are_not_read(spark):
    assert _one(spark, "https://e.com/p#/a?utm_source=z", lambda c: text.query_param(c, "utm_source")) is None
    assert _one(spark, "https://e.com/p?utm_source=y#/a?utm_source=z", lambda c: text.query_param(c, "utm_source")) == "y"


def test_attribute_arrays_keep_whole_elements(spark):
    def names(value):
        found = _one(spark, value, documents.attributes)
        return None if found is None else [e and e["name"] for e in found]

    assert names('[{"name":"a","value":1}, 5, null, {"name":"b"}]') == ["a", None, None, "b"]
    assert names('{"name":"a"}') is None
    assert names("[]") == []
    assert names('[{"name":"a"') is None


def test_documents_with_stray_text_are_invalid(spark):
    assert _one(spark, '{"attempt":"1"}] x', lambda c: documents.parse_strict(c, documents.TASK_METADATA)) is None
    assert _one(spark, '{"attempt":"1"}', lambda c: documents.parse_strict(c, documents.TASK_METADATA))["attempt"] == "1"


def test_very_large_prices_do_not_stop_the_job(spark):
    def daily(value):
        return _one(spark, value, lambda c: daily_plan_revenue(c.cast("double"), F.lit("monthly")))

    assert round(daily("3e10"), 2) == 10**9
    assert daily("1e30") is None
