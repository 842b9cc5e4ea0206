"""Timelines, profile histories, outages and campaign journeys on small made-up rows."""

import datetime as dt
import glob
import os
import random
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from crestline import jobs
from crestline.operators.windows import position_from_latest
from crestline.plans import attribution, timeline
from crestline.settings import Settings
from crestline.sources.sinks import VersionedTable
from crestline.streaming import outages
from tests.conftest import data_dir

START = dt.datetime(2024, 1, 1)


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="timeline-", dir="/tmp")


def test_positions_count_on_over_months_and_missing_times(spark):
    rnd = random.Random(1)
    rows = [(rnd.choice(("busy", "busy", "calm", None)), START + dt.timedelta(days=rnd.randrange(200)) if i % 9 else None, i) for i in range(300)]
    df = spark.createDataFrame(rows, "shop string, at timestamp_ntz, id int")
    got = {r["id"]: r["n"] for r in position_from_latest(df, "shop", "at", [F.col("id")], "n").collect()}
    for shop in ("busy", "calm", None):
        ordered = sorted((r for r in rows if r[0] == shop), key=lambda r: (r[1] is None, START - (r[1] or START), r[2]))
        assert [got[r[2]] for r in ordered] == list(range(1, len(ordered) + 1))


def test_the_timeline_is_sorted_from_file_to_file(spark):
    path = f"{fresh_dir()}/timeline"
    total = jobs.account_timeline(spark, data_dir("0.01"), path).count()
    files = sorted(glob.glob(f"{path}/part-*.parquet"))
    read = [(r["shop_subdomain"], r["position"]) for f in files for r in pq.read_table(f, columns=["shop_subdomain", "position"]).to_pylist()]
    assert len(read) == total > 0
    assert read == sorted(read)


VERSION = "shop_subdomain string, updatedat timestamp_ntz, profile_row_id string, plan_name string, currency string, apps_used string"


def test_profile_versions_loaded_in_parts_give_the_same_history(spark):
    rnd = random.Random(3)
    rows = sorted(
        ((rnd.choice(("a", "a", "b", "c")), START + dt.timedelta(days=10 * rnd.randrange(12)), f"r{i:03}", rnd.choice(("basic", "plus", None)), "USD", None)
         for i in range(80)), key=lambda r: r[1])
    whole = VersionedTable(spark, f"{fresh_dir()}/whole")
    assert timeline.record_versions(whole, spark.createDataFrame(rows, VERSION))
    want = sorted(map(str, timeline.profile_history(whole).collect()))
    parts = VersionedTable(spark, f"{fresh_dir()}/parts")
    # The cuts fall between versions of the same time, too.
    for end in (13, 41, 42, 80):
        assert timeline.record_versions(parts, spark.createDataFrame(rows[:end], VERSION))
    assert sorted(map(str, timeline.profile_history(parts).collect())) == want

    expected, last = [], {}
    newest = {(r[0], r[1]): r for r in sorted(rows, key=lambda r: r[2])}
    for shop, at in sorted(newest):
        plan = newest[shop, at][3]
        if shop not in last or last[shop] != plan:
            expected.append((shop, at, plan))
        last[shop] = plan
    got = timeline.profile_history(whole).select("shop_subdomain", "valid_from", "plan_name").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))


def test_a_repeated_load_leaves_the_history_alone(spark):
    path = f"{fresh_dir()}/history"
    first = sorted(map(str, jobs.profile_history(spark, data_dir("0.001"), path).collect()))
    versions = VersionedTable(spark, path).committed_versions()
    assert sorted(map(str, jobs.profile_history(spark, data_dir("0.001"), path).collect())) == first
    assert VersionedTable(spark, path).committed_versions() == versions


TASKS = "task_id string, shop_subdomain string, status string, created_at timestamp_ntz, metadata string"


def test_outages_are_the_same_in_any_order_of_arrival(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(400):
        workflow, status = rnd.choice(("w1", "w1", "w2", "w3")), rnd.choice(("fail", "fail", "fail", "success"))
        meta = f'{{"trigger": {{"step_type": "input"}}, "is_executed": true, "automation": {{"_id": "{workflow}"}}}}'
        rows.append((f"t{i:03}", f"shop-{workflow}", status, START + dt.timedelta(hours=7 * rnd.randrange(300)), meta))
    expected = []
    for workflow in ("w1", "w2", "w3"):
        series = []
        for r in [*sorted((r for r in rows if r[1] == f"shop-{workflow}"), key=lambda r: (r[3], r[0])), None]:
            if r and r[2] == "fail":
                series.append(r)
                continue
            if len(series) >= 3:
                expected.append((series[0][0], workflow, series[0][1], series[0][3], series[-1][3], len(series), r and r[3]))
            series = []
    src, base = fresh_dir(), fresh_dir()
    rnd.shuffle(rows)
    for i in range(3):
        # Each batch repeats some tasks of the one before.
        part = spark.createDataFrame(rows[max(0, i * 130 - 30) : (i + 1) * 130 + 10], TASKS)
        part.coalesce(1).write.parquet(os.path.join(src, f"part{i}"))
        found = outages.workflow_outages(spark, os.path.join(src, "part*"), f"{base}/table", f"{base}/progress", part.schema)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))


def test_journeys_take_views_of_all_devices_before_the_install(spark):
    schema = "message_id string, anonymous_id string, user_id string, event_ts timestamp_ntz, page_url string, page_referrer string, campaign_source string, campaign_name string"
    site = "https://shop.example"

    def view(i, visitor, user, day, source, path="/"):
        return (f"m{i}", visitor, user, START + dt.timedelta(days=day, hours=12), site + path, None, source, "")

    rows = [
        view(1, "phone", None, 0, "Google"), view(2, "phone", None, 1, "google"), view(3, "phone", "u", 2, None),
        view(4, "laptop", "u", 3, "newsletter"), view(5, "stranger", None, 3, "bing"), view(6, "laptop", "other", 4, "ads"),
        view(7, "laptop", "u", 5, "google"), view(8, "laptop", "u", 6, None, "/install"), view(9, "laptop", "u", 7, "late"),
        view(10, "desk", "v", 7, None, "/install"),
    ]
    found = {r["user_id"]: r for r in attribution.acquisition_journeys(spark.createDataFrame(rows, schema), Settings()).collect()}
    u, v = found["u"], found["v"]
    assert (u["touches"], u["channel_path"], u["days_to_install"]) == (4, "google > newsletter > google", 6)
    assert (u["first_touch_channel"], u["first_touch_campaign"], u["last_touch_channel"]) == ("google", None, "google")
    assert u["first_touch_at_pt"] == START + dt.timedelta(hours=4)
    assert (v["touches"], v["channel_path"], v["first_touch_channel"], v["days_to_install"]) == (0, None, None, None)
