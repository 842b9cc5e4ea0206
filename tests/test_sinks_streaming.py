"""Incremental, merge and streaming jobs: batching, reruns and restarts change nothing."""

import datetime as dt
import json
import os
import random
import tempfile

from pyspark.sql import functions as F

from crestline.sources import sinks
from crestline.streaming import feeds


def fresh_dir(label: str) -> str:
    return tempfile.mkdtemp(prefix=f"{label}-", dir="/tmp")


def _changes(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [
        ("d1", "s1", "active", False, t),
        ("d2", "s2", "active", False, t),
        ("d1", "s1", "uninstalled", False, t + dt.timedelta(days=1)),
        ("d2", "s2", "active", True, t + dt.timedelta(days=2)),
        ("d3", "s3", "active", None, t + dt.timedelta(days=2)),
        ("d4", "s4", "active", False, t + dt.timedelta(days=3)),
    ]
    return spark.createDataFrame(rows, "install_id string, shop_subdomain string, status string, is_deleted boolean, loaded_at timestamp_ntz")


def _state(table):
    return sorted((r["install_id"], r["status"]) for r in table.read().collect())


def test_merge_in_one_or_many_batches_gives_the_same_target(spark):
    feed = _changes(spark)
    one = sinks.VersionedTable(spark, fresh_dir("one"))
    one.merge(feed, "install_id", "loaded_at", "is_deleted")
    many = sinks.VersionedTable(spark, fresh_dir("many"))
    for day in sorted({r[0] for r in feed.select(F.to_date("loaded_at")).collect()}):
        batch = feed.where(F.to_date("loaded_at") == F.lit(day))
        many.merge(batch, "install_id", "loaded_at", "is_deleted")
        many.merge(batch, "install_id", "loaded_at", "is_deleted")  # re-applying changes nothing
    assert _state(one) == _state(many) == [("d1", "uninstalled"), ("d3", "active"), ("d4", "active")]


def test_incremental_load_appends_only_newer_rows(spark):
    feed = _changes(spark).select("install_id", "loaded_at")
    target = os.path.join(fresh_dir("inc"), "t")
    first = sinks.append_newer(spark, feed.where(F.col("loaded_at") < F.lit(dt.datetime(2024, 1, 3))), target)
    assert first.count() == 3
    again = sinks.append_newer(spark, feed, target)
    assert again.count() == 3
    assert sinks.append_newer(spark, feed, target).count() == 0
    assert spark.read.parquet(target).count() == feed.count()


EVENT_SCHEMA = "event_id string, feed string, user_id string, action string, event_ts timestamp_ntz, received_at timestamp_ntz"


def _write_event_files(spark, folder, parts):
    for i, rows in enumerate(parts):
        spark.createDataFrame(rows, EVENT_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))


def test_event_ingest_survives_a_restart_without_loss_or_repeats(spark):
    t = dt.datetime(2024, 1, 1)
    # Made-up events for the test; e1 is delivered twice, the copy arriving later.
    first = [("e1", "flow", "s1", " Workflow_Save ", t, t), ("e2", "workflow", "s1", "create", t, t)]
    second = [("e1", "flow", "s1", "workflow_save", t, t + dt.timedelta(days=1)),
              ("e3", "workflow", "s2", "test", t - dt.timedelta(days=30), t + dt.timedelta(days=1))]
    src, base = fresh_dir("events-src"), fresh_dir("events-out")
    _write_event_files(spark, src, [first])
    glob = os.path.join(src, "part*")
    target, progress = os.path.join(base, "table"), os.path.join(base, "progress")
    feeds.ingest_events(spark, glob, target, progress, EVENT_SCHEMA)
    spark.createDataFrame(second, EVENT_SCHEMA).coalesce(1).write.parquet(os.path.join(src, "part1"))
    out = feeds.ingest_events(spark, glob, target, progress, EVENT_SCHEMA)
    got = sorted((r["event_id"], r["action"], r["received_at"]) for r in out.collect())
    assert got == [("e1", "workflow_save", t), ("e2", "create", t), ("e3", "test", t + dt.timedelta(days=1))]
    # A rerun with nothing new leaves the table as it was.
    again = feeds.ingest_events(spark, glob, target, progress, EVENT_SCHEMA)
    assert again.count() == 3


def test_event_ingest_keeps_the_copy_received_first_in_any_order(spark):
    t, hour = dt.datetime(2024, 1, 1), dt.timedelta(hours=1)
    # Made-up deliveries of the same events, the earliest copies in later batches.
    batches = [
        [("e1", "flow", "s1", "a", t, t + 9 * hour), ("e2", "flow", "s1", "b", t, t + hour), ("e3", "flow", "s1", "c", None, None)],
        [("e1", "flow", "s1", "a", t, t + 5 * hour), ("e2", "flow", "s1", "b", t, t + 2 * hour)],
        [("e1", "flow", "s1", "a", t, t + 7 * hour), ("e3", "flow", "s1", "c", None, t)],
        [("e1", "flow", "s1", "a", t, t + 3 * hour), ("e4", "flow", None, "d", t + 48 * hour, t)],
    ]
    src, base = fresh_dir("order-src"), fresh_dir("order-out")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, EVENT_SCHEMA).coalesce(1).write.parquet(os.path.join(src, f"part{i}"))
        out = feeds.ingest_events(spark, os.path.join(src, "part*"), f"{base}/table", f"{base}/progress", EVENT_SCHEMA)
    assert sorted((r["event_id"], r["received_at"]) for r in out.collect()) == [
        ("e1", t + 3 * hour), ("e2", t + hour), ("e3", t), ("e4", t)]


def test_funnel_state_takes_the_earliest_time_even_when_late(spark):
    t = dt.datetime(2024, 1, 10)
    first = [("e1", "workflow", "s1", "create", t, t), ("e2", "flow", "s1", "dashboard_view", t, t)]
    late = [("e3", "workflow", "s1", "create", t - dt.timedelta(days=5), t + dt.timedelta(days=1)),
            ("e4", "workflow", None, "create", t, t)]
    src, base = fresh_dir("funnel-src"), fresh_dir("funnel-out")
    spark.createDataFrame(first, EVENT_SCHEMA).coalesce(1).write.parquet(os.path.join(src, "part0"))
    glob = os.path.join(src, "part*")
    target, progress = os.path.join(base, "table"), os.path.join(base, "progress")
    feeds.funnel_firsts(spark, glob, target, progress, EVENT_SCHEMA)
    spark.createDataFrame(late, EVENT_SCHEMA).coalesce(1).write.parquet(os.path.join(src, "part1"))
    out = feeds.funnel_firsts(spark, glob, target, progress, EVENT_SCHEMA)
    assert [tuple(r) for r in out.collect()] == [("s1", "workflow", "create", t - dt.timedelta(days=5))]


TASK_SCHEMA = "task_id string, shop_subdomain string, status string, created_at timestamp_ntz, metadata string"


def test_daily_task_usage_ignores_replays(spark):
    t = dt.datetime(2024, 1, 1, 12)
    billable = '{"trigger": {"step_type": "input"}, "unbillable_reason": null, "parents": []}'
    child = '{"trigger": {"step_type": "input"}, "parents": [{"task_id": "t1"}]}'
    rows1 = [("t1", "s1", "success", t, billable), ("t2", "s1", "success", t, child), ("t3", "s1", "ready", t, billable)]
    rows2 = [("t1", "s1", "success", t, billable), ("t4", "s1", "success", t, '{"trigger": ')]
    src, base = fresh_dir("tasks-src"), fresh_dir("tasks-out")
    spark.createDataFrame(rows1, TASK_SCHEMA).coalesce(1).write.parquet(os.path.join(src, "part0"))
    glob = os.path.join(src, "part*")
    target, progress = os.path.join(base, "table"), os.path.join(base, "progress")
    feeds.daily_task_usage(spark, glob, target, progress, TASK_SCHEMA)
    spark.createDataFrame(rows2, TASK_SCHEMA).coalesce(1).write.parquet(os.path.join(src, "part1"))
    out = feeds.daily_task_usage(spark, glob, target, progress, TASK_SCHEMA)
    assert [tuple(r) for r in out.collect()] == [("s1", dt.date(2024, 1, 1), 1, 4)]


def test_daily_task_usage_counts_late_tasks_of_any_month(spark):
    rnd = random.Random(6)
    meta = '{"trigger": {"step_type": "%s"}, "parents": [{"task_id": "r%d"}]}'
    rows = [(f"t{i}", f"s{i % 3}", "success", dt.datetime(2024, 1, 30) + dt.timedelta(hours=rnd.randrange(200)), meta % (rnd.choice(("input", "output")), rnd.randrange(60))) for i in range(300)]
    want = {}
    for task, shop, _, at, metadata in rows:
        runs, ids = want.setdefault((shop, at.date()), (set(), set()))
        ids.add(task)
        if '"input"' in metadata:
            runs.add(metadata.split('"r')[1])
    src, base = fresh_dir("usage-src"), fresh_dir("usage-out")
    for i in range(3):
        # Each batch holds tasks of all days, and repeats some of the one before.
        spark.createDataFrame(rows[max(0, i * 100 - 20) : (i + 1) * 100], TASK_SCHEMA).coalesce(1).write.parquet(os.path.join(src, f"part{i}"))
        out = feeds.daily_task_usage(spark, os.path.join(src, "part*"), f"{base}/table", f"{base}/progress", TASK_SCHEMA)
    assert sorted(map(tuple, out.collect())) == sorted((*key, len(runs), len(ids)) for key, (runs, ids) in want.items())


def test_rerunning_a_ledger_day_replaces_it(spark):
    from crestline.plans.revenue import write_ledger

    path = os.path.join(fresh_dir("ledger"), "t")
    schema = "dt date, shop_subdomain string, daily_plan_revenue double, daily_usage_revenue double, inc_amount double"
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    both = spark.createDataFrame([(d1, "s1", 1.0, 0.0, 1.0), (d2, "s1", 1.0, 0.5, 1.5)], schema)

    def stored():
        return sorted((r["dt"], r["inc_amount"]) for r in spark.read.parquet(path).collect())

    write_ledger(both, path, d1)
    write_ledger(both, path, d2)
    write_ledger(spark.createDataFrame([(d2, "s1", 1.0, 0.7, 1.7)], schema), path, d2)
    assert stored() == [(d1, 1.0), (d2, 1.7)]
    write_ledger(spark.createDataFrame([], schema), path, d2)
    assert stored() == [(d1, 1.0)]


def test_payout_import_quarantines_bad_times(spark):
    from crestline.plans.revenue import import_payouts

    # Made-up export lines for the test.
    lines = [("A.myshopify.com", "2024-01-01 10:00:00 UTC", "5.25", "recurring"),
             ("b.myshopify.com", "yesterday", "1.00", "one_time"),
             ("c.myshopify.com", "2024-02-30 00:00:00 UTC", "", "one_time")]
    raw = spark.createDataFrame(lines, "shop string, charge_creation_time string, partner_sale string, charge_type string")
    base = fresh_dir("payouts")
    import_payouts(raw, os.path.join(base, "rows"), os.path.join(base, "quarantine"))
    good = spark.read.parquet(os.path.join(base, "rows")).collect()
    bad = spark.read.parquet(os.path.join(base, "quarantine")).collect()
    assert [(r["shop_subdomain"], str(r["amount"])) for r in good] == [("a", "5.25")]
    assert sorted(r["shop_subdomain"] for r in bad) == ["b", "c"]


def test_changes_without_a_load_time_count_as_oldest(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [("d1", "s1", "active", False, None), ("d2", "s2", "active", False, None),
            ("d2", "s2", "uninstalled", False, t), ("d3", "s3", "active", False, t)]
    feed = spark.createDataFrame(rows, "install_id string, shop_subdomain string, status string, is_deleted boolean, loaded_at timestamp_ntz")
    table = sinks.VersionedTable(spark, fresh_dir("nulls"))
    table.merge(feed, "install_id", "loaded_at", "is_deleted")
    table.merge(feed, "install_id", "loaded_at", "is_deleted")
    assert _state(table) == [("d1", "active"), ("d2", "uninstalled"), ("d3", "active")]


def test_merge_keeps_changes_that_share_the_mark_or_come_late_without_a_load_time(spark):
    t, schema = dt.datetime(2024, 1, 1), "install_id string, shop_subdomain string, status string, is_deleted boolean, loaded_at timestamp_ntz"
    table = sinks.VersionedTable(spark, fresh_dir("split"))
    for rows in (
        [("d1", "s1", "active", False, t), ("d4", "s4", "active", True, t)],
        [("d2", "s2", "active", False, t)],
        [("d3", "s3", "active", False, None), ("d1", "s1", "old", False, None), ("d4", "s4", "old", False, None)],
    ):
        table.merge(spark.createDataFrame(rows, schema), "install_id", "loaded_at", "is_deleted")
    assert _state(table) == [("d1", "active"), ("d2", "active"), ("d3", "active")]


def test_a_first_batch_with_no_load_times_commits(spark):
    rows = [("d1", "s1", "active", False, None)]
    feed = spark.createDataFrame(rows, "install_id string, shop_subdomain string, status string, is_deleted boolean, loaded_at timestamp_ntz")
    table = sinks.VersionedTable(spark, fresh_dir("allnull"))
    assert table.merge(feed, "install_id", "loaded_at", "is_deleted")
    assert table.current()[1] is None
    assert _state(table) == [("d1", "active")]


def test_revenue_jobs_write_their_tables(spark):
    from crestline import jobs
    from tests.conftest import data_dir

    base, root = tempfile.mkdtemp(prefix="revenue-", dir="/tmp"), data_dir("0.001")
    first = jobs.daily_revenue_ledger(spark, root, f"{base}/ledger").count()
    jobs.daily_revenue_ledger(spark, root, f"{base}/ledger")
    assert spark.read.parquet(f"{base}/ledger").count() == first > 0
    good = jobs.partner_payout_import(spark, root, f"{base}/import").count()
    lines = spark.read.parquet(f"{root}/partner_payouts.parquet").count()
    assert good + spark.read.parquet(f"{base}/import/quarantine").count() == lines


def test_days_recorded_one_by_one_give_the_batch_counts(spark):
    from crestline.plans import tasks
    from crestline.settings import Settings

    rnd = random.Random(2)
    rows = []
    for i in range(600):
        parents = json.dumps([{"task_id": f"t{rnd.randrange(i)}"}]) if i and rnd.random() < 0.6 else "[]"
        rows.append((f"t{i}", f"s{rnd.randrange(4)}", "success", dt.datetime(2024, 3, 1) + dt.timedelta(hours=rnd.randrange(24 * 120)),
                     f'{{"trigger": {{"step_type": "{rnd.choice(("input", "input", "output"))}"}}, "parents": {parents}}}'))
    log, s = spark.createDataFrame(rows, TASK_SCHEMA), Settings(as_of=dt.datetime(2024, 6, 20))
    want = sorted(map(tuple, tasks.shop_trailing_usage(tasks.classify_tasks(tasks.parsed_tasks(log)), s).collect()))
    path, last = f"{fresh_dir('runs')}/days", dt.date(2024, 6, 19)
    tasks.record_runs(log.where(F.col("created_at") < F.lit(last)), path)
    for _ in range(2):
        tasks.record_runs(log, path, last)
        assert sorted(map(tuple, tasks.recorded_usage(spark, path, s).collect())) == want


def test_streamed_nth_run_equals_the_batch_result_for_late_and_replayed_tasks(spark):
    from crestline.plans import tasks

    rnd = random.Random(4)
    ok = '{"trigger": {"step_type": "input"}}'
    rows = [(f"t{i}", rnd.choice(("busy", "busy", f"s{i % 30}", None)), "success", dt.datetime(2024, 1, 1) + dt.timedelta(minutes=rnd.randrange(500)), ok) for i in range(400)]
    src, base = fresh_dir("nth-src"), fresh_dir("nth-out")
    glob = os.path.join(src, "part*")
    for i in range(3):
        # Tasks arrive in no order, and each batch repeats some of the one before.
        part = spark.createDataFrame(rows[max(0, i * 130 - 40) : (i + 1) * 130 + 10], TASK_SCHEMA)
        part.coalesce(1).write.parquet(os.path.join(src, f"part{i}"))
        out = feeds.nth_run(spark, glob, f"{base}/table", f"{base}/progress", TASK_SCHEMA, n=5)
    batch = tasks.nth_billable_run(tasks.classify_tasks(tasks.parsed_tasks(spark.createDataFrame(rows, TASK_SCHEMA))), 5)
    assert sorted(map(str, out.collect())) == sorted(map(str, batch.collect()))
