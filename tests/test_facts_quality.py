"""Merchant facts and KPIs against brute-force recomputation; the quality suite catches faults."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from crestline import jobs
from crestline.plans import facts, quality, revenue, weekly
from crestline.plans.workspace import Workspace
from crestline.settings import Settings
from crestline.sources import sinks
from tests.compare import duck
from tests.fixtures import install, make, ts


def test_merchant_facts_agree_with_brute_force(spark, sf001):
    merchants = {r["shop_subdomain"]: r for r in jobs.merchant_facts(spark, sf001).collect()}
    con = duck(sf001)
    live = dict(con.execute(
        "SELECT shop_subdomain, count(*) FROM workflows WHERE is_deleted = FALSE GROUP BY 1").fetchall())
    shops = {r[0] for r in con.execute(
        "SELECT DISTINCT shop_subdomain FROM shop_installs WHERE is_deleted = FALSE "
        "AND created_at < TIMESTAMP '2026-07-01 00:00:00' "
        "AND shop_subdomain NOT IN (SELECT shop_subdomain FROM special_accounts WHERE kind = 'staff')").fetchall()}
    assert set(merchants) == shops
    usage = {r["shop_subdomain"]: r["runs_total"] for r in jobs.shop_trailing_usage(spark, sf001).collect()}
    for shop, row in merchants.items():
        assert row["live_workflows"] == live.get(shop, 0)
        assert row["runs_total"] == usage.get(shop, 0)
        if row["first_billable_run_at"] is not None:
            assert row["days_to_first_use"] == (row["first_billable_run_at"].date() - row["first_installed_at"].date()).days


def test_kpi_snapshot_is_built_from_its_parts(spark, sf001):
    snap = jobs.kpi_snapshot(spark, sf001).collect()
    assert len(snap) == 1
    row = snap[0]
    live = jobs.merchant_facts(spark, sf001).where("install_status = 'active'").cache()
    assert row["snapshot_date"] == dt.date(2026, 7, 1)
    assert row["activated_shops"] == live.where("is_activated").count()
    assert row["heavy_usage_shops"] == live.where(F.col("runs_30d") >= 50).count()
    assert row["active_users"] == live.count()
    assert row["shops_with_enabled_workflow"] == live.where("enabled_workflows > 0").count()
    workflows = spark.read.parquet(f"{sf001}/workflows.parquet").where("NOT is_deleted AND enabled").join(live, "shop_subdomain", "left_semi")
    report_cards = workflows.where("template = 'shopify/order/send_order_report_card_email'").count()
    assert row["live_workflows"] == workflows.count() - report_cards and report_cards > 0
    churn = jobs.churn_counts(spark, sf001).first()
    assert (row["churned_users"], row["churned_customers"]) == (churn["churned_users"], churn["churned_customers"])
    assert row["arr"] == jobs.arr_run_rate(spark, sf001).first()["arr"]


def test_weekly_snapshots_equal_runs_on_their_days(spark, sf001):
    days = [dt.date(2023, 4, 2), dt.date(2025, 3, 9), dt.date(2026, 6, 28)]
    got = {r["snapshot_date"]: r for r in weekly.kpi_snapshots(Workspace(spark, sf001), dt.date(2020, 1, 5), days[-1]).collect()}
    assert len(got) == (days[-1] - dt.date(2020, 1, 5)).days // 7 + 1
    for day in days:
        known = {t: spark.read.parquet(f"{sf001}/{t}.parquet").where(F.col("created_at") < F.lit(day)) for t in ("workflows", "run_tasks")}
        alone = Workspace(spark, sf001, Settings(as_of=dt.datetime.combine(day, dt.time())), known).kpi_snapshot.first()
        assert tuple(got[day])[:-1] == tuple(alone)[:-1] and abs(got[day]["arr"] - alone["arr"]) < 0.02


def test_history_unions_older_layouts(spark):
    path = f"{tempfile.mkdtemp(prefix='snapshots-', dir='/tmp')}/kpis"
    days = [dt.date(2024, 1, d) for d in (7, 14, 21, 28)]
    sinks.append_snapshot(spark.createDataFrame([(5, 1)], "customers int, users int"), path, days[0], layout=1)
    sinks.append_snapshot(spark.createDataFrame([(6, 7)], "paying int, users int"), path, days[1], layout=2)
    # From the third layout on, `customers` counts something else, and a column is new.
    sinks.append_snapshot(spark.createDataFrame([(8, 9, 3)], "paying int, customers int, churned int"), path, days[2], layout=3)
    sinks.append_snapshot(spark.createDataFrame([(1, 1)], "paying int, users int"), path, days[3], layout=3)

    def history():
        found = sinks.read_snapshots(spark, path, ["snapshot_date", "paying", "customers", "churned"], {2: {"customers": "paying"}})
        return [tuple(r) for r in found.orderBy("snapshot_date").collect()]

    assert history() == [(days[0], 5, None, None), (days[1], 6, None, None), (days[2], 8, 9, 3), (days[3], 1, None, None)]
    sinks.append_snapshot(spark.createDataFrame([], "paying int"), path, days[3], layout=3)
    assert len(history()) == 3
    both = spark.createDataFrame([(days[1], 2), (days[3], 4)], "snapshot_date date, paying int")
    sinks.append_snapshots(both, path, layout=3)
    assert [r[1] for r in history()] == [5, 2, 8, 4]


def test_paying_customers_are_those_of_the_last_full_month(spark):
    """Four shops without a plan price; only usage charges make them pay (all values made up)."""
    free = {"plan_name": "free", "plan_price": "", "plan_interval": "every_30_days"}
    installs = make(spark, "shop_installs", [install(f"i{n}", f"s{n}", "2024-01-01", billing=free) for n in range(4)])
    when = {"s0": "2024-04-30 23:59:59", "s1": "2024-05-01 00:00:00", "s2": "2024-05-31 23:59:59", "s3": "2024-06-01 00:00:00"}
    charges = make(spark, "usage_charges", [
        {"charge_id": shop, "shop_subdomain": shop, "created_at": ts(t), "billed_amount": 2.0} for shop, t in when.items()])
    ledger = revenue.last_month_ledger(installs, charges, make(spark, "special_accounts", []), Settings(as_of=dt.datetime(2024, 6, 15, 12)))
    assert {(r["shop_subdomain"], r["dt"], r["inc_amount"]) for r in ledger.collect()} == {
        ("s1", dt.date(2024, 5, 1), 2.0), ("s2", dt.date(2024, 5, 31), 2.0)}


def test_kpis_count_shops_whose_latest_install_is_active(spark):
    activity = spark.createDataFrame(
        [("a", "active", True, 50, 4, 3), ("b", "active", None, 49, 0, 0), ("c", "active", False, None, None, None), ("d", "uninstalled", True, 90, 7, 7)],
        "shop_subdomain string, install_status string, is_activated boolean, runs_30d long, enabled_workflows long, own_enabled_workflows long")
    ledger = spark.createDataFrame([("a",), ("a",), ("d",)], "shop_subdomain string")
    churn = spark.createDataFrame([(5, 2)], "churned_users long, churned_customers long")
    arr = spark.createDataFrame([(12.5,)], "arr double")
    row = facts.kpi_snapshot(activity, ledger, churn, arr, Settings(as_of=dt.datetime(2024, 6, 15))).first()
    assert tuple(row) == (dt.date(2024, 6, 15), 1, 1, 1, 2, 3, 3, 5, 2, 12.5)


def test_quality_suite_reports_injected_faults(spark):
    shops = spark.createDataFrame(
        [("s1", dt.datetime(2024, 1, 1), False), ("s1", None, False), (None, dt.datetime(2024, 1, 2), False)],
        "shop_subdomain string, first_installed_at_utc timestamp_ntz, is_custom_app boolean",
    )
    wf = spark.createDataFrame([("w1", "s1"), ("w2", "ghost")], "workflow_id string, shop_subdomain string")
    charges = spark.createDataFrame([("c1", "s1", dt.datetime(2024, 1, 1))], "charge_id string, shop_subdomain string, charged_at_pt timestamp_ntz")
    steps = spark.createDataFrame(
        [("x1", "w1", "input", 1), ("x2", "w1", "sideways", 0), ("x3", "w1", None, None)],
        "workflow_step_id string, workflow_id string, step_type string, position_in_workflow int")
    rates = spark.createDataFrame([("USD", 1.0), ("EUR", -0.5), ("EUR", None)], "currency string, rate double")
    models = {
        "currency_rates": rates, "stg_shops": shops, "stg_workflows": wf, "stg_billing_accounts": shops.select("shop_subdomain"),
        "stg_entitlements": shops.select("shop_subdomain"), "mart_charges": charges,
        "mart_workflows": wf.select("workflow_id").limit(1), "mart_workflow_steps": steps,
        "mart_shops": shops.withColumn("is_pql", F.when(F.col("shop_subdomain").isNull(), True)),
    }
    got = {(r["test_name"], r["table_name"], r["column_name"]): r["failures"] for r in quality.quality_suite(models, 5).collect()}
    assert got[("not_null", "stg_shops", "shop_subdomain")] == 1
    assert got[("not_null", "stg_shops", "first_installed_at_utc")] == 1
    assert got[("unique", "stg_shops", "shop_subdomain")] == 1
    assert got[("relationships", "stg_workflows", "shop_subdomain")] == 1
    assert got[("row_count_floor", "stg_shops", None)] == 2
    assert got[("not_null_share", "mart_shops", "first_installed_at_utc")] == 1
    assert got[("not_null_share", "mart_shops", "is_pql")] == 1
    assert got[("relationships", "mart_charges", "shop_subdomain")] == 0
    assert got[("not_null", "currency_rates", "rate")] == 1
    assert got[("unique", "currency_rates", "currency")] == 1
    assert got[("accepted_values", "mart_workflow_steps", "step_type")] == 1
    assert got[("accepted_range", "currency_rates", "rate")] == 1
    assert got[("accepted_range", "mart_workflow_steps", "position_in_workflow")] == 1
    assert got[("equal_rowcount", "mart_workflows", None)] == 1
    assert got[("equal_rowcount", "mart_shops", None)] == 0
    ws = Workspace(spark, None, Settings(staged_shop_floor=7))
    ws.model_tables = lambda: models
    assert [r["failures"] for r in ws.quality_suite.where("test_name = 'row_count_floor'").collect()] == [4, 4]
