"""Hand-computed cases for the edge cases the models must get right."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crestline.functions import lists, numbers, text, times
from crestline.plans.workspace import Workspace
from crestline.settings import Settings
from tests.fixtures import install, make, ts


def one(df, col=None):
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0] if col is None else rows[0][col]


def workspace(spark, as_of=None, **tables):
    overrides = {name: make(spark, name, rows) for name, rows in tables.items()}
    for name in ("shop_installs", "special_accounts", "user_profiles", "workflows", "workflow_steps",
                 "product_events", "fx_rates", "usage_charges", "run_tasks", "page_views", "app_lifecycle",
                 "partner_payouts"):
        overrides.setdefault(name, make(spark, name, []))
    s = Settings() if as_of is None else Settings(as_of=as_of)
    return Workspace(spark, None, s, overrides)


def test_launch_date_survives_other_attributes(spark):
    meta = [{"name": "launchsessiondate", "value": "2024-03-01", "status": "set"},
            {"name": "referrer", "value": "bing", "status": None}]
    ws = workspace(spark, shop_installs=[install("a1", "s1", "2024-01-01 10:00:00", meta=meta)])
    row = one(ws.launch_sessions)
    assert row["launch_session_date"] == dt.date(2024, 3, 1) and row["has_launch_session"]


def test_installs_sharing_a_timestamp_give_one_stable_row(spark):
    rows = [install("a1", "s1", "2024-01-01 10:00:00"), install("a2", "s1", "2024-01-01 10:00:00")]
    ws = workspace(spark, shop_installs=rows)
    assert one(ws.stg_shops, "install_id") == "a2"


def test_day_and_week_boundaries(spark):
    df = spark.range(1).select(
        times.day_boundaries(F.lit(ts("2024-01-07 23:00:00")), F.lit(ts("2024-01-08 01:00:00"))).alias("d"),
        times.week_boundaries(F.lit(ts("2024-01-07 23:00:00")), F.lit(ts("2024-01-08 01:00:00"))).alias("w"),
    )
    row = one(df)
    assert (row["d"], row["w"]) == (1, 1)


def test_repeated_autumn_hour(spark):
    df = spark.createDataFrame([(ts("2024-11-03 08:30:00"),), (ts("2024-11-03 09:30:00"),)], "t timestamp_ntz")
    local = [r[0] for r in df.select(times.to_local(F.col("t"), "America/Los_Angeles")).collect()]
    assert local == [ts("2024-11-03 01:30:00"), ts("2024-11-03 01:30:00")]


def test_contract_start_is_utc_midnight(spark):
    contract = {"shop_subdomain": "c1", "kind": "contract", "first_dt": dt.date(2017, 1, 1)}
    ws = workspace(spark, special_accounts=[contract])
    row = one(ws.stg_shops)
    assert row["first_installed_on_pt"] == dt.date(2016, 12, 31)
    assert row["is_custom_app"] and row["status"] == "custom app"


def test_contract_shops_keep_the_status_of_their_install(spark):
    contracts = [{"shop_subdomain": s, "kind": "contract", "first_dt": dt.date(2020, 1, 1), "last_dt": dt.date(2023, 5, 5)} for s in ("live", "gone", "none")]
    installs = [install("a1", "live", "2021-01-01 00:00:00"), install("a2", "gone", "2021-01-01 00:00:00", status="uninstalled")]
    ws = workspace(spark, special_accounts=contracts, shop_installs=installs)
    got = {r["shop_subdomain"]: (r["status"], r["uninstalled_at_pt"], r["is_custom_app"]) for r in ws.stg_shops.collect()}
    assert got == {"live": ("active", None, True), "gone": ("uninstalled", ts("2023-05-05 00:00:00"), True), "none": ("custom app", None, True)}
    assert {r[0]: r[1] for r in ws.uninstall_resolution.collect()} == {s: v[1] for s, v in got.items()}


def test_impossible_dates_are_null_and_stop_no_job(spark):
    billing = {"plan_name": "pro", "plan_price": "30", "plan_interval": "x", "plan": {"trial_ends": "2024-02-30", "updated_at": "2024-13-01T00:00", "billing_on": "2023-02-29"}}
    row = install("a1", "s1", "2024-01-01 00:00:00", billing=billing, shopify={"plan_name": "basic", "currency": "USD", "created_at": "2021-02-29"})
    ws = workspace(spark, shop_installs=[row], fx_rates=[])
    assert one(ws.stg_billing_accounts, "trial_ends_at") is None
    assert one(ws.daily_revenue_ledger, "daily_plan_revenue") == 1.0
    assert one(ws.shop_age_buckets)["shop_subdomain"] == "s1"
    assert one(ws.mart_shops)["shop_subdomain"] == "s1"


def test_no_calendar_before_the_first_full_day(spark):
    ws = workspace(spark, as_of=ts("2024-01-01 12:00:00"), shop_installs=[install("a1", "s1", "2024-01-01 10:00:00")])
    assert ws.date_spine.count() == 0


def test_entitlements_followed_by_stray_text_are_invalid(spark):
    rows = [install(f"a{i}", f"s{i}", "2024-01-01 00:00:00", entitlements=e) for i, e in enumerate(['[{"name":"a"}] junk', '[{"name":"a"}]] x', '[{"name":"b"}]'])]
    assert one(workspace(spark, shop_installs=rows).stg_entitlements, "attribute_name") == "b"


def test_tasks_with_stray_text_are_not_billable(spark):
    good = '{"trigger":{"step_type":"input"}}'
    rows = [{"task_id": f"t{i}", "shop_subdomain": "s", "status": "success", "created_at": ts("2024-01-01 00:00:00"), "metadata": m}
            for i, m in enumerate([good, good, good + "] junk", good + " junk", good + "," + good])]
    got = {r["task_id"]: r["is_billable"] for r in workspace(spark, run_tasks=rows + rows).billable_tasks.collect()}
    assert got == {"t0": True, "t1": True, "t2": False, "t3": False, "t4": False}


def test_chains_of_steps_without_descriptions_and_workflows_without_steps(spark):
    wf = [
        {"workflow_id": "w1", "shop_subdomain": "s1", "template": "t", "created_at": ts("2024-01-02 00:00:00"),
         "is_deleted": False, "enabled": True},
        {"workflow_id": "w2", "shop_subdomain": "s1", "template": "t", "created_at": ts("2024-01-02 00:00:00"),
         "is_deleted": False, "enabled": True},
    ]
    steps = [{"step_id": "x1", "workflow_id": "w1", "trigger_type": "input", "app": "shopify", "weight": 0,
              "created_at": ts("2024-01-02 00:00:00"), "is_deleted": False}]
    ws = workspace(spark, shop_installs=[install("a1", "s1", "2024-01-01 00:00:00")], workflows=wf,
                   workflow_steps=steps)
    got = {r["workflow_id"]: r["step_descriptions"] for r in ws.mart_workflows.collect()}
    assert got == {"w1": "", "w2": None}


def test_null_template_and_null_provider_are_dropped(spark):
    rows = [install("a1", "s1", "2024-01-01 00:00:00"), install("a2", "s2", "2024-01-01 00:00:00", provider=None)]
    wf = [{"workflow_id": "w1", "shop_subdomain": "s1", "template": None, "created_at": ts("2024-01-02 00:00:00")}]
    ws = workspace(spark, shop_installs=rows, workflows=wf)
    assert [r[0] for r in ws.stg_shops.select("shop_subdomain").collect()] == ["s1"]
    assert ws.stg_workflows.count() == 0


@pytest.mark.parametrize("price,expected,daily", [("29.99", 30, 1), ("", None, None), (29.99, 30, 1)])
def test_plan_price_rounding(spark, price, expected, daily):
    billing = {"plan_price": price, "plan_interval": "every_30_days"}
    ws = workspace(spark, shop_installs=[install("a1", "s1", "2024-01-01 00:00:00", billing=billing)])
    row = one(ws.stg_billing_accounts)
    assert (row["plan_price"], row["daily_plan_revenue"]) == (expected, daily)


@pytest.mark.parametrize("value", [1700000000000, "1700000000000", "2023-11-14T22:13:20.000Z"])
def test_trial_end_as_epoch_millis_or_iso(spark, value):
    billing = {"plan_price": "1", "plan": {"trial_ends": value}}
    ws = workspace(spark, shop_installs=[install("a1", "s1", "2024-01-01 00:00:00", billing=billing)])
    assert one(ws.stg_billing_accounts, "trial_ends_at") == ts("2023-11-14 22:13:20")


def test_unparseable_trial_end_is_null(spark):
    billing = {"plan_price": "1", "plan": {"trial_ends": "N/A"}}
    ws = workspace(spark, shop_installs=[install("a1", "s1", "2024-01-01 00:00:00", billing=billing)])
    assert one(ws.stg_billing_accounts, "trial_ends_at") is None


def test_list_difference_keeps_multiplicity(spark):
    df = spark.createDataFrame([("loop,loop,sms",), ("",), (None,), ("loop",)], "a string")
    got = [r[0] for r in df.select(lists.canonical_list(F.col("a"), ["loop"])).collect()]
    assert got == ["loop,sms", None, None, ""]


@pytest.mark.parametrize("plan", [{"interval": None}, {}])
def test_interval_falls_back_on_json_null_or_missing(spark, plan):
    billing = {"plan_price": "365", "plan_interval": "annual", "plan": plan}
    ws = workspace(spark, shop_installs=[install("a1", "s1", "2024-01-01 00:00:00", billing=billing)])
    row = one(ws.stg_billing_accounts)
    assert row["plan_interval"] == "annual" and row["daily_plan_revenue"] == 1


def test_endpoints_follow_step_ids_not_weights(spark):
    wf = [{"workflow_id": "w1", "shop_subdomain": "s1", "template": "t", "created_at": ts("2024-01-02 00:00:00"),
           "is_deleted": False}]
    steps = [
        {"step_id": "a", "workflow_id": "w1", "trigger_type": "input", "app": "late", "weight": 9},
        {"step_id": "b", "workflow_id": "w1", "trigger_type": "input", "app": "early", "weight": 0},
        {"step_id": "c", "workflow_id": "w1", "trigger_type": "output", "app": "out_low_id", "weight": 9},
        {"step_id": "d", "workflow_id": "w1", "trigger_type": "output", "app": "out_high_id", "weight": 0},
    ]
    for s in steps:
        s.update(created_at=ts("2024-01-02 00:00:00"), is_deleted=False)
    ws = workspace(spark, shop_installs=[install("a1", "s1", "2024-01-01 00:00:00")], workflows=wf,
                   workflow_steps=steps)
    row = one(ws.mart_workflows)
    assert (row["trigger_app"], row["destination_app"]) == ("late", "out_high_id")
    assert row["app_chain"] == "early • late • out_high_id • out_low_id"


def test_two_support_entitlements_give_one_shop_row(spark):
    ent = [{"name": "support", "value": "standard", "status": "active"},
           {"name": "support", "value": "csm", "status": "active"}]
    ws = workspace(spark, shop_installs=[install("a1", "s1", "2024-01-01 00:00:00", entitlements=ent)])
    assert one(ws.entitlement_features, "has_csm_support") is True


def test_campaign_parameter_decoding(spark):
    # Made-up page URLs for the test.
    urls = [("m1", "https://x.test/p?utm_source=a%2Bb"), ("m2", "https://x.test/p?utm_source=undefined"),
            ("m3", "https://x.test/p?utm_source=%zz"), ("m4", "https://x.test/p?utm_source=a+b&utm_source=z"),
            ("m5", "https://x.test/p?utm_source=%FF"), ("m6", "https://x.test/p")]
    df = spark.createDataFrame(urls, "id string, url string")
    got = dict(df.select("id", text.decode_param(text.query_param(F.col("url"), "utm_source"))).collect())
    assert got == {"m1": "a b", "m2": None, "m3": None, "m4": "a b", "m5": None, "m6": None}


def test_lower_case_usd_is_not_supported(spark):
    shopify = {"plan_name": "basic", "currency": "usd"}
    ws = workspace(spark, shop_installs=[install("a1", "s1", "2024-01-01 00:00:00", shopify=shopify)])
    assert one(ws.gmv_in_usd, "currency_not_supported") is True


def test_old_sale_is_kept_with_zero_recent_ltv(spark):
    # Made-up payout line for the test.
    line = {"shop": "S1.myshopify.com", "charge_creation_time": "2026-05-02 00:00:00 UTC",
            "partner_sale": "10.50", "charge_type": "recurring"}
    ws = workspace(spark, partner_payouts=[line])
    row = one(ws.customer_ltv)
    assert row["shop_subdomain"] == "s1" and row["ltv_30d"] == 0 and float(row["ltv_total"]) == 10.5


def test_visitors_sharing_a_timestamp_do_not_share_touches(spark):
    t = ts("2024-01-01 00:00:00")
    views = [
        {"message_id": "1", "anonymous_id": "v1", "page_url": "https://x.test/blog", "campaign_source": "ads",
         "event_ts": t},
        {"message_id": "2", "anonymous_id": "v2", "user_id": "u2", "page_url": "https://x.test/install",
         "event_ts": t},
    ]
    ws = workspace(spark, page_views=views)
    row = one(ws.first_touch_attribution)
    assert row["user_id"] == "u2" and row["first_touch_at"] is None


def test_rows_created_at_the_run_start_are_excluded(spark):
    as_of = dt.datetime(2024, 6, 1)
    rows = [install("a1", "s1", "2024-06-01 00:00:00"), install("a2", "s2", "2024-05-31 23:59:59")]
    ws = workspace(spark, as_of=as_of, shop_installs=rows)
    assert [r[0] for r in ws.stg_shops.select("shop_subdomain").collect()] == ["s2"]


def test_gmv_tiers(spark):
    df = spark.createDataFrame([(99.0,), (100.0,), (1e9,), (None,)], "g double")
    got = [r[0] for r in df.select(numbers.first_bound_above(F.col("g"), [100, 1000, 1e9])).collect()]
    assert got == [100.0, 1000.0, None, None]


def test_two_installs_pair_with_one_uninstall(spark):
    ev = [
        {"event_id": "i1", "event": "app_installed", "shop_subdomain": "S1", "event_ts": ts("2024-01-01 00:00:00")},
        {"event_id": "i2", "event": "app_installed", "shop_subdomain": "s1", "event_ts": ts("2024-01-02 00:00:00")},
        {"event_id": "u1", "event": "app_uninstalled", "shop_subdomain": "s1", "event_ts": ts("2024-01-03 00:00:00")},
        {"event_id": "i3", "event": "app_installed", "shop_subdomain": "s1", "event_ts": ts("2024-01-04 00:00:00")},
    ]
    ws = workspace(spark, app_lifecycle=ev)
    got = {r["event_id"]: (r["uninstalled_at"], r["is_open"]) for r in ws.install_spans.collect()}
    assert got == {"i1": (ts("2024-01-03 00:00:00"), False), "i2": (ts("2024-01-03 00:00:00"), False),
                   "i3": (None, True)}


def test_shop_links_follow_the_configured_template(spark):
    overrides = {"shop_installs": make(spark, "shop_installs", [install("a1", "s1", "2024-01-01 00:00:00")])}
    for name in ("special_accounts", "user_profiles", "workflows", "workflow_steps", "product_events", "fx_rates"):
        overrides[name] = make(spark, name, [])
    s = Settings(shop_link_template="https://admin.example.test/store/{}/apps/flow")
    mart = Workspace(spark, None, s, overrides).mart_shops
    assert one(mart, "shop_link") == "https://admin.example.test/store/s1/apps/flow"


def test_mart_reads_store_trial_setup_workflow_and_profile(spark):
    def billing(trial_ends):
        return {"plan_name": "pro", "plan_price": "10", "plan_type": "paid", "plan": {
            "id": "p1", "used": 12.5, "trial_ends": trial_ends, "balance_used": "", "billing_on": "2026-07-09"}}

    day = "2024-01-01 10:00:00"
    step = {"workflow_id": "w1", "is_deleted": False, "created_at": ts(day)}
    ws = workspace(
        spark,
        shop_installs=[
            install("a1", "s1", day, billing=billing("2026-07-01T12:00:00Z"), wizard={"builder": {"step": "complete"}},
                    shopify={"plan_name": "basic", "currency": "USD", "country": "NZ", "created_at": "2024-01-01T03:00:00Z"}),
            # The run is on 30 June by Pacific time, and this trial ended there the day before.
            install("a2", "s2", day, billing=billing("2026-06-30T01:00:00Z"), wizard={"builder": {"step": "theme"}}),
        ],
        workflows=[{"workflow_id": "w1", "shop_subdomain": "s1", "name": "Alerts", "template": "", "enabled": True,
                    "is_deleted": False, "created_at": ts(day)}],
        workflow_steps=[
            {**step, "step_id": "t1", "trigger_type": "input", "app": "forms", "key": "in", "operation_id": "watch", "weight": 1},
            {**step, "step_id": "t2", "trigger_type": "output", "app": "slack", "key": "out", "operation_id": "post", "weight": 1},
            {**step, "step_id": "t3", "trigger_type": "output", "app": "email", "key": "old", "operation_id": "send", "weight": 2,
             "is_deleted": True},
        ],
        user_profiles=[{"profile_row_id": "r1", "id": "s1", "updatedat": ts(day), "shopify_planname": "advanced",
                        "apps_core_installedat": ts(day), "apps_pager_installedat": ts("2023-06-01 00:00:00")}],
    )
    got = {r["shop_subdomain"]: r for r in ws.mart_shops.collect()}
    first, second = got["s1"], got["s2"]
    assert (first["is_in_trial"], second["is_in_trial"]) == (True, False)
    assert (first["is_wizard_completed"], second["is_wizard_completed"]) == (True, False)
    assert (first["country"], first["store_created_at_pt"]) == ("NZ", ts("2023-12-31 19:00:00"))
    assert (first["plan_id"], first["plan_type"], first["plan_used"], first["balance_used"]) == ("p1", "paid", 12.5, None)
    assert first["billing_on"] == dt.date(2026, 7, 9) and first["funnel_phase"] == "onboarding"
    assert [first[f"first_{x}_pair"] for x in ("app", "key", "name")] == ["forms - slack", "in - out", "forms - watch - slack - post"]
    assert (first["max_steps"], first["max_steps_with_deleted"], first["source_destination_pairs"]) == (2, 3, "forms - slack")
    assert (first["is_mql"], first["is_pql"], first["first_product"], first["owned_count"]) == (True, True, "pager", 2)
    assert (second["is_pql"], second["source_destination_pairs"], second["max_steps"]) == (None, None, 0)


def test_events_without_a_user_are_onboarding(spark):
    events = [{"event_id": e, "user_id": u, "action": "x", "event_ts": ts("2024-02-01 00:00:00")}
              for e, u in (("e1", "s1"), ("e2", None), ("e2", None), ("e3", "s2"))]
    ws = workspace(spark, product_events=events, user_profiles=[
        {"profile_row_id": "r1", "id": "s1", "updatedat": ts("2024-01-02 00:00:00"),
         "apps_core_meta_activatedat_value": ts("2024-01-02 00:00:00")}])
    assert sorted((r["event_id"], r["phase"]) for r in ws.event_phase.collect()) == [
        ("e1", "activated"), ("e2", "onboarding"), ("e2", "onboarding"), ("e3", "onboarding")]
