"""Runnable jobs: each takes a SparkSession and the folder holding the raw tables.

They build a `Workspace` over `<root>/<table>.parquet` with default settings and return the
model as a lazy DataFrame. Use `Workspace` directly to change `as_of` or other settings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from crestline.plans import build, facts, lookups, reports, revenue, tasks, timeline, weekly
from crestline.plans.workspace import Workspace
from crestline.sources import sinks, storage
from crestline.sources.tables import Sources
from crestline.streaming import feeds, outages


def stg_shops(spark: SparkSession, root: str, target: str | None = None, floor: int | None = None) -> DataFrame:
    """One current row per shop from install documents and custom contracts, with any columns the documents gained.

    With a target, that table is replaced, its files laid out by first install day; fewer rows than `floor`
    (default: that of the settings) stop the job before."""
    ws = Workspace(spark, root)
    if target is None:
        return ws.stg_shops
    return build.publish_staged_shops(ws, target, floor)


def stg_billing_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Typed billing fields per staged shop with a daily plan revenue."""
    return Workspace(spark, root).stg_billing_accounts


def stg_entitlements(spark: SparkSession, root: str) -> DataFrame:
    """One row per entitlement element of each staged shop."""
    return Workspace(spark, root).stg_entitlements


def stg_workflows(spark: SparkSession, root: str) -> DataFrame:
    """Workflows of staged shops, deleted ones included, less the system template."""
    return Workspace(spark, root).stg_workflows


def stg_workflow_steps(spark: SparkSession, root: str) -> DataFrame:
    """Named, positioned steps with their workflow's shop."""
    return Workspace(spark, root).stg_workflow_steps


def stg_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Latest cross-app profile per user with plan, USD GMV and app ownership."""
    return Workspace(spark, root).stg_profiles


def currency_rates(spark: SparkSession, root: str) -> DataFrame:
    """Latest USD-based rate per quote currency, plus USD."""
    return Workspace(spark, root).currency_rates


def mart_charges(spark: SparkSession, root: str) -> DataFrame:
    """Usage charges of staged shops with Pacific time and date."""
    return Workspace(spark, root).mart_charges


def mart_workflow_steps(spark: SparkSession, root: str) -> DataFrame:
    """Staged steps that belong to a staged workflow."""
    return Workspace(spark, root).mart_workflow_steps


def mart_workflows(spark: SparkSession, root: str) -> DataFrame:
    """Per staged workflow: step counts, chains, endpoints and flags."""
    return Workspace(spark, root).mart_workflows


def mart_shops(spark: SparkSession, root: str) -> DataFrame:
    """The wide shop profile, one row per staged shop. The staged shops and the workflow
    summary feed a dozen features, so they are saved once and read back by each."""
    return Workspace(spark, root).materialize("staged_shops", "stg_workflows", "workflows_full").mart_shops


def shop_install_dates(spark: SparkSession, root: str) -> DataFrame:
    """First and latest install per shop, Pacific dates and cohort keys."""
    return Workspace(spark, root).shop_install_dates


def shop_meta_union(spark: SparkSession, root: str) -> DataFrame:
    """Multiset union of meta attributes over each shop's eligible installs."""
    return Workspace(spark, root).meta_union


def uninstall_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Latest uninstall time per staged shop, NULL while active."""
    return Workspace(spark, root).uninstall_resolution


def launch_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Launch session date per staged shop from merged meta attributes."""
    return Workspace(spark, root).launch_sessions




def entitlement_features(spark: SparkSession, root: str) -> DataFrame:
    """Price per action and CSM support flag per staged shop."""
    return Workspace(spark, root).entitlement_features


def gmv_in_usd(spark: SparkSession, root: str) -> DataFrame:
    """Current and initial GMV in USD per staged shop."""
    return Workspace(spark, root).gmv_in_usd


def gmv_cohort_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """GMV against all shops and initial GMV against the install month."""
    return Workspace(spark, root).gmv_cohort_benchmark


def gmv_value_tiers(spark: SparkSession, root: str) -> DataFrame:
    """GMV tier per staged shop."""
    return Workspace(spark, root).gmv_value_tiers


def shop_age_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Store age at first install, in days, and its label."""
    return Workspace(spark, root).shop_age_buckets


def shop_workflow_usage(spark: SparkSession, root: str) -> DataFrame:
    """Live multi-step workflow counts, templates, pro-app and power-user use."""
    return Workspace(spark, root).shop_workflow_usage


def integration_adoption(spark: SparkSession, root: str) -> DataFrame:
    """Distinct apps and pro apps used in enabled live workflows."""
    return Workspace(spark, root).integration_adoption


def first_workflow_profile(spark: SparkSession, root: str) -> DataFrame:
    """Each shop's earliest live multi-step workflow and its endpoints."""
    return Workspace(spark, root).first_workflow_profile


def virtual_plan(spark: SparkSession, root: str) -> DataFrame:
    """Plan tier from workflow size and pro-app use."""
    return Workspace(spark, root).virtual_plan


def funnel_progress(spark: SparkSession, root: str) -> DataFrame:
    """Furthest funnel step per staged shop and when it was reached."""
    return Workspace(spark, root).funnel_progress


def funnel_cohort_summary(spark: SparkSession, root: str) -> DataFrame:
    """Shops per install cohort week and furthest funnel step."""
    return Workspace(spark, root).funnel_cohort_summary


def billable_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct task classified as billable, with its run id."""
    return Workspace(spark, root).billable_tasks


def workflow_runs(spark: SparkSession, root: str) -> DataFrame:
    """Input-triggered tasks as workflow runs."""
    return Workspace(spark, root).workflow_runs


def task_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Task metadata paths as text with a consecutive row id."""
    return Workspace(spark, root).task_metadata


def nth_billable_run(spark: SparkSession, root: str) -> DataFrame:
    """Time of each shop's 50th billable task run."""
    return Workspace(spark, root).nth_billable_run


def shop_trailing_usage(spark: SparkSession, root: str) -> DataFrame:
    """Billable runs per shop in the last 30 and 90 days and ever."""
    return Workspace(spark, root).shop_trailing_usage


def workflow_run_facts(spark: SparkSession, root: str) -> DataFrame:
    """Per live workflow: steps, end apps, billable and successful runs."""
    return Workspace(spark, root).workflow_run_facts


def campaign_param_decode(spark: SparkSession, root: str) -> DataFrame:
    """Decoded campaign parameters of every page view URL."""
    return Workspace(spark, root).campaign_param_decode


def referrer_channels(spark: SparkSession, root: str) -> DataFrame:
    """Acquisition channel of every page view."""
    return Workspace(spark, root).referrer_channels


def first_touch_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Each user's first campaign or search visit before installing."""
    return Workspace(spark, root).first_touch_attribution


def attribution_merge(spark: SparkSession, root: str) -> DataFrame:
    """Per shop: client first touch, then server install UTM fields."""
    return Workspace(spark, root).attribution_merge


def partner_payout_import(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Import the partner payout export as typed rows and return them.

    Writes `payouts` under the target, and lines whose time does not parse to `quarantine` beside it."""
    base = target or storage.scratch_path(spark, "payouts")
    revenue.import_payouts(Sources(spark, root).table("partner_payouts"), f"{base}/payouts", f"{base}/quarantine")
    return spark.read.parquet(f"{base}/payouts")


def customer_ltv(spark: SparkSession, root: str) -> DataFrame:
    """Per shop: sales in the last 30 and 90 days and lifetime."""
    return Workspace(spark, root).customer_ltv


def daily_revenue_ledger(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Replace the target's ledger rows of the day before the run, and return them."""
    ws = Workspace(spark, root)
    path = target or storage.scratch_path(spark, "revenue-ledger")
    return revenue.write_ledger(ws.daily_revenue_ledger, path, revenue.ledger_day(ws.settings))


def arr_run_rate(spark: SparkSession, root: str) -> DataFrame:
    """Annual run rate from the last 30 full days of the ledger."""
    return Workspace(spark, root).arr_run_rate


def install_spans(spark: SparkSession, root: str) -> DataFrame:
    """Each install paired with the next uninstall of the shop."""
    return Workspace(spark, root).install_spans


def churn_counts(spark: SparkSession, root: str) -> DataFrame:
    """Uninstalls in the last seven full days, all and paying."""
    return Workspace(spark, root).churn_counts


def apps_used_cleanup(spark: SparkSession, root: str) -> DataFrame:
    """Per profile version: canonical app list without utility apps."""
    return Workspace(spark, root).apps_used_cleanup


def product_ownership(spark: SparkSession, root: str) -> DataFrame:
    """Per user: owned and ever-installed flags for each app."""
    return Workspace(spark, root).product_ownership


def lead_qualification(spark: SparkSession, root: str) -> DataFrame:
    """Per user: marketing- and product-qualified lead flags."""
    return Workspace(spark, root).lead_qualification


def sibling_app_facts(spark: SparkSession, root: str) -> DataFrame:
    """Per non-staff user: live app flags, their count and LTV."""
    return Workspace(spark, root).sibling_app_facts


def product_installs(spark: SparkSession, root: str) -> DataFrame:
    """Per live install of a non-staff shop: app, Pacific time and plan."""
    return Workspace(spark, root).product_installs


def event_phase(spark: SparkSession, root: str) -> DataFrame:
    """Each product event labelled onboarding or activated."""
    return Workspace(spark, root).event_phase


def billing_detail(spark: SparkSession, root: str) -> DataFrame:
    """Older billing layout per live install with fallback paths."""
    return Workspace(spark, root).billing_detail


def key_uniqueness_audit(spark: SparkSession, root: str) -> DataFrame:
    """Repeated id values of every raw table."""
    return Workspace(spark, root).key_uniqueness_audit


def not_null_audit(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of required raw columns."""
    return Workspace(spark, root).not_null_audit


def boolean_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Whether each flag column holds both true and false."""
    return Workspace(spark, root).boolean_coverage


def charge_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Usage charges whose shop is not staged."""
    return Workspace(spark, root).charge_relationships


def staged_row_floor(spark: SparkSession, root: str) -> DataFrame:
    """Staged shop count against a data-scaled floor."""
    return Workspace(spark, root).staged_row_floor


def orphan_step_percent(spark: SparkSession, root: str) -> DataFrame:
    """Share of steps whose workflow is missing."""
    return Workspace(spark, root).orphan_step_percent


def source_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Age of each raw source's newest load against its limits."""
    return Workspace(spark, root).source_freshness


def quality_suite(spark: SparkSession, root: str) -> DataFrame:
    """Every declared data test on staged and mart tables. The tested models are saved once
    so the tests read rows instead of re-running each model's lineage per test."""
    ws = Workspace(spark, root).materialize("staged_shops", "stg_workflows", "workflows_full")
    ws.materialize("mart_charges", "mart_workflow_steps", "stg_billing_accounts", "stg_entitlements", "mart_shops")
    return ws.quality_suite


def workflow_soft_delete_split(spark: SparkSession, root: str) -> DataFrame:
    """Live, deleted and unflagged workflow counts per shop."""
    return Workspace(spark, root).workflow_soft_delete_split


def shop_activation(spark: SparkSession, root: str) -> DataFrame:
    """Activation flag and date, days from install and from launch session."""
    return Workspace(spark, root).shop_activation.drop("activated_at_pt")


def json_path_discovery(spark: SparkSession, root: str) -> DataFrame:
    """Every leaf path of the install billing documents, with a flat column name."""
    return Workspace(spark, root).json_path_discovery


def json_flat_columns(spark: SparkSession, root: str) -> DataFrame:
    """The billing document of every install as one text column for each of its leaf paths."""
    return Workspace(spark, root).json_flat_columns


def source_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Every declared or found column of the raw tables, and what changed."""
    return Workspace(spark, root).source_schema_drift


def seed_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load the hand-kept lookup files as typed tables and return their lines; invalid ones are quarantined."""
    return lookups.load(Sources(spark, root).table("lookup_lines"), target or storage.scratch_path(spark, "lookups"))


def source_test_gate(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Test raw sources and profiles; with a target, replace only the published tables whose tests passed."""
    return build.publish_tested(Workspace(spark, root), target)


def approx_daily_active_shops(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct shops with any product event per Pacific day."""
    return Workspace(spark, root).approx_daily_active_shops


def merchant_facts(spark: SparkSession, root: str) -> DataFrame:
    """Per shop: trailing usage, activation, first use, workflows, revenue, LTV and attribution."""
    return Workspace(spark, root).merchant_facts


def kpi_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """One dated row of the weekly funnel KPIs."""
    return Workspace(spark, root).kpi_snapshot


def snapshot_history(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The KPI snapshots of every week from the first install to the run, added to the history in the target."""
    ws = Workspace(spark, root)
    path = target or storage.scratch_path(spark, "kpi-history")
    sinks.append_snapshots(weekly.all_snapshots(ws), path, facts.KPI_LAYOUT)
    return sinks.read_snapshots(spark, path, facts.KPI_COLUMNS, facts.KPI_RENAMES)


def recorded_shop_usage(spark: SparkSession, root: str, target: str | None = None, day: dt.date | None = None) -> DataFrame:
    """Billable runs per shop in the last 30 and 90 days and ever, from runs recorded day by day in the target.

    With a day, only that day of the task log is read and recorded; without one, all days are."""
    ws = Workspace(spark, root)
    path = target or storage.scratch_path(spark, "recorded-runs")
    tasks.record_runs(ws.raw("run_tasks"), path, day)
    return tasks.recorded_usage(spark, path, ws.settings)


def billing_plan_usage(spark: SparkSession, root: str) -> DataFrame:
    """Per staged shop: how much of its plan is used, balances, next billing date and trial state."""
    return Workspace(spark, root).billing_plan_usage


def shop_account_card(spark: SparkSession, root: str) -> DataFrame:
    """Per shop, for sales and support: country, orders, setup, support contact, reviews and workflow use."""
    return Workspace(spark, root).shop_account_card


def workflow_run_report(spark: SparkSession, root: str) -> DataFrame:
    """Per workflow: runs, tests and their success rates, all time and in the last 30 days."""
    return Workspace(spark, root).workflow_run_report


def revenue_movements(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue bridge from partner payouts."""
    return Workspace(spark, root).revenue_movements


def install_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each install month's shops that are active in every later month."""
    return Workspace(spark, root).install_cohort_retention


def first_workflow_pairs(spark: SparkSession, root: str) -> DataFrame:
    """App, key and name pairs from trigger to destination of each shop's first workflow."""
    return Workspace(spark, root).first_workflow_pairs


def acquisition_journeys(spark: SparkSession, root: str) -> DataFrame:
    """Per installing user: the marketing channels touched before on all devices, with first and last touch."""
    return Workspace(spark, root).acquisition_journeys


def campaign_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per acquisition source and campaign: shops won, activated and paying, and their lifetime revenue."""
    return Workspace(spark, root).campaign_performance


def template_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per workflow template: how many shops take it up, keep it enabled and run it successfully."""
    return Workspace(spark, root).template_performance


def account_id_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Per shop with workflows, its largest install id; those of all shops without workflows share a row with a NULL shop."""
    return Workspace(spark, root).account_id_lookup


def crm_accounts(spark: SparkSession, root: str, link: str = "https://admin.shopify.com/store/{}") -> DataFrame:
    """One wide row per staged shop for a CRM: account, billing and workflow use, with a link to the shop."""
    ws = Workspace(spark, root).materialize("staged_shops")
    return reports.crm_accounts(ws.stg_shops, {"billing": ws.stg_billing_accounts, "usage": ws.shop_workflow_usage}, link)


def usage_billing_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per shop and month: billable actions in the task log against those billed."""
    return Workspace(spark, root).usage_billing_audit


def account_timeline(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write everything that happened to each shop as one list, newest first, and return it."""
    path = target or storage.scratch_path(spark, "account-timeline")
    sinks.write_sorted(Workspace(spark, root).account_timeline, path, timeline.TIMELINE_ORDER)
    return spark.read.parquet(path)


def profile_history(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Add new profile versions to the history of each shop's plan, currency and apps in the target, and return it."""
    ws = Workspace(spark, root)
    table = sinks.VersionedTable(spark, target or storage.scratch_path(spark, "profile-history"))
    timeline.record_versions(table, timeline.profile_versions(ws.raw("user_profiles"), ws.settings))
    return timeline.profile_history(table)


def declared_rule_checks(spark: SparkSession, root: str) -> DataFrame:
    """Accepted values, ranges, row counts and fill shares declared for billing, workflows, rates and profiles."""
    return Workspace(spark, root).materialize("staged_shops", "currency_rates", "stg_profiles").declared_rule_checks


def _feed(root: str, name: str) -> str:
    """A glob matching the table's file or folder, as the streaming file source needs."""
    return f"{root.rstrip('/')}/{name}.parque[t]"


def streaming_event_ingest(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Stream product events into a deduplicated event table and return it."""
    base = target or storage.scratch_path(spark, "event-ingest")
    schema = Sources(spark, root).schema_of("product_events")
    return feeds.ingest_events(spark, _feed(root, "product_events"), f"{base}/table", f"{base}/progress", schema)


def streaming_funnel_progress(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Stream product events into the first time of each funnel action per user."""
    base = target or storage.scratch_path(spark, "funnel-state")
    schema = Sources(spark, root).schema_of("product_events")
    return feeds.funnel_firsts(spark, _feed(root, "product_events"), f"{base}/table", f"{base}/progress", schema)


def streaming_daily_task_usage(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Stream run tasks into billable runs and tasks per shop and UTC day."""
    base = target or storage.scratch_path(spark, "task-usage")
    schema = Sources(spark, root).schema_of("run_tasks")
    return feeds.daily_task_usage(spark, _feed(root, "run_tasks"), f"{base}/table", f"{base}/progress", schema)


def streaming_nth_run(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Stream run tasks into the time of each shop's 50th billable run."""
    base = target or storage.scratch_path(spark, "first-runs")
    ws = Workspace(spark, root)
    schema = ws.src.schema_of("run_tasks")
    return feeds.nth_run(spark, _feed(root, "run_tasks"), f"{base}/table", f"{base}/progress", schema, ws.settings.activation_runs)


def streaming_workflow_outages(spark: SparkSession, root: str, target: str | None = None, min_failures: int = 3) -> DataFrame:
    """Stream run tasks into the times in which a workflow's runs kept failing."""
    base = target or storage.scratch_path(spark, "workflow-outages")
    schema = Sources(spark, root).schema_of("run_tasks")
    return outages.workflow_outages(spark, _feed(root, "run_tasks"), base, f"{base}/progress", schema, min_failures)


def incremental_install_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Append the install documents newer than the target's latest load time to it, and return them.

    Without a target a new one is made, which takes every document."""
    installs = Sources(spark, root).table("shop_installs").select("install_id", "shop_subdomain", "created_at", "loaded_at")
    return sinks.append_newer(spark, installs, target or storage.scratch_path(spark, "installs-incremental"))


def replicated_upsert(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge the install change feed into a current-state table and return it.

    Without a target a new table is made; a rerun with the same one continues it."""
    installs = Sources(spark, root).table("shop_installs").select(
        "install_id", "shop_subdomain", "created_at", "status", "loaded_at", "is_deleted"
    )
    table = sinks.VersionedTable(spark, target or storage.scratch_path(spark, "installs-current"))
    table.merge(installs, "install_id", "loaded_at", "is_deleted")
    return table.read().select("install_id", "shop_subdomain", "created_at", "status", "loaded_at")


def nightly_build(spark: SparkSession, root: str, target: str | None = None, run_id: str = "nightly", floor: int | None = None) -> DataFrame:
    """Run the full refresh and return its build and test log; the same target and run_id resume a stopped run, and
    start anew after a finished one.

    `floor` is the least number of staged shops, for tables smaller than the settings expect."""
    return build.nightly_build(spark, root, target or storage.scratch_path(spark, "nightly"), run_id=run_id, floor=floor)


def date_spine(spark: SparkSession, root: str) -> DataFrame:
    """One row per day from the first install day to the day before the run."""
    return Workspace(spark, root).date_spine
