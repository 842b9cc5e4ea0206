"""Revenue and retention: payouts, lifetime value, the daily ledger, run rate, spans, churn."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crestline import settings as S
from crestline.functions import documents as J
from crestline.functions import times
from crestline.operators.joins import next_event
from crestline.operators.windows import latest_per_key
from crestline.settings import Settings
from crestline.sources import seeds, sinks

SHOP_DOMAIN_SUFFIX = ".myshopify.com"
PAYOUT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss Z"


# ---------------------------------------------------------------- payouts and LTV

def payout_rows(partner_payouts: DataFrame) -> DataFrame:
    """Typed payout lines; `charged_at` is NULL where the time text does not parse."""
    shop = F.replace(F.lower(F.col("shop")), F.lit(SHOP_DOMAIN_SUFFIX), F.lit(""))
    when = F.trim(F.replace(F.col("charge_creation_time"), F.lit(" UTC"), F.lit("")))
    charged_at = times.instant_to_utc(F.try_to_timestamp(F.concat(when, F.lit(" +0000")), F.lit(PAYOUT_TIME_FORMAT)))
    amount = F.nullif(F.trim(F.col("partner_sale")), F.lit("")).try_cast("decimal(18,2)")
    return partner_payouts.select(
        shop.alias("shop_subdomain"),
        charged_at.alias("charged_at"),
        amount.alias("amount"),
        "charge_type",
        F.col("charge_creation_time").alias("_raw_time"),
    )


def split_payouts(partner_payouts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(imported rows, quarantined lines whose time does not parse)."""
    rows = payout_rows(partner_payouts)
    good = rows.where(F.col("charged_at").isNotNull()).drop("_raw_time")
    bad = rows.where(F.col("charged_at").isNull()).select(
        "shop_subdomain", F.col("_raw_time").alias("charge_creation_time"), "amount", "charge_type"
    )
    return good, bad


def partner_payout_import(partner_payouts: DataFrame) -> DataFrame:
    return split_payouts(partner_payouts)[0]


def customer_ltv(payouts: DataFrame, s: Settings) -> DataFrame:
    """Sales in the last 30 and 90 days (lower bound strict) and lifetime, per shop."""
    as_of = times.ntz(s.as_of)
    rows = payouts.where(F.col("charged_at") < as_of)
    lo30 = times.ntz(s.as_of - dt.timedelta(days=30))
    lo90 = times.ntz(s.as_of - dt.timedelta(days=90))
    money = "decimal(38,2)"
    zero = F.lit(0).cast(money)
    return rows.groupBy("shop_subdomain").agg(
        F.coalesce(F.sum(F.when(F.col("charged_at") > lo30, F.col("amount"))).cast(money), zero).alias("ltv_30d"),
        F.coalesce(F.sum(F.when(F.col("charged_at") > lo90, F.col("amount"))).cast(money), zero).alias("ltv_90d"),
        F.coalesce(F.sum("amount").cast(money), zero).alias("ltv_total"),
    )


# ---------------------------------------------------------------- daily ledger

def paying_installs(installs: DataFrame, s: Settings) -> DataFrame:
    """The latest install of each shop when it is active and on a paying platform plan, with
    its daily plan revenue and trial end. A contract of the same shop is billed beside it."""
    current = installs.where(F.col("created_at") < times.ntz(s.as_of))
    return paying_plans(latest_per_key(current, ["shop_subdomain"], [F.col("created_at").desc(), F.col("install_id").desc()]))


def paying_plans(latest: DataFrame, *others: str) -> DataFrame:
    """Of shops' latest installs, the active ones on a paying plan, with the other columns asked for."""
    b = J.parse("billing", J.BILLING)
    shopify = J.parse("shopify", J.SHOPIFY)
    parsed = latest.select("shop_subdomain", "status", b.alias("b"), shopify.alias("sh"), *others)
    price_text = F.trim(F.col("b.plan_price"))
    price = F.when(price_text == "", F.lit(0.0)).otherwise(price_text.try_cast("double"))
    per_day = F.when(F.col("b.plan_interval") == "annual", price / 365).otherwise(price / 30)
    return parsed.where(
        (F.col("status") == F.lit("active")) & ~F.col("sh.plan_name").isin(*S.NON_PAYING_PLANS)
    ).select(
        "shop_subdomain",
        per_day.alias("daily_plan_revenue"),
        times.epoch_millis_or_iso(F.col("b.plan.trial_ends")).alias("_trial_ends"),
        *others,
    )


def revenue_ledger(
    installs: DataFrame,
    charges: DataFrame,
    special_accounts: DataFrame,
    first_day: dt.date,
    last_day: dt.date,
    s: Settings,
) -> DataFrame:
    """Ledger rows for every day in [first_day, last_day]: prorated plan revenue plus that
    day's usage for paying shops past their trial (total above 0), plus contract rows."""
    days = F.explode(F.sequence(F.lit(first_day), F.lit(last_day), F.expr("INTERVAL 1 DAY"))).alias("dt")
    shops = paying_installs(installs, s).select("*", days)
    shops = shops.where(F.col("_trial_ends").isNull() | (F.col("_trial_ends") < times.date_to_ntz(F.col("dt"))))
    lo = times.ntz(first_day)
    hi = times.ntz(last_day + dt.timedelta(days=1))
    usage = (
        charges.where((F.col("created_at") >= lo) & (F.col("created_at") < hi))
        .groupBy("shop_subdomain", F.to_date("created_at").alias("dt"))
        .agg(F.sum("billed_amount").alias("daily_usage_revenue"))
    )
    plan_rows = shops.join(usage, ["shop_subdomain", "dt"], "left").select(
        "dt",
        "shop_subdomain",
        F.col("daily_plan_revenue").cast("double").alias("daily_plan_revenue"),
        F.coalesce(F.col("daily_usage_revenue"), F.lit(0.0)).alias("daily_usage_revenue"),
    ).withColumn("inc_amount", F.col("daily_plan_revenue") + F.col("daily_usage_revenue"))
    plan_rows = plan_rows.where(F.col("inc_amount") > 0)

    contracts = seeds.contracts(special_accounts).select("shop_subdomain", "daily_plan_revenue", "first_dt", "last_dt", days)
    contract_rows = contracts.where(
        (F.col("first_dt") <= F.col("dt")) & (F.col("last_dt").isNull() | (F.col("last_dt") >= F.col("dt")))
    ).select(
        "dt",
        "shop_subdomain",
        F.col("daily_plan_revenue").cast("double").alias("daily_plan_revenue"),
        F.lit(0.0).alias("daily_usage_revenue"),
        F.col("daily_plan_revenue").cast("double").alias("inc_amount"),
    )
    return plan_rows.unionByName(contract_rows)


def ledger_day(s: Settings, day: dt.date | None = None) -> dt.date:
    """The default ledger day: the day before the run."""
    return day or (s.as_of.date() - dt.timedelta(days=1))


def daily_revenue_ledger(installs, charges, special_accounts, s: Settings, day: dt.date | None = None) -> DataFrame:
    d = ledger_day(s, day)
    return revenue_ledger(installs, charges, special_accounts, d, d, s)


def last_month_ledger(installs, charges, special_accounts, s: Settings) -> DataFrame:
    """The ledger of the last full calendar month before the run."""
    last = s.as_of.date().replace(day=1) - dt.timedelta(days=1)
    return revenue_ledger(installs, charges, special_accounts, last.replace(day=1), last, s)


def arr_run_rate(installs, charges, special_accounts, s: Settings) -> DataFrame:
    """round(12.167 x revenue of the last 30 full days, 2); 0 when there is none."""
    last = s.as_of.date() - dt.timedelta(days=1)
    first = s.as_of.date() - dt.timedelta(days=30)
    ledger = revenue_ledger(installs, charges, special_accounts, first, last, s)
    return ledger.agg(
        F.round(F.lit(S.ARR_FACTOR) * F.coalesce(F.sum("inc_amount"), F.lit(0.0)), 2).alias("arr")
    )


# ---------------------------------------------------------------- spans and churn

def install_spans(app_lifecycle: DataFrame, s: Settings) -> DataFrame:
    """Each install event paired with the shop's next uninstall at or after it."""
    ev = app_lifecycle.select("event_id", F.lower("shop_subdomain").alias("shop_subdomain"), F.col("event_ts").alias("installed_at"), "event")
    kind = F.col("event")
    paired = next_event(ev, "shop_subdomain", "installed_at", kind == "app_installed", kind == "app_uninstalled", "uninstalled_at")
    end = F.coalesce(F.col("uninstalled_at"), times.ntz(s.as_of))
    return paired.select(
        "event_id",
        "shop_subdomain",
        "installed_at",
        "uninstalled_at",
        times.day_boundaries(F.col("installed_at"), end).alias("days_installed"),
        times.hour_boundaries(F.col("installed_at"), end).alias("hours_installed"),
        F.col("uninstalled_at").isNull().alias("is_open"),
    )


def churn_columns() -> tuple[Column, Column]:
    """Counts over churned installs: all, and the paying ones."""
    return F.count(F.lit(1)).alias("churned_users"), F.count_if(F.coalesce(F.col("_paid"), F.lit(False))).alias("churned_customers")


def churned_installs(churned: DataFrame, installs: DataFrame) -> DataFrame:
    """Ended spans with `_paid` set where the install had a price."""
    price = F.trim(J.parse("billing", J.BILLING)["plan_price"])
    paid_docs = installs.select(
        "shop_subdomain",
        F.date_trunc("minute", F.col("created_at")).alias("_minute"),
        price.alias("_price"),
    ).where((F.col("_price") != "") & (F.col("_price").try_cast("double") > 0))
    # One row per (shop, minute) on the document side, so the left join cannot fan out.
    paid_keys = paid_docs.select("shop_subdomain", "_minute").distinct().withColumn("_paid", F.lit(True))
    return churned.withColumn("_minute", F.date_trunc("minute", F.col("installed_at"))).join(
        paid_keys, ["shop_subdomain", "_minute"], "left"
    )


def churn_counts(spans: DataFrame, installs: DataFrame, s: Settings) -> DataFrame:
    """Uninstalls in the seven full days before the run: all, and those of paying installs."""
    return churned_installs(spans.where(times.in_last_days(F.col("uninstalled_at"), s.as_of, 7)), installs).agg(*churn_columns())


def write_ledger(ledger: DataFrame, path: str, day: dt.date) -> DataFrame:
    """Store one day of the ledger in its own partition and return the stored rows. A rerun replaces
    the day's rows instead of adding to them, and leaves the day empty when it yields none."""
    rows, folder = ledger.where(F.col("dt") == F.lit(day)).drop("dt"), f"{path.rstrip('/')}/dt={day.isoformat()}"
    sinks.overwrite(rows, folder)
    return ledger.sparkSession.read.schema(rows.schema).parquet(folder).select(F.lit(day).alias("dt"), "*")


def import_payouts(partner_payouts: DataFrame, path: str, quarantine_path: str) -> None:
    """Write the typed payout rows, and the lines whose time does not parse to quarantine."""
    good, bad = split_payouts(partner_payouts)
    sinks.overwrite(good, path)
    sinks.overwrite(bad, quarantine_path)
