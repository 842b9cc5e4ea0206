"""What happened to each shop: one dated list for support, and the history of its profile."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crestline.functions import lists, times
from crestline.operators.windows import latest_per_key, position_from_latest
from crestline.settings import UTILITY_APPS, Settings
from crestline.sources.sinks import VersionedTable

LIFECYCLE_KINDS = {"app_installed": "installed", "app_uninstalled": "uninstalled"}
PROFILE_KINDS = {"support_lastreplyat": "support replied", "apps_core_shopify_appstorereviewat": "reviewed"}
TIMELINE_ORDER = (("shop_subdomain", "asc"), ("position", "asc"))


def account_timeline(
    lifecycle: DataFrame, workflows: DataFrame, charges: DataFrame, profiles: DataFrame, installs: DataFrame, staff: DataFrame, s: Settings
) -> DataFrame:
    """Installs, workflows, charges, support replies and reviews of each shop, numbered from the latest.

    Shops are the same if their names differ in case only; staff shops are left out."""
    def entries(df: DataFrame, kind: Column, at: str, source_id: Column, amount: Column = F.lit(None), shop: str = "shop_subdomain") -> DataFrame:
        return df.select(F.lower(shop).alias("shop_subdomain"), F.col(at).alias("at"), kind.alias("kind"),
                         source_id.cast("string").alias("source_id"), amount.cast("double").alias("amount"))

    parts = [entries(lifecycle.where(F.col("event") == event), F.lit(kind), "event_ts", F.col("event_id")) for event, kind in LIFECYCLE_KINDS.items()]
    parts.append(entries(workflows, F.lit("workflow created"), "created_at", F.col("workflow_id")))
    parts.append(entries(charges, F.lit("charged"), "created_at", F.col("charge_id"), F.col("billed_amount")))
    for column, kind in PROFILE_KINDS.items():
        # Every later version of a profile repeats these times.
        parts.append(entries(profiles.where(F.col(column).isNotNull()), F.lit(kind), column, F.lit(None), shop="id").distinct())
    internal = staff.select(F.lower("shop_subdomain").alias("shop_subdomain"))
    listed = reduce(DataFrame.unionByName, parts).join(internal, "shop_subdomain", "left_anti")
    numbered = position_from_latest(listed, "shop_subdomain", "at", [F.col("kind"), F.col("source_id")], "position")
    accounts = installs.groupBy(F.lower("shop_subdomain").alias("shop_subdomain")).agg(F.max("install_id").alias("account_id"))
    return numbered.join(accounts, "shop_subdomain", "left").select(
        "shop_subdomain", "position", times.to_local(F.col("at"), s.tz).alias("happened_at_pt"), "kind", "source_id", "amount", "account_id")


# ---------------------------------------------------------------- profile history

TRACKED = ("plan_name", "currency", "apps_used")


def profile_versions(profiles: DataFrame, s: Settings) -> DataFrame:
    """What the history tracks of each profile version."""
    return profiles.where(F.col("updatedat") < times.ntz(s.as_of)).select(
        F.col("id").alias("shop_subdomain"), "updatedat", "profile_row_id", F.col("shopify_planname").alias("plan_name"),
        F.col("analytics_currency").alias("currency"), lists.canonical_list(F.col("apps_core_meta_appsused_value"), UTILITY_APPS).alias("apps_used"))


def _turning_points(versions: DataFrame, *keys: str | Column) -> DataFrame:
    """The versions that differ from the one before, marked `changed`, and the newest of each key."""
    order, values = Window.partitionBy(*keys).orderBy("updatedat"), F.struct(*TRACKED)
    marked = versions.withColumns({"changed": ~values.eqNullSafe(F.lag(values).over(order)), "newest": F.lead(F.lit(1)).over(order).isNull()})
    return marked.where("changed OR newest").drop("newest")


def record_versions(table: VersionedTable, versions: DataFrame) -> bool:
    """Add profile versions to the stored history; returns whether there were any to add.

    Loads must come in order of `updatedat`. Of a load, only versions as new as the newest stored one are read. The table holds the
    versions that changed something, and each shop's newest, which a version of the same time may still replace."""
    current, stored = table.current(), table.stored()
    if current and current[1] is not None:
        versions = versions.where(F.col("updatedat") >= times.ntz(current[1]))
        if versions.join(stored, "profile_row_id", "left_anti").isEmpty():
            return False
    newest = versions.agg(F.max("updatedat")).first()[0]
    pool = versions if stored is None else stored.unionByName(versions)
    single = latest_per_key(pool, ["shop_subdomain", "updatedat"], [F.desc("profile_row_id")])
    # Within months first, so that a profile with very many versions is spread over tasks.
    thinned = _turning_points(single, "shop_subdomain", F.date_trunc("month", "updatedat")).drop("changed")
    table.commit(_turning_points(thinned, "shop_subdomain").drop("changed"), newest)
    return True


def profile_history(table: VersionedTable) -> DataFrame:
    """One row for each unbroken time in which a shop's plan, currency and apps stayed the same."""
    following = F.lead("updatedat").over(Window.partitionBy("shop_subdomain").orderBy("updatedat"))
    changes = _turning_points(table.stored(), "shop_subdomain").where("changed").withColumn("valid_to", following)
    return changes.select("shop_subdomain", F.col("updatedat").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"), *TRACKED)
