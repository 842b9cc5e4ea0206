"""Data-quality jobs over raw, staged and mart tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crestline import settings as S
from crestline.functions import times
from crestline.operators import checks
from crestline.settings import Settings

# Id column of each raw table, in report order.
KEY_COLUMNS = (
    ("shop_installs", "install_id"),
    ("workflows", "workflow_id"),
    ("workflow_steps", "step_id"),
    ("run_tasks", "task_id"),
    ("usage_charges", "charge_id"),
    ("product_events", "event_id"),
    ("page_views", "message_id"),
    ("app_lifecycle", "event_id"),
)

# Columns each raw table must always fill.
REQUIRED_COLUMNS = (
    ("shop_installs", ("install_id", "shop_subdomain", "created_at")),
    ("workflows", ("workflow_id", "shop_subdomain")),
    ("workflow_steps", ("step_id", "workflow_id")),
    ("run_tasks", ("task_id", "created_at")),
    ("usage_charges", ("charge_id", "shop_subdomain", "created_at")),
    ("product_events", ("user_id", "event_ts")),
)

# Flag columns that should hold both values.
FLAG_COLUMNS = (
    ("shop_installs", ("is_deleted",)),
    ("workflows", ("enabled", "is_premium", "is_deleted")),
    ("workflow_steps", ("is_deleted",)),
)

# Columns each staged and mart table must always fill.
FILLED_COLUMNS = {
    "currency_rates": ("currency", "rate"),
    "stg_shops": ("shop_subdomain", "first_installed_at_utc", "is_custom_app"),
    "stg_workflows": ("workflow_id", "shop_subdomain"),
    "stg_billing_accounts": ("shop_subdomain",),
    "stg_entitlements": ("shop_subdomain",),
    "mart_charges": ("charge_id", "shop_subdomain", "charged_at_pt"),
    "mart_workflows": ("workflow_id",),
    "mart_workflow_steps": ("workflow_step_id", "workflow_id"),
    "mart_shops": ("shop_subdomain",),
}

STEP_TYPES = ("input", "output")
BILLING_METHODS = ("shopify", "chargebee")
MOST_STEPS = 100

# Sources with a load-time column and their freshness limits in hours.
FRESHNESS_SOURCES = (
    ("shop_installs", "loaded_at", S.FRESHNESS_DEFAULT),
    ("workflows", "loaded_at", S.FRESHNESS_DEFAULT),
    ("workflow_steps", "loaded_at", S.FRESHNESS_DEFAULT),
    ("product_events", "received_at", S.FRESHNESS_EVENTS),
    ("user_profiles", "received_at", S.FRESHNESS_DEFAULT),
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def key_uniqueness_audit(table) -> DataFrame:
    """Repeated non-NULL id values of every raw table; `table` maps a name to its DataFrame."""
    return _union([checks.repeated_keys(table(t), t, k) for t, k in KEY_COLUMNS])


def not_null_audit(table) -> DataFrame:
    return _union([checks.null_counts(table(t), t, cols) for t, cols in REQUIRED_COLUMNS])


def boolean_coverage(table) -> DataFrame:
    return _union([checks.distinct_booleans(table(t), t, cols) for t, cols in FLAG_COLUMNS])


def charge_relationships(charges: DataFrame, shops: DataFrame) -> DataFrame:
    """Usage charges whose shop is not a staged shop."""
    return checks.orphans(charges, "shop_subdomain", shops, "shop_subdomain").select("charge_id", "shop_subdomain")


def staged_row_floor(shops: DataFrame, floor: int) -> DataFrame:
    """Row count of the staged shops against the floor, and the share with a first install."""
    return shops.agg(
        F.count(F.lit(1)).alias("row_count"),
        (F.count(F.lit(1)) >= floor).alias("passed_floor"),
        checks.not_null_share("first_installed_at_utc").cast("double").alias("first_installed_share"),
    )


def orphan_step_percent(steps: DataFrame, workflows: DataFrame) -> DataFrame:
    return checks.orphan_percent(steps, "workflow_id", workflows, "workflow_id")


def source_freshness(table, s: Settings) -> DataFrame:
    """Age in whole hours of each source's newest load, graded against warn and error limits."""
    as_of = times.ntz(s.as_of)
    frames = []
    for name, col, (warn, error) in FRESHNESS_SOURCES:
        newest = table(name).agg(F.max(col).alias("newest"))
        age = times.whole_hours(F.col("newest"), as_of)
        status = (
            F.when(F.col("newest").isNull(), F.lit("error"))
            .when(age >= error, F.lit("error"))
            .when(age >= warn, F.lit("warn"))
            .otherwise(F.lit("pass"))
        )
        frames.append(
            newest.select(F.lit(name).alias("source"), "newest", age.alias("age_hours"), status.alias("status"))
        )
    return _union(frames)


def quality_suite(models: dict[str, DataFrame], floor: int) -> DataFrame:
    """Every declared test on staged and mart tables as (test, table, column, failures, passed).

    `models` holds currency_rates, stg_shops, stg_workflows, stg_billing_accounts, stg_entitlements,
    mart_charges, mart_workflows, mart_workflow_steps and mart_shops. `floor` is the least number of shops;
    it must not come from the data it guards, or it would fall with a truncated load."""
    results = []

    def record(df: DataFrame, test: str, table: str, column: str | None) -> None:
        results.append(
            df.select(
                F.lit(test).alias("test_name"),
                F.lit(table).alias("table_name"),
                F.lit(column).cast("string").alias("column_name"),
                F.col("failures").cast("long").alias("failures"),
            )
        )

    rows = F.count(F.lit(1)).alias("failures")
    for table, cols in FILLED_COLUMNS.items():
        agg = models[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        for c in cols:
            record(agg.select(F.col(c).alias("failures")), "not_null", table, c)

    unique = {
        "currency_rates": "currency",
        "stg_shops": "shop_subdomain",
        "stg_workflows": "workflow_id",
        "stg_billing_accounts": "shop_subdomain",
        "mart_charges": "charge_id",
        "mart_workflows": "workflow_id",
        "mart_workflow_steps": "workflow_step_id",
        "mart_shops": "shop_subdomain",
    }
    for table, col in unique.items():
        dupes = checks.repeated_keys(models[table], table, col).agg(F.count(F.lit(1)).alias("failures"))
        record(dupes, "unique", table, col)

    shops = models["stg_shops"]
    for table in ("stg_workflows", "mart_charges"):
        bad = checks.orphans(models[table], "shop_subdomain", shops, "shop_subdomain").agg(
            F.count(F.lit(1)).alias("failures")
        )
        record(bad, "relationships", table, "shop_subdomain")

    types = checks.accepted_values(models["mart_workflow_steps"], "step_type", STEP_TYPES)
    record(types.agg(rows), "accepted_values", "mart_workflow_steps", "step_type")
    for table, column, low in (("currency_rates", "rate", 0), ("mart_workflow_steps", "position_in_workflow", 1)):
        record(checks.accepted_range(models[table], column, low).agg(rows), "accepted_range", table, column)
    for table, source in (("mart_shops", "stg_shops"), ("mart_workflows", "stg_workflows")):
        counts = checks.equal_rowcount(models[table], models[source])
        record(counts.select(F.abs(F.col("rows") - F.col("other_rows")).alias("failures")), "equal_rowcount", table, None)

    for table in ("stg_shops", "mart_shops"):
        n = models[table].agg(F.greatest(F.lit(floor) - F.count(F.lit(1)), F.lit(0)).alias("failures"))
        record(n, "row_count_floor", table, None)

    for column, least in (("first_installed_at_utc", 0.95), ("is_pql", 0.9)):
        share = models["mart_shops"].agg(checks.not_null_share(column).alias("_s"))
        record(share.select(F.when(F.col("_s") >= least, 0).otherwise(1).alias("failures")), "not_null_share", "mart_shops", column)

    return _union(results).withColumn("passed", F.col("failures") == 0)


def declared_rule_checks(models: dict[str, DataFrame], leads: DataFrame) -> DataFrame:
    """The rules on billing, workflows, rates and profiles, one row each, with the rows that break them.

    `models` holds stg_billing_accounts, stg_shops, mart_workflows, currency_rates and stg_profiles; `leads` has the
    lead flags of each profile. One in ten shops may lack these flags; every other rule allows no failure."""
    billing, shops, rates, profiles = (models[t] for t in ("stg_billing_accounts", "stg_shops", "currency_rates", "stg_profiles"))
    failing, total = F.col("failing_rows"), F.count(F.lit(1)).alias("failing_rows")

    def result(table: str, column: str, rule: str, counted: DataFrame, passed: Column = failing == 0) -> DataFrame:
        return counted.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(rule).alias("rule"),
                              failing.cast("long").alias("failing_rows"), passed.alias("passed"))

    counts = checks.equal_rowcount(billing, shops).select(F.abs(F.col("rows") - F.col("other_rows")).alias("failing_rows"))
    flagged = profiles.join(leads.where("is_pql IS NOT NULL").select("user_key"), "user_key", "left_semi")
    flagged = flagged.select("shop_subdomain", F.lit(True).alias("flagged")).distinct()
    unflagged = shops.join(flagged, "shop_subdomain", "left").agg(F.count_if(F.col("flagged").isNull()).alias("failing_rows"), F.count(F.lit(1)).alias("rows"))
    return _union([
        result("stg_billing_accounts", "billing_method", "accepted_values", checks.accepted_values(billing, "billing_method", BILLING_METHODS).agg(total)),
        result("stg_billing_accounts", "shop_subdomain", "equal_rowcount", counts),
        result("mart_workflows", "step_count", "accepted_range", checks.accepted_range(models["mart_workflows"], "step_count", maximum=MOST_STEPS).agg(total)),
        result("currency_rates", "currency", "unique", checks.repeated_keys(rates, "currency_rates", "currency").agg(total)),
        result("currency_rates", "rate", "not_null", rates.where("rate IS NULL").agg(total)),
        result("stg_profiles", "user_key", "unique", checks.repeated_keys(profiles, "stg_profiles", "user_key").agg(total)),
        result("stg_shops", "is_pql", "not_null_share", unflagged, 10 * failing <= F.col("rows")),
    ])
