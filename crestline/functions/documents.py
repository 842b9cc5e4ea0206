"""JSON document columns.

Replicated documents arrive as JSON text. Each column is parsed once with `from_json`
against the schema below; leaves are read as text so numbers, strings and nested values
all survive (a non-string leaf is kept as its JSON text). Missing keys, JSON null and
invalid documents all give NULL leaves.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHOPIFY = (
    "id string, name string, plan_name string, currency string, country string, "
    "created_at string, updated_at string"
)

BILLING = (
    "plan_name string, plan_price string, plan_interval string, plan_type string, "
    "method struct<name: string, chargebee_id: string, shopify_id: string>, "
    "overage struct<last_count: string>, "
    "plan struct<id: string, status: string, used: string, days_complete: string, "
    "percent_complete: string, percent_used: string, trial_days: string, trial_ends: string, "
    "updated_at: string, billing_on: string, balance_remaining: string, balance_used: string, overlimit_date: string, "
    "interval: string, start: string>, "
    "plan_start string, plan_volume string"
)

ANALYTICS = (
    "initial struct<orders_count: string, orders_gmv: string, shopify_plan_name: string>, "
    "orders struct<count: string, gmv: string>"
)

WIZARD = "builder struct<step: string>"

ATTRIBUTE = "name string, value string, status string"

TASK_METADATA = (
    "trigger struct<step_type: string>, unbillable_reason string, "
    "parents array<struct<task_id: string>>, automation struct<_id: string>, "
    "child_fails string, is_executed string, attempt string"
)

STEP_METADATA = "description string, version string"


def parse(col: str | Column, schema: str) -> Column:
    """Parse a JSON text column once; invalid text gives a struct of NULLs or NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.from_json(c, schema, {"mode": "PERMISSIVE"})


def _enclosed(c: Column) -> Column:
    """The text inside a larger document, where stray text behind it breaks the syntax or makes a second element."""
    return F.concat(F.lit('{"document":['), c, F.lit('],"end":true}'))


def _whole(c: Column, data_type: str) -> Column:
    """The text as `data_type`, or NULL if it isn't one JSON value without stray text behind it."""
    parsed = F.from_json(_enclosed(c), f"document array<{data_type}>, end boolean")
    # The filter uses the parsed value several times but holds the parser once.
    valid = F.filter(F.array(parsed), lambda p: p["end"] & (F.size(p["document"]) == 1))
    return F.get(F.get(valid, F.lit(0))["document"], F.lit(0))


def parse_strict(col: str | Column, schema: str) -> Column:
    """Like `parse`, but a document followed by stray text counts as invalid and gives NULL."""
    return _whole(F.col(col) if isinstance(col, str) else col, f"struct<{schema}>")


def variant(col: str | Column) -> Column:
    """A JSON text column as a variant; NULL if the text is invalid or followed by stray text."""
    parsed = F.try_parse_json(_enclosed(F.col(col) if isinstance(col, str) else col))
    whole = F.filter(F.array(parsed), lambda p: F.try_variant_get(p, "$.end", "boolean") & F.try_variant_get(p, "$.document[1]", "variant").isNull())
    return F.try_variant_get(F.get(whole, F.lit(0)), "$.document[0]", "variant")


def attributes(col: str | Column) -> Column:
    """A `[{name, value, status}]` array column; NULL, invalid or non-array text gives NULL.

    Elements are parsed one by one, so an odd one gives NULL fields and leaves the others whole."""
    c = F.col(col) if isinstance(col, str) else col
    elements = F.when(c.rlike(r"^\s*\["), _whole(c, "array<string>"))
    return F.transform(elements, lambda e: F.from_json(F.coalesce(e, F.lit("{}")), ATTRIBUTE))
