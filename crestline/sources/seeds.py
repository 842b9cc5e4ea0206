"""Lookup tables: the hand-kept account list and the funnel step list.

Both are small and fixed in size, so joins against them broadcast safely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crestline import settings as S


def staff_shops(special_accounts: DataFrame) -> DataFrame:
    """Internal shops (kind 'staff')."""
    return special_accounts.where(F.col("kind") == "staff").select("shop_subdomain").distinct()


def contracts(special_accounts: DataFrame) -> DataFrame:
    """Custom-contract shops with their fixed daily revenue and contract dates."""
    return special_accounts.where(F.col("kind") == "contract").select(
        "shop_subdomain", "daily_plan_revenue", "first_dt", "last_dt"
    )


def funnel_steps(spark: SparkSession) -> DataFrame:
    """(feed, action, step_order, step_name) for every event that achieves a funnel step."""
    return spark.createDataFrame(
        list(S.FUNNEL_STEPS), "feed string, action string, step_order int, step_name string"
    )


def read_seed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A typed CSV seed: header row, padded fields trimmed, blank fields as NULL."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", True)
        .option("ignoreTrailingWhiteSpace", True)
        .option("nullValue", "")
        .csv(path)
    )
