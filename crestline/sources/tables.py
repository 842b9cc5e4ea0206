"""Raw source tables.

A `Sources` object maps logical table names to Parquet files under one root folder (or to
catalog tables) and reads each lazily, so Catalyst prunes columns and pushes filters into
the scan of every query that uses it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crestline.sources.schemas import RAW_SCHEMAS

# Logical names of the raw tables the models read.
RAW_TABLES = (
    "shop_installs", "workflows", "workflow_steps", "run_tasks", "usage_charges",
    "product_events", "user_profiles", "page_views", "app_lifecycle", "partner_payouts",
    "fx_rates", "special_accounts", "lookup_lines",
)


class Sources:
    """Reads raw tables from `<root>/<name>.parquet`, or from the catalog when `root` is None."""

    def __init__(self, spark: SparkSession, root: str | None, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else root
        self._overrides = dict(overrides or {})
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        if name not in self._cache:
            if self.root is None:
                self._cache[name] = self.spark.table(name)
            elif name in RAW_SCHEMAS:
                self._cache[name] = self.spark.read.schema(RAW_SCHEMAS[name]).parquet(self.path(name))
            else:
                self._cache[name] = self.spark.read.parquet(self.path(name))
        return self._cache[name]

    def found_schema(self, name: str) -> StructType:
        """The columns that the table really has, over all of its files."""
        if name in self._overrides or self.root is None:
            return self.table(name).schema
        return self.spark.read.option("mergeSchema", True).parquet(self.path(name)).schema

    def with_added(self, name: str) -> DataFrame:
        """The declared columns, and behind them those that the source gained since."""
        if name in self._overrides or self.root is None:
            return self.table(name)
        declared = StructType.fromDDL(RAW_SCHEMAS[name])
        known = {c.lower() for c in declared.names}
        added = [f for f in self.found_schema(name) if f.name.lower() not in known]
        return self.spark.read.schema(StructType([*declared, *added])).parquet(self.path(name)) if added else self.table(name)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_TABLES:
            raise AttributeError(name)
        return self.table(name)

    def schema_of(self, name: str):
        return self.table(name).schema


def schema_drift(sources: Sources, declared: Mapping[str, str] = RAW_SCHEMAS) -> DataFrame:
    """One row for each column of the raw tables that is declared or found, and whether it was added, is missing
    or changed its type. Names match whatever their case. Only the files' descriptions are read, no rows."""
    rows = []
    for table, ddl in declared.items():
        wanted, found = ({f.name.lower(): f.dataType.simpleString() for f in s} for s in (StructType.fromDDL(ddl), sources.found_schema(table)))
        for column in {**wanted, **found}:
            before, now = wanted.get(column), found.get(column)
            change = "added" if before is None else "missing" if now is None else "none" if before == now else "retyped"
            rows.append((table, column, before, now, change))
    return sources.spark.createDataFrame(rows, "table_name string, column_name string, declared_type string, found_type string, change string")
