"""Editing wide tables without listing their columns.

Replicated documents carry loader bookkeeping and grow new fields over time; these helpers
drop, rename, replace and prefix columns by rule so a model keeps working when a source
gains a column.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Loader bookkeeping fields replicated tables carry; never business data.
LOADER_FIELDS = ("database_name", "ingested_at", "loaded_at", "marked_deleted", "loader_id")

# Key columns that prefixing leaves alone, and the time columns renamed to <prefix>_at_pt.
PREFIX_KEEP = ("shop_subdomain", "user_pseudo_id")
PREFIX_TIME_COLUMNS = ("created_at", "event_timestamp_pt")


def reshape(
    df: DataFrame,
    exclude: Iterable[str] = (),
    rename: Mapping[str, str] | None = None,
    replace: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Drop, rename and replace columns; every other column passes through unchanged."""
    out = df.drop(*exclude)
    if rename:
        out = out.withColumnsRenamed({k: v for k, v in rename.items() if k in out.columns})
    if replace:
        out = out.withColumns(dict(replace))
    return out


def groom(df: DataFrame, exclude: Iterable[str] = (), loader_fields: Iterable[str] = LOADER_FIELDS) -> DataFrame:
    """Drop the given columns, a `group` column and loader fields, matching names without case."""
    drop = {c.lower() for c in exclude} | {"group"} | {c.lower() for c in loader_fields}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in drop])


def prefixed(df: DataFrame, prefix: str, exclude: Iterable[str] = ()) -> DataFrame:
    """Prefix every column's lower-cased name (keys and `exclude` are left out of the result); '' becomes
    NULL; the creation or event time becomes `<prefix>_at_pt`. Names match without case."""
    skip = {c.lower() for c in (*PREFIX_KEEP, *exclude)}
    cols = []
    for c in df.columns:
        if c.lower() in skip:
            continue
        name = f"{prefix}_at_pt" if c.lower() in PREFIX_TIME_COLUMNS else f"{prefix}_{c.lower()}"
        value = F.col(f"`{c}`")
        if dict(df.dtypes)[c] == "string":
            value = F.nullif(value, F.lit(""))
        cols.append(value.alias(name))
    return df.select(*cols)


def drop_prefixed(df: DataFrame, prefixes: Iterable[str]) -> DataFrame:
    """Drop every column whose name starts with one of `prefixes` (case-sensitive)."""
    ps = tuple(prefixes)
    return df.drop(*[c for c in df.columns if c.startswith(ps)])
