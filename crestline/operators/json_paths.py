"""Discover the leaf paths of a JSON document column, and flatten the column into one text column per path.

Documents are walked level by level inside one plan, so the work is distributed and only the distinct
paths and their counts come out. Arrays are leaves and are not descended.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crestline.functions import documents as J
from crestline.sources.storage import saved

#: Levels of nesting walked in the first scan; each further scan, which only deeper documents cause, doubles them.
FIRST_LEVELS = 4


def flat_column_name(path: Column) -> Column:
    """Lower-case the path; '-', '.' and '[' become '_'; ']' and "'" are removed."""
    name = F.lower(path)
    for old, new in (("-", "_"), (".", "_"), ("[", "_"), ("]", ""), ("'", "")):
        name = F.replace(name, F.lit(old), F.lit(new))
    return name


def _object(value: str) -> Column:
    return F.try_variant_get(F.col(value), "$", "map<string,variant>")


def _counted_keys(df: DataFrame, col: str) -> DataFrame:
    """(keys, n): the keys that lead to each non-object value, outermost first, and the number of documents with it."""
    levels = FIRST_LEVELS
    while True:
        walk = df.select(J.variant(col).alias("value")).select(F.array().cast("array<string>").alias("keys"), _object("value").alias("below"), "value")
        walk = walk.where(F.col("below").isNotNull())
        for _ in range(levels):
            children = F.transform(F.map_entries("below"), lambda e: F.struct(F.array_append("keys", e["key"]).alias("keys"), e["value"].alias("value")))
            itself = F.array(F.struct("keys", "value"))
            walk = walk.select(F.explode(F.when(F.col("below").isNotNull(), children).otherwise(itself)).alias("r")).select("r.*")
            walk = walk.withColumn("below", _object("value"))
        deeper = F.coalesce(F.size("below") > 0, F.lit(False)).alias("deeper")
        leaf = F.col("below").isNull() | (F.size("below") > 0)
        found = saved(walk.where(leaf).groupBy("keys", deeper).agg(F.count("*").alias("n")), "json_paths")
        if found.where("deeper").isEmpty():
            return found.drop("deeper")
        levels *= 2


def leaf_paths(df: DataFrame, col: str) -> DataFrame:
    """(path, column_name, n_rows): every path reaching a non-object value at any depth, with the number
    of documents where it exists. Invalid or NULL documents contribute nothing."""
    paths = _counted_keys(df, col).groupBy(F.array_join("keys", ".").alias("path")).agg(F.sum("n").alias("n_rows"))
    return paths.select("path", flat_column_name(F.col("path")).alias("column_name"), "n_rows")


def flatten(df: DataFrame, col: str, keep: list[str]) -> DataFrame:
    """The columns `keep` and one text column for each leaf path that any document of `col` has.

    Columns are named as by `leaf_paths`; paths take their names in code point order, and a taken one gets
    the first free of _2, _3 and so on. Strings are kept as they are, numbers are plain decimals without trailing
    zeros, arrays are JSON text. A missing path, JSON null, an object, and a NULL or invalid document give NULL."""
    routes = _counted_keys(df, col).select(F.array_join("keys", ".").alias("path"), "keys", flat_column_name(F.array_join("keys", ".")).alias("name"))
    found: dict[str, list] = {}
    # One row for each path, of which every one becomes a column.
    for row in sorted(routes.collect()):
        found.setdefault(row["path"], []).append(row)
    taken = {c.lower() for c in keep}
    columns = []
    for rows in found.values():
        name, n = rows[0]["name"], 1
        while name in taken:
            n += 1
            name = f"{rows[0]['name']}_{n}"
        taken.add(name)
        columns.append(F.coalesce(*(_as_text(_value(F.col("_document"), row["keys"])) for row in rows)).alias(name))
    return df.select(*keep, J.variant(col).alias("_document")).select(*keep, *columns)


def _value(document: Column, keys: list[str]) -> Column:
    if all(re.fullmatch(r"[\w .:$-]+", k) for k in keys):
        return F.try_variant_get(document, "$" + "".join(f'["{k}"]' for k in keys), "variant")
    for key in keys:
        document = F.try_element_at(F.try_variant_get(document, "$", "map<string,variant>"), F.lit(key))
    return document


def _as_text(value: Column) -> Column:
    text, kind = F.try_variant_get(value, "$", "string"), F.schema_of_variant(value)
    # Numbers written with an exponent, or of over 38 digits; 340 decimals hold the smallest of them.
    plain = F.regexp_replace(F.format_string("%.340f", F.try_variant_get(value, "$", "double")), r"\.?0+$", "")
    return F.when(kind == "DOUBLE", plain).when(~kind.startswith("OBJECT<"), text)
