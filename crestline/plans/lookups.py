"""Typed lookup tables from hand-kept CSV files, and the checks that joins against them need.

The files arrive as raw text lines. Line 1 of a file names its fields. A line that breaks a rule is marked and
quarantined, and never stops the load.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crestline.sources import sinks


@dataclass(frozen=True)
class Lookup:
    """The fields of one file; `key` must be unique, and only the `optional` fields may be blank."""

    fields: str
    key: tuple[str, ...]
    optional: tuple[str, ...] = ()


LOOKUPS = {
    "staff_shops.csv": Lookup("shop_subdomain string", ("shop_subdomain",)),
    "contract_shops.csv": Lookup(
        "shop_subdomain string, daily_plan_revenue decimal(10,2), first_dt date, last_dt date", ("shop_subdomain",), ("last_dt",)),
    "funnel_steps.csv": Lookup("name string, action string, step_order int, feed string", ("action", "feed")),
}

# A quoted value, in which quotes are doubled, or one that starts with no quote; both may be padded.
_VALUE = r'\s*"[^"]*+(?:""[^"]*+)*+"\s*|\s*(?:[^",\s][^,]*)?'
_PADDING = r"^\s+|\s+$"


def _values(line: Column) -> Column:
    """The values of a CSV line without padding, '' for blank ones; NULL if a quote isn't closed."""
    # With a comma in front of every value, no match is empty.
    led = F.concat(F.lit(","), line)

    def bare(value: Column) -> Column:
        padded = F.regexp_replace(value, _PADDING, "")
        inner = F.replace(F.substring(padded, F.lit(2), F.length(padded) - 2), F.lit('""'), F.lit('"'))
        return F.when(padded.startswith('"'), F.regexp_replace(inner, _PADDING, "")).otherwise(padded)

    return F.when(led.rlike(f"^(?:,(?:{_VALUE}))+$"), F.transform(F.regexp_extract_all(led, F.lit(f",({_VALUE})"), F.lit(1)), bare))


def _typed(value: Column, data_type: str) -> Column:
    if data_type == "date":
        value = F.when(value.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), value)
    return value.try_cast(data_type)


def typed_lines(lines: DataFrame, lookups: dict[str, Lookup] = LOOKUPS) -> DataFrame:
    """Every line below the header of the known files, blank ones aside, with typed fields and `is_valid`.

    A line is invalid if it has the wrong number of fields, a blank one that isn't optional, a value that doesn't fit its
    type, a quote that isn't closed, or the key of an earlier valid line. Its fields are NULL, as are those that
    its file lacks."""
    rows = lines.where(F.col("file_name").isin(*lookups) & (F.col("line_no") > 1) & F.col("line").rlike(r"\S"))
    rows = rows.select("line_id", "file_name", "line_no", "line", _values(F.col("line")).alias("_values"))
    raw: dict[str, list] = {}
    types, sound, key = {}, [], []
    for name, lookup in lookups.items():
        own = F.col("file_name") == name
        fields = StructType.fromDDL(lookup.fields)
        fits = F.size("_values") == len(fields)
        for place, field in enumerate(fields):
            value = F.nullif(F.get("_values", F.lit(place)), F.lit(""))
            raw.setdefault(field.name, []).append((own, value))
            types[field.name] = field.dataType.simpleString()
            typed = _typed(value, types[field.name])
            fits &= typed.isNotNull() | (value.isNull() if field.name in lookup.optional else F.lit(False))
        sound.append((own, fits))
        key.append((own, F.array(*(F.get("_values", F.lit(fields.names.index(k))) for k in lookup.key))))

    def of_file(choices: list[tuple[Column, Column]]) -> Column:
        return F.coalesce(*(F.when(own, value) for own, value in choices))

    rows = rows.select("*", F.coalesce(of_file(sound), F.lit(False)).alias("_sound"), of_file(key).alias("_key"))
    place = F.row_number().over(Window.partitionBy("file_name", "_sound", "_key").orderBy("line_no", "line_id"))
    rows = rows.withColumn("is_valid", F.col("_sound") & (place == 1))
    fields = [F.when(F.col("is_valid"), _typed(of_file(choices), types[c])).alias(c) for c, choices in raw.items()]
    return rows.select("line_id", "file_name", "line_no", "line", *fields, "is_valid")


def load(lines: DataFrame, target: str, lookups: dict[str, Lookup] = LOOKUPS) -> DataFrame:
    """Write one typed table per lookup file under `target`, and the invalid lines to `quarantine`; returns all lines."""
    sinks.overwrite(typed_lines(lines, lookups), f"{target}/lines")
    written = lines.sparkSession.read.parquet(f"{target}/lines")
    for name, lookup in lookups.items():
        own = written.where(F.col("is_valid") & (F.col("file_name") == name))
        sinks.overwrite(own.select(*StructType.fromDDL(lookup.fields).names), f"{target}/{name.removesuffix('.csv')}")
    sinks.overwrite(written.where(~F.col("is_valid")).select("line_id", "file_name", "line_no", "line"), f"{target}/quarantine")
    return written.drop("line_no", "line")


def read(spark: SparkSession, target: str, name: str) -> DataFrame:
    """One loaded lookup table, such as `staff_shops`."""
    return spark.read.parquet(f"{target}/{name}")
