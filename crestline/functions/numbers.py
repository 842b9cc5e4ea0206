"""Numeric cleaning and bucketing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_number(text: Column, precision: int = 38) -> Column:
    """Numeric text or JSON number rounded half-up to a whole number; '' and junk give NULL."""
    exact = F.trim(text).try_cast("decimal(38,10)")
    return F.round(exact, 0).cast(f"decimal({precision},0)")


def first_bound_above(value: Column, bounds) -> Column:
    """The first bound strictly greater than the value, else NULL (also for NULL)."""
    expr = None
    for b in bounds:
        expr = F.when(value < F.lit(float(b)), F.lit(float(b))) if expr is None else expr.when(
            value < F.lit(float(b)), F.lit(float(b))
        )
    return expr


def labelled_bucket(days: Column, buckets, otherwise: str) -> Column:
    """Labels for a day count: the first bucket is an exact match, later ones are upper bounds."""
    first_bound, first_label = buckets[0]
    expr = F.when(days == F.lit(first_bound), F.lit(first_label))
    for bound, label in buckets[1:]:
        expr = expr.when(days <= F.lit(bound), F.lit(label))
    return expr.otherwise(F.lit(otherwise))
