"""Comma lists held in one text column, treated as multisets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def remove_one_each(items: Column, drop) -> Column:
    """Remove one occurrence of each value in `drop` (a multiset difference; repeats survive).

    A single fold over the drop list keeps the expression small however long the list is."""
    if not drop:
        return items
    return F.aggregate(
        F.array(*[F.lit(v) for v in drop]),
        items,
        lambda acc, v: F.filter(acc, lambda x, i: i != F.array_position(acc, v) - 1),
    )


def canonical_list(text: Column, drop=()) -> Column:
    """Split on ',', sort ascending (case-sensitive, repeats kept), drop one of each `drop` value,
    rejoin with ','. '' and NULL give NULL; a list emptied by the drop gives ''."""
    items = remove_one_each(F.array_sort(F.split(text, ",")), drop)
    return F.when(text.isNotNull() & (text != ""), F.array_join(items, ","))
