"""Ordered string chains per group (LISTAGG ... WITHIN GROUP)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ordered_chain(value: str, order: list[str], sep: str, where: str | None = None) -> Column:
    """Aggregate expression joining `value` in `order` with `sep`; NULL items are skipped.

    With `where`, only rows where that SQL predicate holds take part. A group whose items
    are all NULL gives '' when it has rows taking part; one with none gives NULL."""
    order_sql = ", ".join(f"{o} ASC NULLS LAST" for o in order)
    sep_sql = sep.replace("'", "''")
    item = value if where is None else f"CASE WHEN {where} THEN {value} END"
    agg = F.expr(f"listagg({item}, '{sep_sql}') WITHIN GROUP (ORDER BY {order_sql})")
    present = F.count_if(F.expr(where)) > 0 if where is not None else F.count(F.lit(1)) > 0
    return F.when(present, F.coalesce(agg, F.lit("")))


def distinct_list(value: str, sep: str = ",") -> Column:
    """Sorted distinct values joined with `sep`; NULL when there are none."""
    sep_sql = sep.replace("'", "''")
    return F.expr(f"listagg(DISTINCT {value}, '{sep_sql}') WITHIN GROUP (ORDER BY {value})")
