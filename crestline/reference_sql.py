"""Reference SQL (DuckDB dialect) that states what each query returns.

Each `plans/sql/<query>.sql` is a query over the raw tables registered as views under their
own names. A first line `-- uses: a, b` names other reference queries it reads as tables;
they are prepended as CTEs in that order. Tests run the job on Spark and this SQL on DuckDB
over the same files and compare the rows.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"
_USES = re.compile(r"^--\s*uses:\s*(.+)$", re.MULTILINE)


def _raw(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _uses(text: str) -> list[str]:
    m = _USES.search(text)
    return [u.strip() for u in m.group(1).split(",")] if m else []


def _body(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.startswith("--")).strip().rstrip(";")


def _ordered_deps(name: str, seen: list[str]) -> list[str]:
    for dep in _uses(_raw(name)):
        if dep not in seen:
            _ordered_deps(dep, seen)
            seen.append(dep)
    return seen


def compose(name: str) -> str:
    """The standalone SQL of one query, with the queries it uses inlined as CTEs."""
    text = _raw(name)
    ctes = [f"{dep} AS (\n{_body(_raw(dep))}\n)" for dep in _ordered_deps(name, [])]
    body = _body(text)
    if not ctes:
        return body
    head = "WITH " + ",\n".join(ctes)
    if body[:4].upper() == "WITH" and body[4:5].isspace():
        return head + ",\n" + body[5:]
    return head + "\n" + body


def available() -> list[str]:
    """Queries with reference SQL; files starting with '_' are shared fragments."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))


_APPROXIMATE = "-- compare: approximate"


def is_exact(name: str) -> bool:
    """False for queries whose floating-point results depend on summation order; their rows
    match the reference only to rounding."""
    return _APPROXIMATE not in _raw(name)


def all_queries() -> dict[str, str]:
    return {name: compose(name) for name in available()}


def exact_queries() -> dict[str, str]:
    return {name: compose(name) for name in available() if is_exact(name)}
