"""Text helpers: campaign parameters, referrer hosts and step labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_REPLACEMENT_CHAR = "�"


def query_param(url: Column, name: str) -> Column:
    """Raw (still encoded) value of the first `name=` parameter in the URL's query; NULL if absent.

    What follows `#` is no part of the query."""
    pattern = r"[?&]" + name + r"=([^&#]*)"
    return F.try_element_at(F.regexp_extract_all(F.substring_index(url, "#", 1), F.lit(pattern), 1), F.lit(1))


def decode_param(raw: Column) -> Column:
    """Percent-decode as UTF-8, then '+' to space. Bad escapes, bad UTF-8 and 'undefined' give NULL."""
    decoded = F.try_url_decode(raw)
    bad_utf8 = decoded.contains(_REPLACEMENT_CHAR) & ~raw.contains(_REPLACEMENT_CHAR)
    value = F.when(~bad_utf8, F.replace(decoded, F.lit("+"), F.lit(" ")))
    return F.when(value != F.lit("undefined"), value)


def url_host(url: Column) -> Column:
    """Lower-cased host of an absolute URL, or of a bare `host/path`; NULL for blank input."""
    host = F.regexp_extract(F.lower(F.trim(url)), r"^(?:[a-z][a-z0-9+.-]*://)?([^/?#:]*)", 1)
    return F.when(host != "", host)


def contains_any(col: Column, needles) -> Column:
    cond = F.lit(False)
    for n in needles:
        cond = cond | col.contains(n)
    return cond


def like_any_ci(col: Column, needles) -> Column:
    """Case-insensitive substring match on any needle; NULL input gives NULL."""
    lowered = F.lower(col)
    cond = None
    for n in needles:
        term = lowered.contains(n.lower())
        cond = term if cond is None else (cond | term)
    return cond


def strip_prefixes(col: Column, prefixes) -> Column:
    for p in prefixes:
        col = F.replace(col, F.lit(p), F.lit(""))
    return col


def deep_link(template: str, key: Column) -> Column:
    """A link per entity from a caller-supplied template with one `{}` for the key."""
    head, _, tail = template.partition("{}")
    return F.concat(F.lit(head), key, F.lit(tail))
