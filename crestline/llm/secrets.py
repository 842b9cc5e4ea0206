"""Finds secrets in text, linking the parts of credentials that are spread over a passage.

Strong patterns count by themselves: assignments to names like `password`, access key ids and long
hexadecimal strings. Weak ones (a random-looking token, a login name, a service address) are common in clean text,
so they count only as parts of one credential: an interval join inside each document reports a
random-looking token if an identifier or an address lies within `scope` characters of it, and reports
identifiers and addresses if a secret does.

Long paths of ordinary links look like tokens, so a link never serves as both parts, nor do neighbouring links
complete each other. Inside a link, passwords before the host and the values of key parameters count by
themselves, and a random-looking part of the path counts next to an identifier outside it.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crestline.llm.frames import add_columns
from crestline.llm.words import column, row_slices

#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "token", "login", "endpoint")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
TOKEN = re.compile(r"(?<![A-Za-z0-9+/=_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{20,}={0,2}")
LOGIN = re.compile(r"""\b(?:user(?:name)?|login|client_?id|key_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.@-]{3,}""", re.IGNORECASE | re.ASCII)
ENDPOINT = re.compile(r"""\b[a-z][a-z0-9+.-]{1,15}://[^\s"'<>]{4,}""")
URL_KEY = re.compile(r"""://[^\s/?#@:]*:(?P<password>[^\s/?#@]+)@|[?&#;](?:[\w.-]*[_.-])?(?:api)?(?:key|sig|signature|auth|pass|pwd|credential|password|secret|token)="""
                     r"""(?P<value>(?=[^&#;]*[0-9])(?=[^&#;]*[A-Za-z])[^\s&#;"'<>]{16,})""", re.IGNORECASE | re.ASCII)
#: One part of a path; titles with numbers have no letter right behind a digit.
URL_PART = re.compile(r"(?<![A-Za-z0-9_-])(?=[A-Za-z0-9_-]*[0-9][A-Za-z])(?=[A-Za-z0-9_-]*[a-z])(?=[A-Za-z0-9_-]*[A-Z])[A-Za-z0-9_-]{20,}")
SCOPE = 200

Span = tuple[int, int, int]


def strong_spans(text: str) -> list[Span]:
    """(start, kind, end) of every strong match, in code points."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)] if "AKIA" in text else []
    return spans + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]


def near(spans: list[Span], others: list[Span], scope: int) -> list[Span]:
    """The spans that one of the others overlaps or comes within `scope` characters of."""
    others = sorted(others)
    starts, reach, far = [x[0] for x in others], [], -1
    for _, _, end in others:
        far = max(far, end)
        reach.append(far)
    # Of the others that start before this span's scope ends, the one that reaches furthest decides.
    return [x for x in spans if (i := bisect_left(starts, x[2] + scope)) and reach[i - 1] > x[0] - scope]


def _apart(spans: list[Span], others: list[Span]) -> list[Span]:
    """The spans that none of the others overlaps."""
    inside = set(near(spans, others, 0)) if others else ()
    return [x for x in spans if x not in inside]


def _url_secrets(text: str, endpoints: list[Span], identifiers: list[Span], scope: int) -> list[Span]:
    """Secrets inside links: passwords, key parameters, and random-looking parts near an identifier."""
    keys = [(m.start(m.lastgroup), 3, m.end(m.lastgroup)) for a, _, b in endpoints for m in URL_KEY.finditer(text, a, b)]
    parts = [(m.start(), 3, m.end()) for a, _, b in endpoints for m in URL_PART.finditer(text, a, b)] if identifiers else []
    return keys + _apart(near(parts, identifiers, scope), keys)


def linked_spans(text: str, strong: list[Span], scope: int = SCOPE) -> list[Span]:
    """Weak matches that complete a credential, clear of the strong ones."""
    endpoints = [(m.start(), 5, m.end()) for m in ENDPOINT.finditer(text)] if "://" in text else []
    logins = [(m.start(), 4, m.end()) for m in LOGIN.finditer(text)] if "=" in text or ":" in text else []
    access = [x for x in strong if x[1] == 1]
    tokens: list[Span] = []
    if endpoints or logins or access:
        tokens = [(m.start(), 3, m.end()) for m in TOKEN.finditer(text) if re.search("[a-z]", m[0]) and re.search("[A-Z]", m[0])]
        tokens = near(_apart(tokens, endpoints), endpoints + logins + access, scope)
    inside = _url_secrets(text, endpoints, _apart(logins + access, endpoints), scope) if endpoints else []
    secrets = [x for x in strong if x[1] != 1] + tokens
    # A secret inside a link has its address there, so it doesn't call for other links.
    addresses = {*near(endpoints, _apart(secrets, endpoints), scope), *near(endpoints, inside, 0)}
    found = tokens + inside + near(logins, secrets + inside, scope) + sorted(addresses)
    taken = near(found, strong, 0) if strong else []
    return [x for x in found if x not in taken]


def find_secrets(docs: DataFrame, text: str = "text", scope: int = SCOPE, replacement: str | None = None) -> DataFrame:
    """docs with base_spans and spans (arrays of kind, start, end; code points, end exclusive).

    base_spans holds the strong matches and spans all of them, both by start and then kind. With
    `replacement`, the text's spans are replaced by it. A null text has no spans and stays null.
    Columns of docs with these names are replaced; all others stay.
    """
    names = docs.drop("base_spans", "spans").columns
    spans = "array<struct<kind:string,start:int,end:int>>"
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, "text"):
            base, every, texts = [], [], []
            for value in column(batch, "text").to_pylist():
                strong = sorted(strong_spans(value or ""))
                found = sorted(strong + linked_spans(value or "", strong, scope))
                base.append([(KINDS[k], a, b) for a, k, b in strong])
                every.append([(KINDS[k], a, b) for a, k, b in found])
                texts.append(None if replacement is None else _replaced(value, found, replacement))
            yield pa.record_batch({"row": column(batch, "row"), "base_spans": pa.array(base, kind), "spans": pa.array(every, kind), "_replaced": pa.array(texts, pa.string())})

    found = add_columns(docs, text, scan, f"base_spans {spans}, spans {spans}, _replaced string")
    if replacement is not None:
        found = found.withColumn(text, F.col("_replaced"))
    return found.select(*names, "base_spans", "spans")


def _replaced(text: str | None, spans: list[Span], replacement: str) -> str | None:
    if not spans:
        return text
    out, at = [], 0
    for start, _, end in spans:
        if start >= at:
            out += [text[at:start], replacement]
        at = max(at, end)
    return "".join([*out, text[at:]])
