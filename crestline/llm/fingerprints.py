"""Document fingerprints that tell how much two versions differ: invertible Bloom lookup sketches.

A text is cut into passages (lines, cut further after every word whose hash is divisible by 4, so an
edit changes only the passages it touches), and each distinct passage has a 64-bit digest. A sketch
adds every digest to three of its cells, which hold a count, a sum of digests and a sum of checks.
Subtracting two sketches leaves only the digests in which the texts differ; peeling cells that hold
a single digest recovers them all. The smallest sketches are the fingerprints that are returned, so two stored ones can
be compared too; only if peeling gets stuck are larger ones made from the texts.

All documents of a batch share one array of cells, each in its own range, and are peeled together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crestline.llm.words import column, mix, row_slices, split_words

#: Cells of the sketch that is returned and compared first, and how much larger each next one is.
CELLS, GROWTH = 12, 4
_CELL = np.dtype([("count", "<i4"), ("digest", "<u8"), ("check", "<u8")])


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct passage digests of all texts, ordered by text, and where each text's begin."""
    lines = pc.split_pattern(texts.cast(pa.string()).fill_null(""), "\n")
    line_text = pc.list_parent_indices(lines).to_numpy()
    words = split_words(lines.flatten())
    if not len(words.hashes):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    line = np.repeat(np.arange(len(line_text)), np.diff(words.first))
    begins = np.concatenate([[True], (line[1:] != line[:-1]) | (words.hashes[:-1] % np.uint64(4) == 0)])
    start = np.flatnonzero(begins)
    place = np.arange(len(line)) - np.repeat(start, np.diff(np.append(start, len(line))))
    digest = mix(np.add.reduceat(mix(words.hashes + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), start))
    owner = line_text[line[start]]
    order = np.lexsort((digest, owner))
    digest, owner = digest[order], owner[order]
    new = np.concatenate([[True], (digest[1:] != digest[:-1]) | (owner[1:] != owner[:-1])])
    return digest[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def _places(digest: np.ndarray, size: np.ndarray, seed: int) -> list[np.ndarray]:
    """The three cells of each digest, one in every third of a sketch with `size` cells."""
    third = (size // 3).astype(np.uint64)
    return [(mix(digest + np.uint64(seed * 3 + k + 1)) % third + np.uint64(k) * third).astype(np.int64) for k in range(3)]


class Sketches:
    """One sketch for each text, side by side."""

    def __init__(self, digest: np.ndarray, owner: np.ndarray, sizes: np.ndarray, seed: int = 0):
        self.sizes, self.seed = sizes, seed
        self.base = np.concatenate([[0], np.cumsum(sizes)])
        self.count = np.zeros(self.base[-1], np.int64)
        self.digests, self.checks = np.zeros(self.base[-1], np.uint64), np.zeros(self.base[-1], np.uint64)
        self.add(digest, owner, np.ones(len(digest), np.int64))

    def add(self, digest: np.ndarray, owner: np.ndarray, times: np.ndarray) -> None:
        signed = times.astype(np.uint64)
        for place in _places(digest, self.sizes[owner], self.seed):
            at = self.base[owner] + place
            np.add.at(self.count, at, times)
            np.add.at(self.digests, at, digest * signed)
            np.add.at(self.checks, at, mix(~digest) * signed)

    def subtract(self, other: Sketches) -> None:
        self.count -= other.count
        self.digests -= other.digests
        self.checks -= other.checks

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Takes out all digests it can: digests, their texts, and which texts came out empty."""
        owner_of = np.repeat(np.arange(len(self.sizes)), self.sizes)
        digests, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        while True:
            one = np.flatnonzero(np.abs(self.count) == 1)
            sign = self.count[one]
            digest = self.digests[one] * sign.astype(np.uint64)
            pure = self.checks[one] * sign.astype(np.uint64) == mix(~digest)
            if not pure.any():
                break
            owner, digest, sign = owner_of[one][pure], digest[pure], sign[pure]
            order = np.lexsort((digest, owner))
            owner, digest, sign = owner[order], digest[order], sign[order]
            new = np.concatenate([[True], (digest[1:] != digest[:-1]) | (owner[1:] != owner[:-1])])
            owner, digest, sign = owner[new], digest[new], sign[new]
            self.add(digest, owner, -sign)
            digests.append(digest)
            owners.append(owner)
        left = np.bincount(owner_of, (self.count != 0) | (self.digests != 0), len(self.sizes))
        return np.concatenate(digests), np.concatenate(owners), left == 0


def _chosen(part: tuple[np.ndarray, np.ndarray], rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    digest, first = part
    counts = np.diff(first)[rows]
    at = np.arange(counts.sum()) + np.repeat(first[rows] - np.cumsum(counts) + counts, counts)
    return digest[at], np.repeat(np.arange(len(rows)), counts)


def difference(one: tuple[np.ndarray, np.ndarray], two: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Digests in just one of each pair of texts, and their pairs."""
    todo = np.arange(len(one[1]) - 1)
    digests, owners, cells, seed = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], CELLS, 0
    while len(todo):
        sizes = np.full(len(todo), cells)
        left, right = (Sketches(*_chosen(x, todo), sizes, seed) for x in (one, two))
        left.subtract(right)
        digest, owner, done = left.peel()
        digests.append(digest[done[owner]])
        owners.append(todo[owner[done[owner]]])
        todo, cells, seed = todo[~done], cells * GROWTH, seed + 1
    return np.concatenate(digests), np.concatenate(owners)


def fingerprint_strings(part: tuple[np.ndarray, np.ndarray]) -> list[str]:
    rows = np.arange(len(part[1]) - 1)
    cells = Sketches(*_chosen(part, rows), np.full(len(rows), CELLS))
    packed = np.empty(len(cells.count), _CELL)
    packed["count"], packed["digest"], packed["check"] = cells.count, cells.digests, cells.checks
    return [row.tobytes().hex() for row in packed.reshape(len(rows), -1)]


def likeness(one: str, two: str) -> float | None:
    """The likeness of two texts from their fingerprints alone; None if they differ in too many passages to tell."""
    left, right = (np.frombuffer(bytes.fromhex(x), _CELL) for x in (one, two))
    rest = Sketches(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.array([CELLS]))
    rest.count, rest.digests, rest.checks = (left[x].astype(t) - right[x].astype(t) for x, t in (("count", np.int64), ("digest", np.uint64), ("check", np.uint64)))
    changed, _, done = rest.peel()
    # Each passage lies in three cells.
    both = int(left["count"].sum(dtype=np.int64) + right["count"].sum(dtype=np.int64)) // 3
    return None if not done[0] else (both - len(changed)) / (both + len(changed)) if both else 1.0


def compare_versions(docs: DataFrame, text: str, versions: list[str]) -> DataFrame:
    """docs less these texts, with a fingerprint of each and its likeness to `text`.

    Adds `<name>_fingerprint` (string) for text and each version, `<name>_likeness` for each version
    (double: shared passages over all distinct passages, 1 for two texts without any) and
    `<name>_changed` (the digests of passages that only one of the two has). A null text is empty.
    """
    texts = [text, *versions]
    added = {f"{x}_{part}" for x in texts for part in ("fingerprint", "likeness", "changed")}
    docs = docs.drop(*added.difference(texts))
    kept = [f for f in docs.schema if f.name not in texts]

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, text, 1 << 20):
            parts = {x: passages(column(batch, x)) for x in texts}
            own, out = np.diff(parts[text][1]), {f.name: column(batch, f.name) for f in kept}
            for name in texts:
                out[f"{name}_fingerprint"] = pa.array(fingerprint_strings(parts[name]), pa.string())
            for name in versions:
                digest, owner = difference(parts[text], parts[name])
                order = np.argsort(owner, kind="stable")
                changed = np.bincount(owner, minlength=len(own))
                both = own + np.diff(parts[name][1])
                out[f"{name}_likeness"] = pa.array(np.where(both > 0, (both - changed) / np.maximum(both + changed, 1), 1.0))
                out[f"{name}_changed"] = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(changed)]).astype(np.int32)), pa.array(digest[order].view(np.int64)))
            yield pa.record_batch(out)

    schema = ", ".join([
        *(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), *(f"`{x}_fingerprint` string" for x in texts),
        *(f"`{x}_likeness` double, `{x}_changed` array<long>" for x in versions),
    ])
    return docs.mapInArrow(sketch, schema)


def with_next(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, text, next_text): every document with the one that follows by falling id.

    The last one is followed by the first. A null id counts as the smallest; equal ids follow each
    other by a hash of their text. Ids are dealt into ranges bounded by ids that occur; the row
    on a bound is also sent to the range before which it comes, so each text moves once.
    """
    spark = docs.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.coalesce(F.col(doc_id).cast("long"), F.lit(-(1 << 63))).alias("_order"))
    bounds = rows.agg(F.percentile_approx("_order", [i / ranges for i in range(1, ranges)], 100 * ranges).alias("cuts"), F.max("_order").alias("top")).first()
    tops = np.unique(np.array([*(bounds["cuts"] or []), *([] if bounds["top"] is None else [bounds["top"]])], np.int64))
    kind = docs.schema[doc_id].dataType.simpleString()

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = column(batch, "_order").to_numpy()
            part = np.searchsorted(tops, order)
            edge = np.flatnonzero(tops[part] == order) if len(order) else np.zeros(0, np.int64)
            for own, to, extra in ((batch, part, False), (batch.take(pa.array(edge)), (part[edge] + 1) % max(1, len(tops)), True)):
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(to.astype(np.int32)), pa.array([extra] * len(to), pa.bool_())], names=[*batch.schema.names, "part", "extra"])

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in row_slices(batches, "text"):
            table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
            now, held = table.slice(0, table.num_rows - 1), batch.slice(batch.num_rows - 1)
            after = table.slice(1).column("text")
            own = pc.invert(now.column("extra"))
            yield from pa.table({"doc_id": now.column("doc_id"), "text": now.column("text"), "next_text": after}).filter(own).to_batches()

    return (
        rows.mapInArrow(deal, f"doc_id {kind}, text string, _order long, part int, extra boolean")
        .repartition("part").sortWithinPartitions("part", "extra", F.desc("_order"), F.xxhash64("text"))
        .mapInArrow(follow, f"doc_id {kind}, text string, next_text string")
    )
