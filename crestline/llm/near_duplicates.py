"""Groups near-duplicate documents by the Jaccard similarity of their word shingles.

1. Each text becomes the set of its distinct `size`-word shingles, a 128-bit digest of that set,
   and a signature of 32 symbols of 16 bits: the smallest shingle under each of 32 hash functions,
   shortened. Equal sets are merged at once, so copies cost nothing further.
2. Signatures are cut into 8 chunks of 4 symbols. By the pigeonhole principle, two signatures that
   differ in at most 15 symbols differ in at most one symbol in some chunk. Each chunk is filed under
   four keys, each leaving one symbol out, so all such pairs share a key and none is missed.
3. Sharers of a key are linked if their signatures are within that distance. The connected parts
   of this graph are families; two documents with a similarity of 0.8 land within the distance
   with a probability of about 0.9998, and surer above it.
4. Links are confirmed on the full shingle sets inside each family, and the smallest reachable id
   names the component.

Keys and families too large for one task are cut into blocks, and every pair of blocks is compared,
so nothing is capped; only documents that differ and still share a key take part in that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crestline.llm.frames import connected_components, saved, whole_keys
from crestline.llm.words import column, mix, row_slices, run_hashes, split_words

SYMBOLS, CHUNK = 32, 4
#: Symbols that may differ: one in each of the 8 chunks, and one less than a second one everywhere.
DISTANCE = 2 * (SYMBOLS // CHUNK) - 1
BUCKET_ROWS = 1 << 14
FAMILY_SHINGLES = 1 << 22


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text has its whole word sequence as one."""
    words = split_words(texts, fold_case=True)
    runs = run_hashes(words.hashes, size)
    sets = []
    for at, end in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if end - at < size:
            sets.append(run_hashes(words.hashes[at:end], end - at) if end > at else np.zeros(0, np.uint64))
            continue
        own = np.sort(runs[at : end - size + 1])
        sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of SYMBOLS 16-bit symbols per set; the sets may not be empty."""
    values = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    factors = mix(np.arange(1, 2 * SYMBOLS + 1, dtype=np.uint64))
    out = np.empty((len(sets), SYMBOLS), np.uint16)
    for k in range(SYMBOLS):
        least = np.minimum.reduceat(values * (factors[2 * k] | np.uint64(1)) + factors[2 * k + 1], starts)
        out[:, k] = (mix(least) >> np.uint64(48)).astype(np.uint16)
    return out


def _describe(docs: DataFrame, size: int) -> DataFrame:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, "text"):
            sets = shingle_sets(column(batch, "text"), size)
            some = [i for i, x in enumerate(sets) if len(x)]
            digest, marks = np.zeros((len(sets), 2), np.uint64), [None] * len(sets)
            if some:
                own = [sets[i] for i in some]
                values, starts = np.concatenate(own), np.cumsum([0, *map(len, own[:-1])])
                digest[some, 0] = np.add.reduceat(mix(values + np.uint64(1)), starts)
                digest[some, 1] = np.add.reduceat(mix(values ^ np.uint64(0x5851F42D4C957F2D)), starts)
                for i, row in zip(some, signatures(own), strict=True):
                    marks[i] = row.tobytes()
            yield pa.record_batch({
                "doc_id": column(batch, "doc_id"), "n_shingles": pa.array([len(x) for x in sets], pa.int64()),
                "set_a": pa.array(digest[:, 0].view(np.int64)), "set_b": pa.array(digest[:, 1].view(np.int64)), "signature": pa.array(marks, pa.binary()),
            })

    return docs.mapInArrow(describe, "doc_id long, n_shingles long, set_a long, set_b long, signature binary")


def chunk_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The keys of every signature: each chunk with each one of its symbols left out."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        marks = np.frombuffer(b"".join(column(batch, "signature").to_pylist()), np.uint16).reshape(-1, SYMBOLS)
        wide, keys = marks.astype(np.int64), []
        for start in range(0, SYMBOLS, CHUNK):
            for left_out in range(CHUNK):
                a, b, c = (wide[:, start + i] for i in range(CHUNK) if i != left_out)
                keys.append((start + left_out) << 48 | a << 32 | b << 16 | c)
        short = np.repeat((marks & 0xFF).astype(np.uint8), len(keys), axis=0)
        yield pa.record_batch({
            "key": pa.array(np.stack(keys, axis=1).ravel()),
            "doc": pa.array(np.repeat(column(batch, "doc").to_numpy(), len(keys))),
            "marks": pa.FixedSizeBinaryArray.from_buffers(pa.binary(SYMBOLS), len(short), [None, pa.py_buffer(short)]).cast(pa.binary()),
        })


def _block_pairs(blocks: Column, member: Column) -> Column:
    """The pairs of blocks that a member takes part in, as numbers; one block gives [0]."""
    own = F.pmod(F.xxhash64(member), blocks)
    return F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda other: F.least(own, other) * blocks + F.greatest(own, other))


def close_groups(marks: np.ndarray) -> np.ndarray:
    """For each row, the first row that it reaches by steps within DISTANCE."""
    root, left = np.arange(len(marks)), np.arange(len(marks))
    while len(left):
        seed, left = left[0], left[1:]
        front = [seed]
        while front and len(left):
            near = (marks[left] != marks[front.pop()]).sum(axis=1) <= DISTANCE
            root[left[near]] = seed
            front.extend(left[near].tolist())
            left = left[~near]
    return root


def _close_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_keys(batches, "bucket"):
        bucket, doc = table.column("bucket").to_numpy(), table.column("doc").to_numpy()
        marks = np.frombuffer(b"".join(table.column("marks").to_pylist()), np.uint8).reshape(-1, SYMBOLS)
        starts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
        sizes = np.diff(np.append(starts, len(bucket)))
        two = starts[sizes == 2]
        two = two[(marks[two] != marks[two + 1]).sum(axis=1) <= DISTANCE]
        a, b = [doc[two]], [doc[two + 1]]
        for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
            own = doc[start : start + size]
            a.append(own)
            b.append(own[close_groups(marks[start : start + size])])
        a, b = np.concatenate(a), np.concatenate(b)
        yield pa.record_batch({"a": pa.array(a[a != b]), "b": pa.array(b[a != b])})


def similar_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set that it reaches by steps of at least that similarity."""
    n, sizes = len(sets), np.array([len(x) for x in sets])
    if n == 2:
        both = len(np.intersect1d(sets[0], sets[1], assume_unique=True))
        return np.array([0, 0 if 100 * both >= percent * (sizes.sum() - both) else 1])
    values, owner = np.concatenate(sets), np.repeat(np.arange(n), sizes)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    holders = np.diff(np.append(starts, len(values)))
    posting = np.empty(len(values), np.int64)
    posting[order] = np.repeat(np.arange(len(starts)), holders)
    own = np.split(posting, np.cumsum(sizes)[:-1])
    root, free = np.arange(n), np.ones(n, bool)
    # A set can't be similar to any other if too few of its shingles occur elsewhere at all.
    alone = np.array([100 * (holders[x] > 1).sum() < percent * len(x) for x in own])
    free[alone] = False
    for seed in range(n):
        if not free[seed]:
            continue
        free[seed], front = False, [seed]
        while front and free.any():
            x = front.pop()
            shared = own[x][holders[own[x]] > 1]
            count = holders[shared]
            at = np.repeat(starts[shared] - np.cumsum(count) + count, count) + np.arange(count.sum())
            both = np.bincount(owner[at], minlength=n)
            near = np.flatnonzero(free & (100 * both >= percent * (sizes + sizes[x] - both)))
            root[near], free[near] = seed, False
            front.extend(near.tolist())
    return root


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """The component of every document in the graph of pairs at least `percent` similar.

    Returns doc_id (long), n_shingles, component_id (the smallest id reachable, itself included)
    and kept (doc_id is component_id). Words are compared with A-Z in lower case. A null, empty or
    blank text has no shingles and is linked with nothing, and neither is a row without an id.
    Rows with the same id count as one document, linked if any of them is. Other columns are ignored.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    described = saved(_describe(docs, size), "shingle-sets")
    some = described.where("n_shingles > 0 and doc_id is not null")
    merged = saved(
        some.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("doc"), F.first("signature").alias("signature"), F.first("n_shingles").alias("n")),
        "distinct-sets",
    )

    keys = merged.select("doc", "signature").mapInArrow(chunk_keys, "key long, doc long, marks binary")
    hot = saved(keys.groupBy("key").count().where(F.col("count") > BUCKET_ROWS), "large-keys")
    keys = keys.join(hot, "key", "left").select(
        "key", "doc", "marks", F.ceil(F.coalesce("count", F.lit(1)) / BUCKET_ROWS).alias("blocks")
    ).select(
        F.explode(F.when(F.col("blocks") == 1, F.array("key")).otherwise(
            F.transform(_block_pairs(F.col("blocks"), F.col("doc")), lambda pair: F.xxhash64("key", pair)))).alias("bucket"),
        "doc", "marks",
    )
    close = keys.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_close_pairs, "a long, b long")
    family = connected_components(close, "families")

    load = family.join(merged.groupBy("doc").agg(F.sum("n").alias("n")), F.col("node") == F.col("doc")).groupBy("root").agg(
        F.ceil(F.sum("n") / FAMILY_SHINGLES).alias("blocks"))
    members = saved(family.join(load, "root").select(
        F.col("node").alias("doc_id"), "root", F.explode(_block_pairs(F.col("blocks"), F.col("node"))).alias("pair")), "members")

    def confirm(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        sets = [x for chunk in table.column("text").chunks for x in shingle_sets(chunk, size)]
        some = np.flatnonzero([len(x) > 0 for x in sets])
        ids, root = ids[some], similar_groups([sets[i] for i in some], percent) if len(some) > 1 else np.zeros(len(some), int)
        return pa.table({"a": pa.array(ids), "b": pa.array(ids[root])})

    links = docs.join(members, "doc_id").groupBy("root", "pair").applyInArrow(confirm, "a long, b long")
    component = connected_components(links, "components")
    # Repeated ids can hold several sets, which then belong together.
    by_set = merged.join(component, F.col("doc") == F.col("node"), "left").select("set_a", "set_b", F.coalesce("root", "doc").alias("component"))
    return described.select("doc_id", "n_shingles", "set_a", "set_b").join(by_set, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNull() | (F.col("n_shingles") == 0), F.col("doc_id")).otherwise(F.col("component")).alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
