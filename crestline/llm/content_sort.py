"""Exact deduplication by sorting documents by content.

Rows are dealt into ranges of (first bytes, digest, id) by splitters from a sample, and each range is sorted,
with spills to disk where it does not fit. Equal texts then lie side by side, and comparing each whole text
with its neighbour finds the groups. A group may run over several ranges, so copies of one text that
make up much of the table are still spread; the groups at the ends of ranges are joined afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crestline.llm.frames import saved

#: Splitters hold this many bytes of text at most, so that very long texts don't reach the driver.
SPLITTER_BYTES = 32
ADDED = ("keep_id", "group_size", "kept", "text_sha256")


def mark_copies(docs: DataFrame, text: str = "text", key: str = "doc_id", normalised: Column | None = None, keep: str = "smallest") -> DataFrame:
    """Every row of docs less its text, with the group of rows that have the same text.

    Texts are compared as `normalised` (default: unchanged); null counts as empty. Added are keep_id (the
    smallest or largest id of the group), group_size, kept (true for exactly one row of a group) and text_sha256
    (of the normalised text). Rows without an id come last: one is kept only where no row of its group has
    an id, and keep_id is null there. Of rows that share id and text, any one is kept. Columns of docs named like an added
    one are replaced. An empty table gives no rows.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be smallest or largest, not {keep!r}")
    body = F.coalesce(docs[text] if normalised is None else normalised, F.lit(""))
    others = F.struct(*(docs[c] for c in docs.columns if c != text and c not in ADDED))
    rows = docs.select(others.alias("row"), docs[key].alias("id"), body.alias("text"))
    rows = rows.withColumn("digest", F.sha2("text", 256)).withColumn("head", F.substring(F.col("text").cast("binary"), 1, SPLITTER_BYTES))
    order = [F.col("head"), F.col("digest"), F.asc_nulls_last("id") if keep == "smallest" else F.desc_nulls_last("id")]
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("head")
    id_type = docs.schema[key].dataType.simpleString()
    schema = StructType([ranges.schema["row"], *StructType.fromDDL(f"digest string, keep_id {id_type}, group_size long, kept boolean, edge long, edge_text string")])
    marked = saved(ranges.mapInArrow(_neighbours, schema), "sorted_texts")

    # At most two groups of a range can go on in the next or the last one: its first and its last.
    edges = marked.where("edge_text is not null").select("edge", "edge_text", "keep_id", "group_size")
    whole = edges.groupBy("edge_text").agg(
        F.min("edge").alias("lead"), F.min_by("keep_id", "edge").alias("whole_id"), F.sum("group_size").alias("whole_size"), F.count("*").alias("parts"))
    spread = edges.select("edge", "edge_text").join(whole.where("parts > 1"), "edge_text").drop("edge_text", "parts")
    found = marked.join(F.broadcast(spread), "edge", "left")
    alone = F.col("lead").isNull()
    return found.select(
        "row.*", F.when(alone, F.col("keep_id")).otherwise(F.col("whole_id")).alias("keep_id"), F.coalesce("whole_size", "group_size").alias("group_size"),
        (F.col("kept") & (alone | (F.col("edge") == F.col("lead")))).alias("kept"), F.col("digest").alias("text_sha256"))


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups of equal neighbours in one sorted range; `edge` names its first and last group, in the order of ranges."""
    edge = 2 * TaskContext.get().partitionId()
    held: list[pa.RecordBatch] = []
    first = last = None
    at_start = True
    for batch in batches:
        if not batch.num_rows:
            continue
        texts, rows = batch.column("text"), batch.drop_columns(["text"])
        first = texts[0] if first is None else first
        changes = np.flatnonzero(~pc.equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)) + 1
        if held and texts[0] != last:
            changes = np.concatenate([[0], changes])
        held.append(rows)
        if len(changes):
            before = sum(b.num_rows for b in held[:-1])
            table = pa.Table.from_batches(held)
            starts = np.concatenate([[0], changes + before])
            yield from _groups(table.slice(0, starts[-1]), starts[:-1], edge if at_start else None, first)
            held, at_start = table.slice(starts[-1]).to_batches(), False
        last = texts[-1]
    if held:
        yield from _groups(pa.Table.from_batches(held), np.array([0]), edge if at_start else edge + 1, last)


def _groups(table: pa.Table, starts: np.ndarray, edge: int | None, edge_text: pa.Scalar) -> Iterator[pa.RecordBatch]:
    """The rows with their groups, which begin at `starts`; the first group is the one at the edge, if any."""
    sizes = np.diff(np.append(starts, table.num_rows))
    lead = np.repeat(starts, sizes)
    place = np.arange(table.num_rows)
    at_edge = (place < sizes[0]) & (edge is not None)
    columns = {
        "row": table["row"], "digest": table["digest"], "keep_id": table["id"].take(pa.array(lead)), "group_size": pa.array(np.repeat(sizes, sizes)),
        "kept": pa.array(lead == place), "edge": pa.array(np.full(len(place), edge or 0), mask=~at_edge),
        "edge_text": pa.concat_arrays([pa.array([edge_text.as_py() if edge is not None else None], pa.string()), pa.nulls(len(place) - 1, pa.string())]),
    }
    yield from pa.table(columns).combine_chunks().to_batches()
