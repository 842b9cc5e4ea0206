"""DataFrame helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crestline.sources.storage import scratch_path


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write df to the shared checkpoint folder and read it back, which cuts its lineage."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def add_columns(docs: DataFrame, text: str, function: Callable, added: str, **inputs: Column) -> DataFrame:
    """docs with the columns that an Arrow function computes for each row, in order.

    The function takes batches with a column `row`, which it hands on, `text` and the further inputs. Columns
    of docs keep their names whatever the inputs are called; those named like an added one are replaced.
    """
    new = StructType.fromDDL(added)
    docs = docs.select(*(docs[c] for c in docs.columns if c == text or c not in new.names))
    wide = docs.select(F.struct("*").alias("row"), *(c.alias(name) for name, c in inputs.items()))

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = ({"text": pc.struct_field(b.column(0), text)} | dict(zip(b.schema.names, b.columns, strict=True)) for b in batches)
        yield from function(map(pa.record_batch, parts))

    out = wide.mapInArrow(opened, StructType([wide.schema["row"], *new]))
    return out.select("row.*", *new.names)


def whole_keys(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup a partition sorted by key so that no key is spread over two tables."""
    held: list[pa.Table] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        table = pa.Table.from_batches([batch])
        keys = table.column(key).combine_chunks()
        before = pc.equal(keys, keys[-1]).fill_null(False).index(True).as_py() if keys[-1].is_valid else 0
        if held and before == 0 and held[-1].column(key)[-1] == keys[0]:
            held.append(table)
            continue
        if before or held:
            yield pa.concat_tables([*held, table.slice(0, before)])
        held = [table.slice(before)]
    if held:
        yield pa.concat_tables(held)


def connected_components(edges: DataFrame, label: str = "components") -> DataFrame:
    """The smallest node reachable from every node of an undirected graph.

    edges: columns `a` and `b` (long). Returns (node, root) for each node of an edge between two
    different nodes. Alternates between linking larger neighbours and linking smaller ones to the
    smallest neighbour; the number of rounds grows with the logarithm of the longest chain, every
    step is a join or a grouped minimum, and no component is gathered in one place.
    """
    links = saved(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), label
    )
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        state = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a")
        links = saved(
            small.select(F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))).alias("x"))
            .select("x.a", F.col("x.low").alias("b")).where("a <> b").distinct(),
            label,
        )
