"""Table sinks: full refresh, clustered layout, dated snapshots, incremental loads and a
versioned key merge for replicated documents.

Every write goes to a path the caller names, under shared storage. Writes that must be
idempotent (ledger days, snapshots, stream batches) replace exactly their own partition.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from crestline.functions import times
from crestline.operators.windows import global_sort, latest_per_key
from crestline.sources import storage


SNAPSHOT_DAY, LAYOUT = "snapshot_date", "_layout"


def overwrite(df: DataFrame, path: str) -> None:
    """Rebuild a whole table."""
    df.write.mode("overwrite").parquet(path)


def write_clustered(df: DataFrame, path: str, day_col: str, partitions: int | None = None) -> None:
    """Rebuild a table with files laid out by `day_col`, so scans filtered on the day prune files."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df.repartitionByRange(n, F.col(day_col)).sortWithinPartitions(day_col).write.mode("overwrite").parquet(path)


def write_sorted(df: DataFrame, path: str, spec: Sequence[tuple[str, str]]) -> None:
    """Rebuild a table in the order of `spec`, within its files and from file to file."""
    overwrite(global_sort(df, spec), path)


def write_measured(df: DataFrame, path: str, measures: Mapping[str, Column], day_col: str | None = None) -> dict[str, object]:
    """Rebuild a table and return aggregates over its rows, taken while they are written."""
    if day_col:
        # Measured behind the exchange: finding its ranges runs the part before it twice.
        df = df.repartitionByRange(F.col(day_col)).sortWithinPartitions(day_col)
    taken = Observation()
    df.observe(taken, *(c.alias(name) for name, c in measures.items())).write.mode("overwrite").parquet(path)
    return taken.get


def replace_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Overwrite only the partitions present in `df`; reruns of the same day replace, not add."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_cols).parquet(path)


def append_snapshot(df: DataFrame, path: str, day: dt.date, layout: int) -> None:
    """Add the snapshot of one day to its history, with the number of the layout it is written in.

    Rerunning a day replaces it, also when it yields no rows."""
    overwrite(df.withColumn(LAYOUT, F.lit(layout)), f"{path}/{SNAPSHOT_DAY}={day.isoformat()}")


def append_snapshots(df: DataFrame, path: str, layout: int) -> None:
    """Add the snapshots of all days in `snapshot_date` at once, replacing these days."""
    replace_partitions(df.withColumn(LAYOUT, F.lit(layout)), path, SNAPSHOT_DAY)


def read_snapshots(spark: SparkSession, path: str, columns: Sequence[str], renames: Mapping[int, Mapping[str, str]] | None = None) -> DataFrame:
    """`columns` of all snapshots in today's layout; those added later are NULL before.

    `renames` gives, for each layout that renamed columns, {old name: new name}. What a column means depends on the
    layout that its row was written in, so a later layout may use an old name for something else."""
    rows = spark.read.option("mergeSchema", True).parquet(path)
    for layout, names in sorted((renames or {}).items()):
        old_names = {new: old for old, new in names.items()}

        def stored(name: str | None) -> Column:
            return F.col(name) if name in rows.columns else F.lit(None)

        touched = {*names, *old_names}
        rows = rows.withColumns({c: F.when(F.col(LAYOUT) < layout, stored(old_names.get(c))).otherwise(stored(c)) for c in touched})
    return rows.select(*columns)


def watermark(spark: SparkSession, target_path: str, field: str = "loaded_at"):
    """The largest `field` already in the target, or None for a missing or empty target."""
    if not storage.exists(spark, target_path):
        return None
    return spark.read.parquet(target_path).agg(F.max(field)).first()[0]


def newer_than(source: DataFrame, mark, field: str = "loaded_at") -> DataFrame:
    """Rows strictly newer than `mark`; everything when there is no mark."""
    if mark is None:
        return source
    value = times.ntz(mark) if isinstance(mark, (dt.datetime, dt.date)) else F.lit(mark)
    return source.where(F.col(field) > value)


def append_newer(spark: SparkSession, source: DataFrame, target_path: str, field: str = "loaded_at") -> DataFrame:
    """Append the rows newer than the target's latest `field` and return them."""
    rows = newer_than(source, watermark(spark, target_path, field), field)
    rows.write.mode("append").parquet(target_path)
    return rows


class VersionedTable:
    """A current-state table kept as numbered versions, each committed by a mark file.

    A version counts only once its mark is written, so a stop mid-write leaves the previous
    version current and the next run redoes the batch. Deleted keys stay in the stored versions as
    their newest change, so that an older change that arrives later cannot bring them back; `read`
    leaves them out. The mark records the highest change time applied."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return jvm, path.getFileSystem(conf), path

    def committed_versions(self) -> list[int]:
        jvm, fs, path = self._fs()
        if not fs.exists(path):
            return []
        out = []
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if name.startswith("mark-") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(name[len("mark-"):]))
        return sorted(out)

    def current(self) -> tuple[int, object] | None:
        versions = self.committed_versions()
        if not versions:
            return None
        v = versions[-1]
        mark = self.spark.read.schema("mark timestamp_ntz").json(f"{self.root}/mark-{v:06d}").first()
        return v, (mark["mark"] if mark is not None else None)

    def stored(self) -> DataFrame | None:
        """All rows of the current version, or None before the first."""
        cur = self.current()
        return None if cur is None else self.spark.read.parquet(f"{self.root}/data-{cur[0]:06d}")

    def read(self) -> DataFrame | None:
        """The current rows, or None before the first merge."""
        rows = self.stored()
        return None if rows is None else rows.where(~F.col("_deleted")).drop("_deleted")

    def merge(self, changes: DataFrame, key: str, order: str, deleted: str) -> bool:
        """Apply a batch of changes: the newest row per key wins, stored or new; keys whose newest row
        is soft-deleted leave the table (a NULL flag keeps the row). A NULL change time is older than
        any other. Batches may overlap, repeat or come late. Returns whether it wrote."""
        cur, base = self.current(), self.stored()
        stats = changes.agg(F.count(F.lit(1)).alias("n"), F.max(order).alias("m")).first()
        if stats["n"] == 0:
            return False
        new_mark = max((m for m in (stats["m"], cur and cur[1]) if m is not None), default=None)
        fresh = changes.withColumn("_deleted", F.coalesce(F.col(deleted), F.lit(False)))
        pool = fresh if base is None else base.select(*fresh.columns).unionByName(fresh)
        newest = latest_per_key(pool, [key], [F.col(order).desc_nulls_last()])
        self.commit(newest, new_mark)
        return True

    def commit(self, rows: DataFrame, mark: dt.datetime | None) -> None:
        """Make `rows` the next version; `mark` is the highest change time in it."""
        cur = self.current()
        version = (cur[0] + 1) if cur else 1
        rows.write.mode("overwrite").parquet(f"{self.root}/data-{version:06d}")
        self.spark.createDataFrame([(None if mark is None else str(mark),)], "mark string").select(
            F.col("mark").cast("timestamp_ntz").alias("mark")
        ).coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(f"{self.root}/mark-{version:06d}")
