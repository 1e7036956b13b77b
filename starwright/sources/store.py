"""A versioned table store on Parquet.

Every table is append-only, and each row carries ``version``, the number of the load
that wrote it. The visible row of a key is its highest version.

**Loads.** A load touches several tables and Parquet has no multi-table transaction. So a
load first records that it has begun, under a number that no other load had, and
records last that it has finished. Readers leave out the rows of loads that never
finished; only the load itself sees its own. A load that failed is run again under
a new number and finds everything as it was before the first attempt. Batch loads
and stream batches share one sequence of numbers; one load runs at a time.

**Compaction.** Small loads leave many small files and records of loads. ``compact`` writes
the latest state of every table to a new folder, together with a new record of loads, which is
written last. A reader takes the newest folder that has this record, so it sees the old or
the new state whole. What was being read from the older folder stays there; such folders can
be deleted once no reader uses them.

**Buckets.** A table may be bucketed by one column. Its rows are then joined and grouped by
that column without a shuffle, and a filter on a few of its values reads only their buckets.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from starwright.functions.columns import conform

VERSION = StructField("version", LongType())
MARKER = StructType([StructField("owner", StringType())])
BEGUN, FINISHED = "_begun", "_loads"
EPOCH = "epoch="


@dataclass(frozen=True)
class StoredTable:
    """A declared table: its columns with their defaults, its key and the column that its rows are bucketed by.

    Without a key, every load replaces the table as a whole.
    """

    schema: StructType
    key: tuple[str, ...] = ()
    bucket_by: str | None = None


def batch_owner(spark: SparkSession, checkpoint: str, batch_id: int) -> str:
    """A name for one batch of one stream, the same when the batch is repeated.

    It holds the id that Spark keeps in the checkpoint, so a stream started anew has names of its own.
    """
    stream = json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]
    return f"stream {stream} batch {batch_id}"


class TableStore:
    """Versioned Parquet tables under one root folder.

    ``tables`` declares the tables by name. Only declared ones can have buckets or defaults and
    be compacted. ``buckets`` is the number of buckets of each bucketed table, which stays as it
    is until the next compaction: about the size of the largest table over that of a good task.
    """

    def __init__(self, spark: SparkSession, root: str, tables: Mapping[str, StoredTable] | None = None, buckets: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = dict(tables or {})
        self.buckets = buckets
        self._own: int | None = None

    # -- loads --------------------------------------------------------------------------

    def begin(self) -> int:
        """A new load number, above all that were ever begun."""
        epoch = self.epoch()
        self._own = max(self._numbers(epoch, BEGUN), default=0) + 1
        self._mark_begun(epoch, self._own)
        return self._own

    def commit(self, version: int, owner: str | None = None) -> None:
        """Record load ``version`` as finished; readers then see it. ``owner`` names the work it did."""
        self._write_partition(f"{self._folder(self.epoch())}/{FINISHED}", self._marker(owner), version)

    def is_done(self, owner: str) -> bool:
        """Whether a finished load did the work that ``owner`` names."""
        return not self._owners().filter(F.col("owner") == owner).isEmpty()

    def once(self, owner: str, load: Callable[[int], None]) -> None:
        """Run ``load`` with a new number, unless it already finished for ``owner``: a stream repeats its last batch after a stop."""
        if not self.is_done(owner):
            version = self.begin()
            load(version)
            self.commit(version, owner)

    def last_committed(self) -> int:
        """The highest finished load number (0 for a new store)."""
        return max(self._numbers(self.epoch(), FINISHED), default=0)

    def unfinished(self, epoch: int | None = None) -> list[int]:
        """Numbers of loads that began and never finished since the last compaction: each is a failure or still running."""
        epoch = self.epoch() if epoch is None else epoch
        return sorted(self._numbers(epoch, BEGUN) - self._numbers(epoch, FINISHED))

    def loads_since_compaction(self) -> int:
        epoch = self.epoch()
        return len(self._numbers(epoch, BEGUN) - {epoch})

    def _mark_begun(self, epoch: int, version: int) -> None:
        """A load that has begun is a folder named after it."""
        from starwright.session import arrow_filesystem

        filesystem, path = arrow_filesystem(f"{self._folder(epoch)}/{BEGUN}/version={version}")
        filesystem.create_dir(path, recursive=True)

    def _marker(self, owner: str | None) -> DataFrame:
        return self.spark.range(1).select(F.lit(owner).cast("string").alias("owner"), F.current_timestamp().alias("at"))

    def _owners(self) -> DataFrame:
        epoch = self.epoch()
        if not self._numbers(epoch, FINISHED):
            return self.spark.createDataFrame([], MARKER)
        return self.spark.read.schema(MARKER).parquet(f"{self._folder(epoch)}/{FINISHED}")

    # -- folders ------------------------------------------------------------------------

    def _names(self, path: str) -> list[str]:
        """Names in a folder, empty if there is none, through the PyArrow filesystem of the root."""
        from pyarrow import fs as pafs

        from starwright.session import arrow_filesystem

        filesystem, path = arrow_filesystem(path)
        return [f.base_name for f in filesystem.get_file_info(pafs.FileSelector(path, allow_not_found=True))]

    def _folder(self, epoch: int) -> str:
        return f"{self.root}/{EPOCH}{epoch}"

    def _numbers(self, epoch: int, name: str) -> set[int]:
        """Load numbers in a table, from the names of its partitions."""
        names = self._names(f"{self._folder(epoch)}/{name}")
        return {int(n.removeprefix("version=")) for n in names if n.startswith("version=")}

    def epoch(self) -> int:
        """The load number of the last compaction that finished, 0 before the first."""
        found = sorted((int(n.removeprefix(EPOCH)) for n in self._names(self.root) if n.startswith(EPOCH)), reverse=True)
        return next((n for n in found if n and n in self._numbers(n, FINISHED)), 0)

    def _stored(self, epoch: int, name: str) -> tuple[str, int] | None:
        """Folder and number of buckets (0: none) of a table, None if nothing was written to it."""
        for found in self._names(self._folder(epoch)):
            if found == name or found.startswith(f"{name}.buckets="):
                return f"{self._folder(epoch)}/{found}", int(found.partition(".buckets=")[2] or 0)
        return None

    # -- reading ------------------------------------------------------------------------

    def history(self, name: str, schema: StructType, before: int | None = None) -> DataFrame:
        """Stored rows of ``name`` (with ``version``) of finished loads, or of those before ``before``.

        A load that reads up to and including its own number sees its own rows. Rows from
        before the last compaction carry its number.
        """
        epoch = self.epoch()
        stored = self._stored(epoch, name)
        full = StructType([*schema.fields, VERSION])
        if stored is None:
            return self.spark.createDataFrame([], full)
        path, buckets = stored
        df = self._bucketed(self.spark, name, path, full, buckets) if buckets else self.spark.read.schema(full).parquet(path)
        hidden = [v for v in self.unfinished(epoch) if before is None or v != self._own]
        if before is not None:
            df = df.filter(F.col("version") < F.lit(before))
        return df.filter(~F.col("version").isin(hidden)) if hidden else df

    def latest(
        self, name: str, schema: StructType, key: list[str], before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """The visible row of each key: its highest version (loads before ``before``).

        A filter on columns of the key reaches the scan. Right after a compaction each key has one row.
        ``among`` holds the wanted values of one or more columns of the key. Other rows are dropped as they are
        read, so that only the wanted ones are sorted by version. It is brought to the buckets of a bucketed table,
        if it has the column that they go by.
        """
        rows = self.history(name, schema, before)
        if among is not None:
            stored = self._stored(self.epoch(), name)
            if stored and stored[1] and self.tables[name].bucket_by in among.columns:
                among = among.repartition(stored[1], self.tables[name].bucket_by)
            rows = rows.join(among.hint("shuffle_hash"), among.columns, "left_semi")
        if name in self.tables and not self.loads_since_compaction():
            return rows.drop("version")
        rank = Window.partitionBy(*key).orderBy(F.col("version").desc())
        return rows.withColumn("_rank", F.row_number().over(rank)).filter("_rank = 1").drop("_rank", "version")

    # -- writing ------------------------------------------------------------------------

    def write(self, name: str, delta: DataFrame, version: int) -> None:
        """Write what load ``version`` adds to ``name`` (an empty delta writes nothing).

        Columns of a declared table that ``delta`` leaves out get their declared defaults, or NULL.
        """
        self._write(self.epoch(), name, delta, version, self.buckets)

    def _write(self, epoch: int, name: str, delta: DataFrame, version: int, buckets: int, in_buckets: bool = False) -> None:
        table = self.tables.get(name)
        if table:
            delta = conform(delta, table.schema)
        if not (table and table.bucket_by):
            self._write_partition(f"{self._folder(epoch)}/{name}", delta, version)
            return
        stored = self._stored(epoch, name)
        path, buckets = stored or (f"{self._folder(epoch)}/{name}.buckets={buckets}", buckets)
        rows = delta if in_buckets else delta.repartition(buckets, table.bucket_by)
        rows = rows.withColumn("version", F.lit(version).cast("long"))
        self._bucketed(rows.sparkSession, name, path, StructType([*table.schema.fields, VERSION]), buckets)
        rows.write.insertInto(_catalog_name(path))

    @staticmethod
    def _write_partition(path: str, rows: DataFrame, version: int) -> None:
        (
            rows.withColumn("version", F.lit(version).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("version")
            .parquet(path)
        )

    def _bucketed(self, spark: SparkSession, name: str, path: str, schema: StructType, buckets: int) -> DataFrame:
        """A folder of bucketed files as a table. Only the catalog of a session can tell Spark about buckets.

        Rows of a bucket are sorted by the key, so that a range of keys is found by the files' statistics.
        """
        table, known = self.tables[name], _catalog_name(path)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {known} ({columns}) USING parquet "
            f"CLUSTERED BY ({table.bucket_by}) SORTED BY ({', '.join(table.key)}) INTO {buckets} BUCKETS LOCATION '{path}'")
        spark.catalog.refreshTable(known)
        return spark.table(known)

    # -- compaction -----------------------------------------------------------------------

    def compact(self, buckets: int | None = None) -> int:
        """Fold all loads into one and return its number. Without loads since the last time, nothing is written.

        ``buckets`` changes the number of buckets from here on.
        """
        epoch = self.epoch()
        if not self.loads_since_compaction():
            return epoch
        names = {n.partition(".buckets=")[0] for n in self._names(self._folder(epoch))} - {BEGUN, FINISHED}
        if unknown := names - self.tables.keys():
            raise ValueError(f"tables without a declaration can't be compacted: {', '.join(sorted(unknown))}")
        version = self.begin()
        for name in sorted(names):
            table = self.tables[name]
            stored = self._stored(epoch, name)[1]
            wanted = buckets or stored or self.buckets
            self._write(version, name, self._folded(name, table, version), version, wanted, in_buckets=stored == wanted)
        self._mark_begun(version, version)
        self._write_partition(f"{self._folder(version)}/{FINISHED}", self._last_batches(), version)
        return version

    def _folded(self, name: str, table: StoredTable, before: int) -> DataFrame:
        if table.key:
            return self.latest(name, table.schema, list(table.key), before)
        rows = self.history(name, table.schema, before)
        return rows.filter(F.col("version") == (rows.agg(F.max("version")).first()[0] or 0)).drop("version")

    def _last_batches(self) -> DataFrame:
        """The owners that may come again: of a stream only its last batch."""
        parts = r"^(.*?)(?: batch (\d+))?$"
        named = self._owners().filter("owner IS NOT NULL").select(
            "owner", F.regexp_extract("owner", parts, 1).alias("stream"), F.regexp_extract("owner", parts, 2).try_cast("long").alias("batch"))
        last = named.groupBy("stream").agg(F.max(F.struct("batch", "owner"))["owner"].alias("owner")).select("owner")
        return last.unionByName(self._marker(None).select("owner")).withColumn("at", F.current_timestamp()).coalesce(1)


def _catalog_name(path: str) -> str:
    return f"stored_{hashlib.md5(path.encode()).hexdigest()}"
