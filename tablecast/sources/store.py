"""Atomic, versioned outputs that are safe against job failures and reruns.

Every write goes to a new numbered subdirectory and is committed by a ``_SUCCESS`` marker. Readers therefore see either
the old or the new version, never a partial write, and nothing is ever deleted. Directories older than the latest
``full`` snapshot are no longer read and can be left to the storage retention policy.

External tools locate an output through its ``_CURRENT`` text file, which lists the current directories, one per line.
"""

import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, pmod, xxhash64

from tablecast.errors import InputError
from tablecast.operators.skew import get_repartition_args, can_broadcast, spread_by
from tablecast.runtime import map_concurrently, materialize
from tablecast.sources.folders import create_empty_file, glob_paths, write_text
from tablecast.sources.readers import CSV_DIALECT

MAX_CHANGE_FOLDERS = 16
NUM_BUCKETS = 16
POINTER = "_CURRENT"
DELETED = "_deleted"
_SEQUENCE = "_sequence"
_SUCCESS_MARKER = "/_SUCCESS"


def list_current_dirs(spark: SparkSession, path: str) -> list[str]:
    """List the directories of an output's current version: the latest full snapshot and all later changes."""
    current_dirs = []
    for marker in glob_paths(spark, path, f"[0-9]*-*-*{_SUCCESS_MARKER}"):
        current_dirs.insert(0, marker.removesuffix(_SUCCESS_MARKER))
        if _split_dir_name(current_dirs[0])[1] == "full":
            return current_dirs
    return []


def _split_dir_name(directory: str) -> list[str]:
    return directory.rsplit("/", 1)[1].split("-")


def publish_with(
    spark: SparkSession, path: str, write: Callable[[str], None], is_full: bool = True
) -> str:
    """Call ``write`` on the output's next version directory, commit it and return its path."""
    current_dirs = list_current_dirs(spark, path)
    sequence = int(_split_dir_name(current_dirs[-1])[0]) + 1 if current_dirs else 1
    new_dir = f"{path}/{sequence:09d}-{'full' if is_full or not current_dirs else 'changes'}-{uuid.uuid4().hex[:8]}"
    write(new_dir)
    create_empty_file(spark, new_dir + _SUCCESS_MARKER)
    dir_names = (
        directory.rsplit("/", 1)[1]
        for directory in ([new_dir] if is_full else [*current_dirs, new_dir])
    )
    write_text(spark, f"{path}/{POINTER}", "".join(f"{name}\n" for name in dir_names))
    return new_dir


def publish(rows: DataFrame, path: str, is_full: bool = True) -> DataFrame:
    """Overwrite or append to the Parquet output at ``path``, and return the written rows read back from storage."""
    spark = rows.sparkSession
    return spark.read.schema(rows.schema).parquet(
        publish_with(spark, path, rows.write.parquet, is_full)
    )


def publish_all(output: str, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Publish several tables concurrently, each to a subdirectory of ``output`` named after it."""
    spark = next(iter(tables.values())).sparkSession
    return dict(
        zip(
            tables,
            map_concurrently(
                spark, lambda name: publish(tables[name], f"{output}/{name}"), tables
            ),
        )
    )


def publish_csv(rows: DataFrame, path: str, order: Sequence[str]) -> str:
    """Overwrite the CSV output at ``path`` and return its directory.

    Each file has a header, and rows are sorted ascending across the files in file name order.
    """
    # Range partitioning samples its input first, so materialize it to avoid computing the rows twice.
    rows = materialize(rows)
    writer = (
        rows.repartitionByRange(*get_repartition_args(rows), *order)
        .sortWithinPartitions(*order)
        .write
    )
    writer.options(
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, **CSV_DIALECT
    )
    return publish_with(rows.sparkSession, path, writer.csv)


@dataclass(frozen=True)
class BucketSpec:
    """Hash-partitions a table on ``columns`` into ``count`` directories, so a key lookup reads only one bucket."""

    columns: Sequence[str]
    count: int = NUM_BUCKETS

    @property
    def name(self) -> str:
        return f"bucket_of_{self.count}"

    def number(self) -> Column:
        return pmod(xxhash64(*self.columns), lit(self.count))

    def touched_by(self, rows: DataFrame) -> list[int]:
        return [
            bucket_id
            for (bucket_id,) in rows.select(self.number()).distinct().collect()
        ]

    def write(self, rows: DataFrame, directory: str) -> None:
        bucketed = rows.withColumn(self.name, self.number())
        bucketed.hint("rebalance", self.name).write.partitionBy(self.name).parquet(
            directory
        )
        if not any(glob_paths(rows.sparkSession, directory, f"{self.name}=*")):
            rows.limit(0).write.parquet(f"{directory}/{self.name}=0")


class StoredTable:
    """A single-writer, merge-on-read Parquet table that is updated by writing only the changed rows.

    With a ``key``, rows are upserted: a later row replaces the earlier one with the same key, so writes are idempotent.
    Without one, rows are appended. Accumulated changes are periodically compacted into a new full snapshot to keep
    reads fast. Reading the whole table requires neither its key nor its ``buckets``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        buckets: BucketSpec | None = None,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.buckets = buckets

    def exists(self) -> bool:
        return bool(list_current_dirs(self.spark, self.path))

    def read(self, bucket_ids: Collection[int] | None = None) -> DataFrame:
        """Read a snapshot of the table, or of the given buckets. Later writes do not affect the returned DataFrame."""
        current_dirs = list_current_dirs(self.spark, self.path)
        if not current_dirs:
            raise FileNotFoundError(f"No complete write under {self.path}")
        last_commit = self.spark.read.parquet(
            current_dirs[-1], recursiveFileLookup=True
        )
        if _SEQUENCE not in last_commit.columns:
            return self._scan(current_dirs, last_commit, bucket_ids)
        key = last_commit.schema[_SEQUENCE].metadata["key"]
        base = self._scan(
            current_dirs[:1], last_commit.drop(DELETED, _SEQUENCE), bucket_ids
        )
        changes = latest_changes = self._scan(current_dirs[1:], last_commit, bucket_ids)
        if len(current_dirs) > 2:
            value_cols = (name for name in (*base.columns, DELETED) if name not in key)
            latest_changes = changes.groupBy(key).agg(
                *(max_by(name, _SEQUENCE).alias(name) for name in value_cols)
            )
        if not can_broadcast(changes.select(key)):
            base = spread_by(base, key)
        unchanged = base.join(changes, key, "left_anti").select(base.columns)
        return unchanged.union(
            latest_changes.filter(f"NOT {DELETED}").select(base.columns)
        )

    def written_rows(self) -> int:
        """Count the rows in the current directories from the Parquet footers, including superseded rows."""
        return self.spark.read.parquet(
            *list_current_dirs(self.spark, self.path), recursiveFileLookup=True
        ).count()

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self._write(rows, is_full=True)

    def append(self, rows: DataFrame) -> None:
        """Append rows to a table without a key."""
        self._compact()
        self._write(rows, is_full=False)

    def upsert(self, rows: DataFrame) -> None:
        """Insert or update one row per key. A row whose optional :data:`DELETED` column is true deletes its key."""
        if DELETED not in rows.columns:
            rows = rows.withColumn(DELETED, lit(False))
        if num_dirs := self._compact():
            self._write(
                rows.select(
                    "*", lit(num_dirs).alias(_SEQUENCE, metadata={"key": self.key})
                ),
                is_full=False,
            )
        else:
            self.replace(rows.filter(f"NOT {DELETED}").drop(DELETED))

    def _compact(self) -> int:
        """Compact the table if too many changes have accumulated, and return the number of current directories."""
        num_dirs = len(list_current_dirs(self.spark, self.path))
        if num_dirs <= MAX_CHANGE_FOLDERS:
            return num_dirs
        self.replace(self.read())
        return 1

    def _write(self, rows: DataFrame, is_full: bool) -> None:
        write = (
            partial(self.buckets.write, rows) if self.buckets else rows.write.parquet
        )
        publish_with(self.spark, self.path, write, is_full)

    def _scan(
        self,
        dirs: Sequence[str],
        template: DataFrame,
        bucket_ids: Collection[int] | None,
    ) -> DataFrame:
        if bucket_ids is not None:
            pattern = f"{self.buckets.name}=*"
            bucket_dirs = [
                path
                for directory in dirs
                for path in glob_paths(self.spark, directory, pattern)
            ]
            if not bucket_dirs:
                raise InputError(
                    f"{self.path} was not written in {self.buckets.count} buckets"
                )
            dirs = [
                path
                for path in bucket_dirs
                if int(path.rsplit("=", 1)[1]) in bucket_ids
            ]
        if not dirs:
            return template.limit(0)
        return self.spark.read.schema(template.schema).parquet(
            *dirs, recursiveFileLookup=True
        )
