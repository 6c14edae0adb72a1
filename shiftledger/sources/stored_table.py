"""A partitioned Parquet table with atomic commits, so jobs can be interrupted safely.

Spark's built-in overwrite deletes a partition before its replacement is in place, so a
read-modify-write job could lose data. Here every write goes to a new directory and becomes visible
only when a small commit file listing the table's current partition directories is created::

    write=00000001-5f2c/data_date=2024-01-08/part-....parquet
    write=00000002-91be/data_date=2024-01-08/part-....parquet
    _commits/00000002.json

An update rewrites only the affected partitions. Concurrent writers are not supported.
"""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shiftledger.sources.files import Folder
from shiftledger.sources.workspace import checkpoint_dataframe

_MAX_FOLDERS_PER_PARTITION = 8

Partition = tuple[str, ...]
"""Partition column values as strings, e.g. ``("2024-01-08", "2")``."""


def partition_dates(partitions: Collection[Partition]) -> set[date]:
    """Return the dates of partitions whose first column is a date."""
    return {date.fromisoformat(partition[0]) for partition in partitions}


@dataclass(frozen=True)
class _Commit:
    number: int = 0
    schema: dict | None = None
    partition_columns: list[str] = field(default_factory=list)
    folders: list[str] = field(default_factory=list)
    batch_id: int | None = None


class StoredTable:
    """A table on shared storage.

    ``partition_by`` maps each partition column to its expression. Values must be non-null dates or
    integers, so that the partition count is bounded by the date range. It can be omitted for
    read-only access.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Mapping[str, Column] | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._partition_by = dict(partition_by or {})
        self._known = _Commit()

    def exists(self) -> bool:
        """Return whether the table has at least one commit, even an empty one."""
        return self._latest().number > 0

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a micro-batch is already committed, as can happen after a restart."""
        last_batch_id = self._latest().batch_id
        return last_batch_id is not None and batch_id <= last_batch_id

    def partitions(self) -> set[Partition]:
        """Return the non-empty partitions."""
        return {_parse_partition(folder) for folder in self._latest().folders}

    def partitions_from(self, day: date | None) -> set[Partition]:
        """Return the date partitions on or after ``day``, or an empty set if ``day`` is None."""
        return {
            partition
            for partition in self.partitions()
            if day and partition[0] >= str(day)
        }

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the partitions that the rows of ``df`` belong to."""
        if not self._partition_by:
            return {()}
        partition_exprs = [
            expr.alias(name) for name, expr in self._partition_by.items()
        ]
        distinct_df = df.select(*partition_exprs).distinct()
        strings_df = distinct_df.select(
            *(F.col(name).cast("string") for name in self._partition_by)
        )
        return {tuple(row) for row in strings_df.collect()}

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later commits."""
        commit = self._latest()
        if commit.schema is None:
            raise FileNotFoundError(f"no table at {self._folder.path}")
        folders = commit.folders
        if partitions is not None:
            folders = [
                folder for folder in folders if _parse_partition(folder) in partitions
            ]
        return self._read_folders(folders)

    def partition_rows(self) -> DataFrame:
        """Return the non-empty partitions as a DataFrame of partition column values."""
        dtypes = dict(self.read(()).dtypes)
        columns = self._known.partition_columns
        records = [dict(zip(columns, partition)) for partition in self.partitions()]
        arrow_table = pa.Table.from_pylist(
            records, pa.schema(dict.fromkeys(columns, pa.string()))
        )
        return self._spark.createDataFrame(arrow_table).select(
            [F.col(c).cast(dtypes[c]) for c in columns]
        )

    def read_matching(self, partitions_df: DataFrame) -> DataFrame:
        """Read the partitions listed in ``partitions_df`` using dynamic partition pruning.

        Spark prunes on each join key independently, so the columns are concatenated into one key.
        ``partitions_df`` is broadcast and must hold distinct values within the table's own range.
        """
        join_key = F.concat_ws(
            "/", *(F.col(name).cast("string") for name in partitions_df.columns)
        )
        keys_df = partitions_df.select(join_key.alias("_partition"))
        # Spark only plans dynamic partition pruning if the build side has a filter of its own.
        keys_df = F.broadcast(keys_df.filter(F.col("_partition") > ""))
        return self.read().join(keys_df, join_key == F.col("_partition"), "left_semi")

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table."""
        self._commit(df, keep=lambda partition: False)

    def append(self, df: DataFrame) -> DataFrame:
        """Append rows and return them as read back from storage.

        Appending no rows and no new columns to an existing table is a no-op. Partitions that are
        fragmented across too many directories are compacted.
        """
        df = checkpoint_dataframe(df)
        if (
            self.exists()
            and set(df.columns) <= set(self.read(()).columns)
            and df.isEmpty()
        ):
            return self.read(())
        appended_df = self._read_folders(self._commit(df, keep=lambda partition: True))
        if fragmented := self._scattered():
            self.replace(fragmented, self.read(fragmented))
        return appended_df

    def replace(
        self,
        partitions: Collection[Partition],
        df: DataFrame,
        batch_id: int | None = None,
    ) -> None:
        """Overwrite ``partitions`` with ``df``. Those that receive no rows become empty."""
        self._commit(
            df, keep=lambda partition: partition not in partitions, batch_id=batch_id
        )

    def upsert(
        self,
        df: DataFrame,
        keys_df: DataFrame,
        partitions: Collection[Partition],
        batch_id: int | None = None,
    ) -> None:
        """Within ``partitions``, delete the stored rows matching ``keys_df`` and insert ``df``."""
        if not self.partitions().isdisjoint(partitions):
            unmatched_df = self.read(partitions).join(
                keys_df, keys_df.columns, "left_anti"
            )
            df = df.unionByName(unmatched_df, allowMissingColumns=True)
        self.replace(partitions, df, batch_id)

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        partitions: Collection[Partition] | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Merge rows into their partitions, unless the batch is already committed.

        ``combine`` reduces the union of stored and new rows to the rows to write.
        """
        if batch_id is not None and self.has_batch(batch_id):
            return
        if not self.partitions():
            partitions = set()
        elif partitions is None:
            df = checkpoint_dataframe(df)
            partitions = self.partitions_of(df)
        if not self.partitions().isdisjoint(partitions):
            df = df.unionByName(self.read(partitions).select(df.columns))
        self.replace(partitions, combine(df), batch_id)

    def accumulate(
        self, df: DataFrame, combine: Callable[[DataFrame], DataFrame], batch_id: int
    ) -> None:
        """Merge-on-read variant of :meth:`merge`: readers must apply ``combine`` themselves.

        Stored rows are rewritten only when their partition is fragmented and needs compaction.
        """
        if self.has_batch(batch_id):
            return
        if fragmented := self._scattered():
            df = df.unionByName(combine(self.read(fragmented).select(df.columns)))
        self.replace(fragmented, df, batch_id)

    def exchange(
        self, old_df: DataFrame | None, new_df: DataFrame, batch_id: int | None = None
    ) -> None:
        """Replace the stored rows in ``old_df`` with ``new_df``, whose rows must be distinct.

        ``old_df`` is None on the initial load. Only partitions where the two differ are rewritten.
        """
        if old_df is None:
            self.replace((), new_df, batch_id)
            return

        def sum_signs(*signed_dfs: DataFrame) -> DataFrame:
            grouped = reduce(DataFrame.union, signed_dfs).groupBy(*new_df.columns)
            return grouped.agg(F.sum("_sign").alias("_sign")).filter("_sign <> 0")

        def with_sign(df: DataFrame, sign: int) -> DataFrame:
            return df.select(*new_df.columns, F.lit(sign).alias("_sign"))

        diff_df = checkpoint_dataframe(
            sum_signs(with_sign(new_df, 1), with_sign(old_df, -1))
        )
        partitions = self.partitions_of(diff_df)
        self.replace(
            partitions,
            sum_signs(with_sign(self.read(partitions), 1), diff_df).drop("_sign"),
            batch_id,
        )

    def superseded_folders(self) -> list[str]:
        """List directories from past writes that are no longer referenced, for retention jobs."""
        commit = self._latest()
        pending_prefix = _write_prefix(commit.number + 1)
        past_writes = [
            name for name in self._folder.names(".") if "write=" < name < pending_prefix
        ]
        leaf_folders = {
            folder for name in past_writes for folder in self._innermost_folders(name)
        }
        return [
            f"{self._folder.path}/{name}"
            for name in sorted(leaf_folders - set(commit.folders))
        ]

    def _scattered(self) -> set[Partition]:
        folder_counts = Counter(map(_parse_partition, self._latest().folders))
        return {
            partition
            for partition, count in folder_counts.items()
            if count > _MAX_FOLDERS_PER_PARTITION
        }

    def _innermost_folders(self, name: str) -> list[str]:
        subfolders = [
            f"{name}/{child}" for child in self._folder.names(name) if "=" in child
        ]
        return [
            folder for child in subfolders for folder in self._innermost_folders(child)
        ] or [name]

    def _commit(
        self,
        df: DataFrame,
        keep: Callable[[Partition], bool],
        batch_id: int | None = None,
    ) -> list[str]:
        """Write ``df``, commit it with the retained partitions, and return the new directories."""
        df = df.withColumns(self._partition_by) if self._partition_by else df
        previous = self._latest()
        version = previous.number + 1
        retained_folders = [
            folder for folder in previous.folders if keep(_parse_partition(folder))
        ]
        if retained_folders and previous.partition_columns != list(self._partition_by):
            raise ValueError(
                f"{self._folder.path} is divided by {previous.partition_columns}"
            )
        new_folders = self._write(df, _write_prefix(version) + uuid.uuid4().hex[:8])

        # Schema evolution: a column reads as null from files that were written without it.
        fields = StructType.fromJson(previous.schema).fields if retained_folders else []
        existing_columns = {column.name for column in fields}
        fields += [
            column for column in df.schema if column.name not in existing_columns
        ]

        commit = _Commit(
            number=version,
            schema=StructType(fields).toNullable().jsonValue(),
            partition_columns=list(self._partition_by),
            folders=retained_folders + new_folders,
            batch_id=previous.batch_id if batch_id is None else batch_id,
        )
        self._folder.create_text(_commit_file(version), json.dumps(asdict(commit)))
        self._known = commit
        return new_folders

    def _write(self, df: DataFrame, name: str) -> list[str]:
        """Write ``df`` to a new directory and return its partition directories.

        Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        """
        columns = list(self._partition_by)
        if columns:
            df = df.hint("rebalance", *columns)
        df.write.partitionBy(*columns).parquet(f"{self._folder.path}/{name}")

        folders = [name]
        for column in columns:
            folders = [
                f"{parent}/{child}"
                for parent in folders
                for child in self._folder.names(parent)
                if child.startswith(f"{column}=")
            ]
        return folders

    def _read_folders(self, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(self._known.schema)
        reader = self._spark.read.schema(schema).option("basePath", self._folder.path)
        paths = [f"{self._folder.path}/{folder}" for folder in folders]
        return reader.parquet(*paths).select(schema.names)

    def _latest(self) -> _Commit:
        """Return the latest commit. Versions are contiguous, so exponential search avoids a listing."""
        version, step = self._known.number, 1
        while step:
            if self._folder.exists(_commit_file(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != self._known.number:
            self._known = _Commit(
                **json.loads(self._folder.read_text(_commit_file(version)))
            )
        return self._known


def _commit_file(version: int) -> str:
    return f"_commits/{version:08d}.json"


def _write_prefix(version: int) -> str:
    return f"write={version:08d}-"


def _parse_partition(folder: str) -> Partition:
    return tuple(part.split("=", 1)[1] for part in folder.split("/")[1:])
