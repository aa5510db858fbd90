"""File-based tables with atomic commits through versioned manifests.

Spark moves a job's files into place one by one, so a failure can leave a site or day incomplete.
Here every write is staged in a new folder, then committed by a manifest of the current folders::

    write=3f9c.../log_date=2024-01-15/part-00000.parquet
    _versions/0000000007.json

Files are never overwritten or deleted, so readers are unaffected by writes, and an interrupted run
leaves only an orphan folder. Tables are single-writer: the second of two concurrent commits fails.
"""

import json
import math
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ringledger.days import DayRange
from ringledger.files import HIVE_DEFAULT_PARTITION, SharedPath, partition_folder
from ringledger.formats import PARQUET, FileFormat
from ringledger.frames import empty_dataframe
from ringledger.operators.joins import lookup
from ringledger.schemas import TEXT, extend_schema

Combiner = Callable[[DataFrame], DataFrame]


def is_published(spark: SparkSession, path: str) -> bool:
    """Return whether a table has been published at ``path``."""
    return _get_manifest_path(spark, path, 1).exists()


def list_obsolete_folders(spark: SparkSession, path: str) -> list[str]:
    """List folders that were replaced or never published, for retention tooling to delete.

    Call only while no job is writing to the table, since its staged folders would be listed too.
    """
    if not is_published(spark, path):
        raise FileNotFoundError(f"there is no table at {path}")
    current_folders = set(_read_latest_manifest(spark, path)["folders"])
    referenced_paths = {
        name.rsplit("/", level)[0]
        for name in current_folders
        for level in range(name.count("/") + 1)
    }

    def find_unreferenced(folders: Iterable[str]) -> Iterator[str]:
        for folder in folders:
            if folder not in referenced_paths:
                yield f"{path}/{folder}"
            elif folder not in current_folders:
                yield from find_unreferenced(
                    _list_partition_folders(spark, path, folder)
                )

    return list(
        find_unreferenced(
            name
            for name in SharedPath(spark, path).children()
            if name.startswith("write=")
        )
    )


def _get_manifest_path(spark: SparkSession, path: str, version: int) -> SharedPath:
    return SharedPath(spark, f"{path}/_versions/{version:010d}.json")


def _read_latest_manifest(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read the latest manifest. Versions are contiguous, so binary search avoids a full listing."""

    def is_missing(version: int) -> bool:
        return not _get_manifest_path(spark, path, version).exists()

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    if latest_version := bisect_left(range(1, upper_bound), True, key=is_missing):
        return json.loads(_get_manifest_path(spark, path, latest_version).read_text())
    return {"version": 0, "folders": [], "notes": {}}


def _list_partition_folders(spark: SparkSession, path: str, folder: str) -> list[str]:
    children = SharedPath(spark, f"{path}/{folder}").children()
    return [f"{folder}/{name}" for name in children if "=" in name]


def partition_of(folder: str) -> str:
    """Return a folder's partition path, without the ``write=<id>`` prefix."""
    return folder.partition("/")[2]


def collect_log_dates(df: DataFrame) -> list[date]:
    """Collect the distinct ``log_date`` values, i.e. the partitions affected by writing ``df``."""
    return [row.log_date for row in df.select("log_date").distinct().collect()]


def parse_partition_date(folder: str) -> date | None:
    """Parse the date from a date partition folder, or return None for the null partition."""
    value = folder.rpartition("=")[2]
    return None if value == HIVE_DEFAULT_PARTITION else date.fromisoformat(value)


def parse_partition_dates(folders: Iterable[str]) -> set[date | None]:
    """Return the distinct partition dates of the given folders."""
    return {parse_partition_date(folder) for folder in folders}


class PublishedTable:
    """The table at ``path`` as of its latest version; a new table is empty.

    Rows are overwritten by *partition*, defined by the first ``depth`` columns of ``partition_by``.
    ``notes`` holds table-level metadata committed with the data, such as the last id used, and
    ``details`` holds per-folder metadata. Where new rows add to or supersede earlier ones,
    ``combine`` merges any subset of a partition's rows on read and during compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = ("log_date",),
        file_format: FileFormat = PARQUET,
        depth: int = 1,
        combine: Combiner | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by
        self.file_format = file_format
        self._depth = depth
        self._combine = combine or (lambda df: df)
        self._move_to(_read_latest_manifest(spark, path))

    def folders_of(self, partitions: Iterable[object] | None) -> list[str]:
        """Return the current folders for values of the first partition column, or all if None."""
        if partitions is None:
            return self.folders
        partition_names = {
            partition_folder(self.partition_by[0], value) for value in partitions
        }
        return [
            folder for folder in self.folders if folder.split("/")[1] in partition_names
        ]

    def superseded_by(self, staged: Iterable[str]) -> list[str]:
        """Return the current folders of the partitions that also have staged rows."""
        staged_partitions = set(map(partition_of, staged))
        return [
            folder
            for folder in self.folders
            if partition_of(folder) in staged_partitions
        ]

    def pieces(self, folders: Iterable[str] | None = None) -> dict[str, list[str]]:
        """Group ``folders`` (default: all current) by partition. A partition has one per write."""
        folders_by_partition = defaultdict(list)
        for folder in self.folders if folders is None else folders:
            folders_by_partition[partition_of(folder)].append(folder)
        return folders_by_partition

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the published rows. With ``partitions``, other folders are pruned before listing."""
        return self._combine(self.read_folders(self.folders_of(partitions)))

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        """Read the given folders, whether published or only staged."""
        if not folders:
            return empty_dataframe(self.spark, self.schema)
        return (
            self.file_format.reader(self.spark)
            .schema(extend_schema(self.schema, write=TEXT))
            .load([f"{self.path}/{folder}" for folder in folders], basePath=self.path)
            .selectExpr(*self.schema.names)
        )

    def balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance for writing: split large partitions across tasks and coalesce small ones."""
        return df.hint("rebalance", *self.partition_by)

    def stage(self, df: DataFrame) -> list[str]:
        """Write ``df`` to new, unpublished folders without repartitioning; return the folders."""
        write_folder = f"write={uuid.uuid4().hex}"
        writer = self.file_format.writer(df.selectExpr(*self.schema.names))
        writer.partitionBy(*self.partition_by).save(f"{self.path}/{write_folder}")
        folders = [write_folder]
        for _ in self.partition_by[: self._depth]:
            folders = [
                f
                for parent in folders
                for f in _list_partition_folders(self.spark, self.path, parent)
            ]
        return folders

    def publish(
        self,
        staged: Sequence[str],
        superseded: Iterable[str] = (),
        details: Mapping[str, dict[str, Any]] | None = None,
        **notes: Any,
    ) -> None:
        """Atomically commit a version that adds ``staged`` and removes ``superseded`` folders."""
        folders = sorted(set(self.folders).difference(superseded).union(staged))
        details = {**self.details, **(details or {})}
        manifest = {
            "version": self.version + 1,
            "folders": folders,
            "notes": {**self.notes, **notes},
            "details": {
                folder: details[folder] for folder in folders if folder in details
            },
        }
        _get_manifest_path(self.spark, self.path, manifest["version"]).create_text(
            json.dumps(manifest)
        )
        self._move_to(manifest)

    def append(self, df: DataFrame, **notes: Any) -> None:
        """Append rows to the table."""
        self.publish(self.stage(self.balanced(df)), **notes)

    def replace(
        self, df: DataFrame, partitions: Iterable[object] | None = None, **notes: Any
    ) -> None:
        """Overwrite ``partitions`` (default: all) with ``df``, clearing those without new rows."""
        self.publish(
            self.stage(self.balanced(df)), self.folders_of(partitions), **notes
        )

    def upsert(self, df: DataFrame, key: Sequence[str | Column], **notes: Any) -> None:
        """Upsert ``df`` by ``key``, without repartitioning the incoming rows.

        The key must determine the partition. ``df`` is computed only once.
        """
        staged = self.stage(df)
        if superseded := self.superseded_by(staged):
            incoming_keys = (
                self.read_folders(staged)
                .select(F.struct(*key).alias("_key"))
                .distinct()
            )
            existing_df = self.read_folders(superseded).withColumn(
                "_key", F.struct(*key)
            )
            staged += self.stage(
                self.balanced(lookup(existing_df, incoming_keys, ["_key"], "left_anti"))
            )
        self.publish(staged, superseded, **notes)

    def compact(self, fan_in: int | None = None) -> None:
        """Compact each partition's folders into one, skipping partitions with a single folder.

        With ``fan_in``, compaction is tiered: it needs at least that many folders with a similar
        write count. Run after every batch, this keeps folder count and write amplification low.
        """
        folders_by_tier = defaultdict(list)
        for folder in self.folders:
            tier = int(math.log(self._writes_in(folder) + 0.5, fan_in)) if fan_in else 0
            folders_by_tier[partition_of(folder), tier].append(folder)
        superseded = [
            f
            for group in folders_by_tier.values()
            if len(group) >= (fan_in or 2)
            for f in group
        ]
        if superseded:
            staged = self.stage(
                self.balanced(self._combine(self.read_folders(superseded)))
            )
            folders_by_partition = self.pieces(superseded)
            details = {
                f: self.merged_details(folders_by_partition[partition_of(f)])
                for f in staged
            }
            self.publish(staged, superseded, details)

    def merged_details(self, folders: Sequence[str]) -> dict[str, Any]:
        """Return the metadata for the folder produced by compacting ``folders``."""
        return {"writes": sum(map(self._writes_in, folders))}

    def _writes_in(self, folder: str) -> int:
        return self.details.get(folder, {}).get("writes", 1)

    def _move_to(self, manifest: dict[str, Any]) -> None:
        self.version: int = manifest["version"]
        self.folders: list[str] = manifest["folders"]
        self.notes: dict[str, Any] = manifest["notes"]
        self.details: dict[str, dict[str, Any]] = manifest.get("details", {})


class SiteDayTable(PublishedTable):
    """A table partitioned by date and site, allowing partition pruning on either."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        super().__init__(spark, path, schema, partition_by=("log_date", "call_center"))

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        # Empty partition values are read back as null. Sites are never null here, so restore them.
        return super().read_folders(folders).fillna("", "call_center")

    def days_within(self, days: DayRange) -> list[date]:
        """Return the dates in the range that have data."""
        return [
            day for day in parse_partition_dates(self.folders) if day and day in days
        ]
