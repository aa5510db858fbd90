"""Bucketed tables that use data skipping so a batch reads only the stored rows it needs."""

import math
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from datetime import date, timedelta
from functools import reduce
from itertools import accumulate
from operator import or_
from typing import Any, NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ringledger.formats import SORTED_PARQUET
from ringledger.functions.expressions import aliased_columns
from ringledger.schemas import BIGINT, INT, extend_schema
from ringledger.sinks.published import Combiner, PublishedTable, parse_partition_date
from ringledger.streaming.runner import is_batch_committed

NUM_BUCKETS = 256
_ALL_BUCKETS_MASK = 2**NUM_BUCKETS - 1

# Sites assign call IDs sequentially, so a batch spans few ID ranges and old batches span others.
CALL_BUCKET_KEYS = ["call_center", "call_id DIV 4096"]

# Target number of rows for one task to sort and write. Affects parallelism only, never results.
TASK_ROWS = 400_000
# Above this ratio of rows to distinct keys, deduplicate the batch first to avoid task skew.
_REDELIVERY_RATIO_THRESHOLD = 1.1

# Assigns each (day, bucket) pair an ID that follows the storage order.
_DAY_BUCKET_EXPR = f"coalesce(unix_date(log_date), 0) * {NUM_BUCKETS}L + bucket"


class PartitionStats(NamedTuple):
    """The bucket bitmask and min/max timestamps of a set of rows in one date partition."""

    buckets: int
    first: str
    last: str


StatsByDate = dict[date | None, PartitionStats]


def get_overlapping_bucket_mask(
    stats_by_date: StatsByDate, first: date, last: date, margin_sec: int
) -> int:
    """Return the bitmask of buckets with rows in a date range, padded by ``margin_sec``."""
    margin = timedelta(days=-(-margin_sec // 86400))
    overlapping = (
        stats
        for day, stats in stats_by_date.items()
        if first - day <= margin and day - last <= margin
    )
    return reduce(or_, (stats.buckets for stats in overlapping), 0)


def _compute_range_bounds(sizes: Mapping[int, int], tasks: int) -> Iterator[float]:
    """Yield bounds that split the rows evenly. 7.25 is a quarter of the way into day-bucket 7."""
    day_buckets = sorted(sizes)
    cumulative_rows = list(accumulate(sizes[day_bucket] for day_bucket in day_buckets))
    for task in range(1, tasks):
        row_offset = cumulative_rows[-1] * task / tasks
        index = bisect_left(cumulative_rows, row_offset)
        yield day_buckets[index] + 1 - (cumulative_rows[index] - row_offset) / sizes[
            day_buckets[index]
        ]


def _repartition_by_bucket_range(
    rows: DataFrame, key: Sequence[str], sizes: Mapping[int, int], tasks: int
) -> DataFrame:
    """Repartition rows into evenly sized day-bucket ranges, with the partition ID in ``_task``.

    A day-bucket that spans partitions is split by ``key``. With multiple partitions,
    ``repartitionByRange`` would need an extra scan to find the bounds. Deriving them from ``sizes``
    avoids that scan, and inaccurate sizes only affect how balanced the partitions are.
    """
    if tasks == 1:
        return rows.withColumn("_task", F.lit(0)).repartitionByRange(
            1, "log_date", "bucket", *key
        )
    offset_in_bucket = F.pmod(F.xxhash64(*key), F.lit(2**16)) / 2**16
    bounds = [-math.inf, *_compute_range_bounds(sizes, tasks), math.inf]
    return (
        Bucketizer(splits=bounds, inputCol="_position", outputCol="_range")
        .transform(
            rows.withColumn("_position", F.expr(_DAY_BUCKET_EXPR) + offset_in_bucket)
        )
        .selectExpr(*rows.columns, "int(_range) AS _task")
        .repartitionById(tasks, "_task")
    )


class BucketedTable(PublishedTable):
    """An append-only, date-partitioned table whose files are sorted by a hash of ``bucket_by``.

    Each folder is published with `PartitionStats` for its buckets and ``time`` column. A lookup
    reads only the folders containing a requested bucket, and Parquet statistics skip their other
    rows. The ``kept_apart`` columns precede the bucket in the sort order, so filters on them also
    benefit from data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        bucket_by: Sequence[str],
        time: str,
        combine: Combiner | None = None,
        kept_apart: Sequence[str] = (),
    ):
        bucketed_schema = extend_schema(schema, bucket=INT)
        super().__init__(
            spark, path, bucketed_schema, file_format=SORTED_PARQUET, combine=combine
        )
        self._bucket = F.expr(f"pmod(hash({', '.join(bucket_by)}), {NUM_BUCKETS})")
        self._time = time
        self._order = ["log_date", *kept_apart, "bucket"]

    def balanced(self, rows: DataFrame) -> DataFrame:
        repartitioned = super().balanced(rows.withColumn("bucket", self._bucket))
        return repartitioned.sortWithinPartitions(*self._order)

    def cells(self, rows: DataFrame, *aggregates: Column) -> list[Row]:
        """Collect the min/max timestamps and any extra ``aggregates`` per day and bucket."""
        time_bounds = aliased_columns(
            first=f"string(min({self._time}))", last=f"string(max({self._time}))"
        )
        grouped = rows.withColumn("bucket", self._bucket).groupBy("log_date", "bucket")
        return grouped.agg(
            *aliased_columns(number=_DAY_BUCKET_EXPR), *time_bounds, *aggregates
        ).collect()

    def footprint(self, bucket_stats: Iterable[Row]) -> StatsByDate:
        rows_by_date = defaultdict(list)
        for row in bucket_stats:
            rows_by_date[row.log_date].append(row)
        return {
            day: PartitionStats(
                sum(1 << row.bucket for row in day_rows),
                min((row.first for row in day_rows if row.first), default=None),
                max((row.last for row in day_rows if row.last), default=None),
            )
            for day, day_rows in rows_by_date.items()
        }

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch's rows."""
        staged = self.stage(self.balanced(rows))
        self._publish_batch(
            staged, batch_id, self.footprint(self.cells(self.read_folders(staged)))
        )

    def _publish_batch(
        self, staged: Sequence[str], batch_id: int, stats_by_date: StatsByDate
    ) -> None:
        details = {
            folder: {
                "extent": stats_by_date[parse_partition_date(folder)],
                "batch": batch_id,
            }
            for folder in staged
        }
        self.publish(staged, details=details, batch_id=batch_id)

    def folders_before(self, batch_id: int) -> list[str]:
        """Return the folders that may hold rows from earlier batches, including compacted ones."""
        return [
            folder
            for folder in self.folders
            if self.details[folder]["batch"] < batch_id or self._writes_in(folder) > 1
        ]

    def look_up(
        self,
        get_bucket_mask: Callable[[date, PartitionStats], int],
        among: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read the buckets that ``get_bucket_mask`` selects for each folder.

        The result may include other buckets. If ``among`` is given, no other folders are read.
        """
        folders_by_mask = defaultdict(list)
        for folder in self.folders if among is None else among:
            stats = PartitionStats(*self.details[folder]["extent"])
            if (
                mask := get_bucket_mask(parse_partition_date(folder), stats)
            ) & stats.buckets:
                is_selective = (
                    2 * (mask & stats.buckets).bit_count() < stats.buckets.bit_count()
                )
                folders_by_mask[mask if is_selective else _ALL_BUCKETS_MASK].append(
                    folder
                )
        rows = self.read_folders(folders_by_mask.pop(_ALL_BUCKETS_MASK, []))
        for mask, folders in folders_by_mask.items():
            bucket_ids = ", ".join(str(n) for n in range(NUM_BUCKETS) if mask >> n & 1)
            rows = rows.union(
                self.read_folders(folders).filter(f"bucket IN ({bucket_ids})")
            )
        return rows

    def merged_details(self, folders: Sequence[str]) -> dict[str, Any]:
        masks, min_times, max_times = zip(
            *(self.details[folder]["extent"] for folder in folders)
        )
        return super().merged_details(folders) | {
            "extent": PartitionStats(
                reduce(or_, masks), min(min_times), max(max_times)
            ),
            "batch": max(self.details[folder]["batch"] for folder in folders),
        }


class DeduplicationStore(BucketedTable):
    """A table that stores each log row exactly once.

    The table itself is the deduplication state, so redeliveries are detected however late they
    arrive. The ``kept_apart`` columns must be part of ``key``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        bucket_by: Sequence[str] = CALL_BUCKET_KEYS,
        kept_apart: Sequence[str] = (),
    ):
        stored_schema = extend_schema(schema, batch_id=BIGINT)
        super().__init__(
            spark, path, stored_schema, bucket_by, "written_at", kept_apart=kept_apart
        )
        self._key = list(key)

    def append_unseen(
        self, batch: DataFrame, batch_id: int
    ) -> tuple[DataFrame, StatsByDate]:
        """Append the rows not yet in the table, and return them with their partition stats.

        Duplicates are identical, so a stored one can only be in a folder with the same day and
        bucket whose max timestamp is at least its ``written_at``. No folder qualifies as long as
        rows arrive in order.
        """
        if not is_batch_committed(self, batch_id):
            key_count_expr = f"approx_count_distinct(xxhash64({', '.join(self._key)}))"
            bucket_stats = self.cells(
                batch, *aliased_columns(deliveries="count(*)", different=key_count_expr)
            )
            batch_stats = self.footprint(bucket_stats)

            def get_candidate_mask(day: date | None, stored: PartitionStats) -> int:
                incoming = batch_stats.get(day)
                return (
                    incoming.buckets
                    if incoming and incoming.first <= stored.last
                    else 0
                )

            new_rows = self._arranged_unseen(
                batch, bucket_stats, self.look_up(get_candidate_mask), batch_id
            )
            self._publish_batch(self.stage(new_rows), batch_id, batch_stats)
        folders = [
            folder
            for folder in self.folders
            if self.details[folder]["batch"] == batch_id
        ]
        stats_by_date = {
            parse_partition_date(folder): PartitionStats(
                *self.details[folder]["extent"]
            )
            for folder in folders
        }
        return (
            self.read_folders(folders).filter(f"batch_id = {batch_id:d}"),
            stats_by_date,
        )

    def _arranged_unseen(
        self,
        batch: DataFrame,
        bucket_stats: Sequence[Row],
        stored: DataFrame,
        batch_id: int,
    ) -> DataFrame:
        """Return the batch's distinct rows whose key is not in ``stored``, sorted for writing.

        Duplicates are adjacent in the file sort order, so one shuffle both deduplicates and sorts.
        """
        row_count = sum(stats.deliveries for stats in bucket_stats)
        if deduplicate_first := row_count > _REDELIVERY_RATIO_THRESHOLD * sum(
            stats.different for stats in bucket_stats
        ):
            batch = batch.distinct()
        sizes = Counter(
            dict(stored.groupBy(F.expr(_DAY_BUCKET_EXPR)).count().collect())
        )
        tasks = max(1, math.ceil((row_count + sizes.total()) / TASK_ROWS))
        for stats in bucket_stats:
            sizes[stats.number] += (
                stats.different if deduplicate_first else stats.deliveries
            )

        sort_columns = [
            *self._order,
            *(name for name in self._key if name not in self._order),
        ]
        value_columns = [
            "batch_id",
            *(name for name in batch.columns if name not in sort_columns),
        ]
        key_window = f"PARTITION BY {', '.join(sort_columns)}, _task ORDER BY {', '.join(value_columns)}"
        dedup_markers = aliased_columns(
            _first_batch=f"first(batch_id) OVER ({key_window} ROWS UNBOUNDED PRECEDING)",
            _is_copy=" AND ".join(
                f"{name} <=> lag({name}) OVER ({key_window})" for name in value_columns
            ),
        )
        stored_keys = stored.select(*sort_columns, "batch_id").dropna(subset=self._key)
        return (
            batch.withColumns(
                {"bucket": self._bucket, "batch_id": F.lit(batch_id).cast(BIGINT)}
            )
            .unionByName(stored_keys, allowMissingColumns=True)
            .transform(_repartition_by_bucket_range, self._key, sizes, tasks)
            .select("*", *dedup_markers)
            .filter(f"_first_batch = {batch_id:d} AND NOT _is_copy")
            .sortWithinPartitions(*sort_columns)
        )
