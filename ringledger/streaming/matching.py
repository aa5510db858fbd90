"""Incrementally join streamed calls to their agent events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ringledger.formats import SORTED_PARQUET
from ringledger.frames import cached
from ringledger.functions.codes import normalize_code
from ringledger.functions.expressions import aliased_columns
from ringledger.operators.joins import lookup
from ringledger.operators.logs import CALL_KEYS, union_logs
from ringledger.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    INT,
    TEXT,
    TIMESTAMP_NTZ,
    build_schema,
)
from ringledger.sinks.published import PublishedTable
from ringledger.streaming.buckets import DeduplicationStore, get_overlapping_bucket_mask
from ringledger.streaming.runner import run_batches

_ARRIVALS_SCHEMA = build_schema(
    call_center=TEXT,
    is_call=BOOLEAN,
    row_id=BIGINT,
    call_id=BIGINT,
    logged_at=TIMESTAMP_NTZ,
    status=TEXT,
    wait_sec=INT,
    written_at=TIMESTAMP_NTZ,
    log_date=DATE,
)
_MATCHES_SCHEMA = build_schema(
    call_center=TEXT,
    call_id=BIGINT,
    event_id=BIGINT,
    call_date=TIMESTAMP_NTZ,
    call_status=TEXT,
    event_status=TEXT,
    wait_sec=INT,
    log_date=DATE,
)

# Encode a set of calls as bitmaps: one long per 64 consecutive IDs, with one bit per call.
_ID_BITMAP_INDEX_EXPR = "shiftright(call_id, 6)"
_ID_BITMASK_EXPR = "shiftleft(1L, int(call_id & 63))"


def _select_calls(arrivals: DataFrame, *extra_exprs: str) -> DataFrame:
    return arrivals.filter("is_call").selectExpr(
        *CALL_KEYS,
        "logged_at AS call_date",
        "status AS call_status",
        "log_date",
        *extra_exprs,
    )


def _select_events(arrivals: DataFrame, *extra_exprs: str) -> DataFrame:
    renamed = (
        "row_id AS event_id",
        "logged_at AS event_time",
        "status AS event_status",
    )
    return arrivals.filter("NOT is_call").selectExpr(
        *CALL_KEYS, *renamed, "wait_sec", *extra_exprs
    )


class _MatchesTable(PublishedTable):
    """Matched pairs, partitioned by date and sorted by call key for the best compression."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, _MATCHES_SCHEMA, file_format=SORTED_PARQUET)

    def balanced(self, rows: DataFrame) -> DataFrame:
        return super().balanced(rows).sortWithinPartitions("log_date", *CALL_KEYS)


class CallEventMatch:
    """Match each event to the call it references if their timestamps are within ``tolerance_sec``.

    Either side may arrive first and the other arbitrarily late, so a stream-stream join could never
    evict its state. Instead, rows are stored by day, site and call ID range. Each batch reads only
    its own ID ranges on nearby days, and joins only the rows for the calls it references. Each pair
    is appended exactly once, by the batch in which its second side arrives.
    """

    def __init__(self, spark: SparkSession, path: str, tolerance_sec: int = 3600):
        self.tolerance_sec = tolerance_sec
        self.table = _MatchesTable(spark, f"{path}/matches")
        key = ["call_center", "is_call", "row_id"]
        # Each join side scans for one log, so sorting by is_call lets it skip the other's pages.
        self.seen = DeduplicationStore(
            spark, f"{path}/arrivals", _ARRIVALS_SCHEMA, key, kept_apart=["is_call"]
        )
        self.tables = [self.seen, self.table]

    def start(
        self, call_log: DataFrame, agent_log: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        arrivals = (
            union_logs(call_log, agent_log)
            .filter("call_id IS NOT NULL AND logged_at IS NOT NULL")
            .withColumn("status", normalize_code("status"))
            .selectExpr("*", "IF(is_call, call_id, event_id) AS row_id")
            .selectExpr(*_ARRIVALS_SCHEMA.names)
        )
        return run_batches(arrivals, self.tables, self._store, every)

    def read(self) -> DataFrame:
        """Return all matched pairs, plus one row with null event columns per unmatched call."""
        matches = self.table.read()
        # Force a sort-merge join: the files are small, so Spark would broadcast millions of keys.
        matched_keys = matches.select(*CALL_KEYS).distinct().hint("merge")
        unmatched_calls = _select_calls(self.seen.read()).join(
            matched_keys, CALL_KEYS, "left_anti"
        )
        return matches.unionByName(unmatched_calls, allowMissingColumns=True).drop(
            "log_date"
        )

    def _store(self, arrivals: DataFrame, batch_id: int) -> None:
        new_rows, batch_stats = self.seen.append_unseen(arrivals, batch_id)
        candidates = self.seen.look_up(
            lambda day, _: get_overlapping_bucket_mask(
                batch_stats, day, day, self.tolerance_sec
            ),
            among=self.seen.folders_before(batch_id),
        )
        if not candidates.inputFiles():
            # Without the hint, small file sizes make Spark broadcast one side of a large batch.
            self.table.append(
                self._new_pairs(new_rows.hint("merge"), batch_id), batch_id=batch_id
            )
            return
        prior_rows = candidates.filter(f"batch_id < {batch_id:d}").selectExpr(
            "*", f"{_ID_BITMAP_INDEX_EXPR} AS id_group"
        )
        id_groups = new_rows.groupBy(
            "call_center", *aliased_columns(id_group=_ID_BITMAP_INDEX_EXPR)
        )
        with cached(
            id_groups.agg(*aliased_columns(id_bits=f"bit_or({_ID_BITMASK_EXPR})"))
        ) as call_id_bitmaps:
            # Materialize the bitmaps so Spark knows their size and can broadcast them instead of
            # shuffling the prior rows.
            call_id_bitmaps.count()
            with_bitmaps = lookup(
                prior_rows, call_id_bitmaps, ["call_center", "id_group"]
            )
            referenced_rows = with_bitmaps.filter(
                f"(id_bits & {_ID_BITMASK_EXPR}) != 0"
            ).select(*new_rows.columns)
            pairs = self._new_pairs(new_rows.unionByName(referenced_rows), batch_id)
            self.table.append(pairs, batch_id=batch_id)

    def _new_pairs(self, arrivals: DataFrame, batch_id: int) -> DataFrame:
        events = _select_events(arrivals, f"batch_id = {batch_id:d} AS is_new_event")
        calls = _select_calls(arrivals, f"batch_id = {batch_id:d} AS is_new_call")
        within_tolerance = (
            f"abs(event_time - call_date) <= INTERVAL {self.tolerance_sec:d} SECONDS"
        )
        # Many events may reference one call, so they go on the side that lookup splits for skew.
        return lookup(events, calls, CALL_KEYS).filter(
            f"(is_new_event OR is_new_call) AND {within_tolerance}"
        )
