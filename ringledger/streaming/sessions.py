"""Gap-based sessionization of each agent's streamed calls."""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ringledger.functions.codes import IS_DROP, normalize_code
from ringledger.functions.expressions import sum_columns
from ringledger.operators.directory import AGENT_KEYS, normalize_agent_rows
from ringledger.operators.intervals import merge_spans
from ringledger.operators.logs import CALL_KEYS
from ringledger.schemas import (
    BIGINT,
    CALL_LOG,
    DATE,
    TEXT,
    TIMESTAMP_NTZ,
    extend_schema,
    build_schema,
    subset_schema,
)
from ringledger.streaming.buckets import (
    BucketedTable,
    PartitionStats,
    DeduplicationStore,
    get_overlapping_bucket_mask,
)
from ringledger.streaming.runner import run_batches

_CALL_COLUMNS = (*CALL_KEYS, "agent_id", "call_date", "status", "written_at")
_SESSIONS_SCHEMA = build_schema(
    call_center=TEXT,
    agent_id=TEXT,
    start_at=TIMESTAMP_NTZ,
    end_at=TIMESTAMP_NTZ,
    calls=BIGINT,
    drop_calls=BIGINT,
    log_date=DATE,
)


def _apply_retractions(entries: DataFrame) -> DataFrame:
    """Cancel each retraction (``sign`` of -1) against the matching session insert."""
    return (
        entries.groupBy(*_SESSIONS_SCHEMA.names)
        .agg(*sum_columns("sign"))
        .filter("sign != 0")
    )


class CallingSessions:
    """Group calls into sessions, splitting where start times are more than ``gap_sec`` apart.

    Spark's session windows emit a session only after the watermark closes it, and then drop its
    late calls. Instead, each batch looks up the stored sessions for its agents on nearby days,
    retracts those that change and inserts the new ones, so a late call can still merge two sessions.
    """

    def __init__(self, spark: SparkSession, path: str, gap_sec: int = 900):
        self.gap_sec = gap_sec
        changelog_schema = extend_schema(_SESSIONS_SCHEMA, sign=BIGINT)
        self.table = BucketedTable(
            spark,
            f"{path}/sessions",
            changelog_schema,
            AGENT_KEYS,
            "start_at",
            _apply_retractions,
        )
        calls_schema = extend_schema(
            subset_schema(CALL_LOG, _CALL_COLUMNS), log_date=DATE
        )
        self.seen = DeduplicationStore(
            spark, f"{path}/calls", calls_schema, CALL_KEYS, bucket_by=AGENT_KEYS
        )
        self.tables = [self.seen, self.table]

    def start(self, call_log: DataFrame, every: str | None = None) -> StreamingQuery:
        calls = (
            normalize_agent_rows(call_log.filter("call_date IS NOT NULL"))
            .withColumn("status", normalize_code("status"))
            .selectExpr(*_CALL_COLUMNS, "to_date(call_date) AS log_date")
        )
        return run_batches(calls, self.tables, self._store, every)

    def read(self) -> DataFrame:
        sessions = self.table.read().drop("log_date", "sign")
        return sessions.withColumnsRenamed(
            {"start_at": "first_call_at", "end_at": "last_call_at"}
        )

    def _store(self, calls: DataFrame, batch_id: int) -> None:
        new_calls, batch_stats = self.seen.append_unseen(calls, batch_id)

        def get_candidate_mask(last_day: date, start_stats: PartitionStats) -> int:
            first_day = date.fromisoformat(start_stats.first[:10])
            return get_overlapping_bucket_mask(
                batch_stats, first_day, last_day, self.gap_sec
            )

        call_spans = new_calls.selectExpr(
            *AGENT_KEYS,
            "call_date AS start_at",
            "call_date AS end_at",
            "1L AS calls",
            f"IF({IS_DROP}, 1L, 0L) AS drop_calls",
        )
        # The lookup guarantees all inserts and retractions only for sessions near a new call.
        margin_days = math.ceil(self.gap_sec / 86400)
        affected_keys = new_calls.selectExpr(
            "call_center AS site", "agent_id AS login", "log_date AS day"
        )
        join_condition = F.expr(
            "call_center = site AND agent_id = login"
            f" AND day BETWEEN to_date(start_at) - {margin_days} AND log_date + {margin_days}"
        )
        stored = _apply_retractions(self.table.look_up(get_candidate_mask)).join(
            affected_keys.distinct(), join_condition, "semi"
        )
        spans = stored.select(*call_spans.columns).unionByName(call_spans)
        sessions = merge_spans(spans, AGENT_KEYS, self.gap_sec, ["calls", "drop_calls"])
        inserts = sessions.selectExpr("*", "to_date(end_at) AS log_date", "1L AS sign")
        retractions = stored.selectExpr(*_SESSIONS_SCHEMA.names, "-1L AS sign")
        self.table.add(_apply_retractions(inserts.unionByName(retractions)), batch_id)
