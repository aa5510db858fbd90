"""Streaming alerts for time windows in which a site's drop rate exceeds a threshold."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ringledger.functions.codes import IS_DROP
from ringledger.functions.expressions import aliased_columns, sum_columns
from ringledger.functions.times import to_utc_instant, to_local_time
from ringledger.operators.logs import CALL_KEYS
from ringledger.operators.statuses import with_flags
from ringledger.schemas import BIGINT, BOOLEAN, DATE, TEXT, TIMESTAMP_NTZ, build_schema
from ringledger.sinks.published import PublishedTable, parse_partition_dates
from ringledger.streaming.buckets import DeduplicationStore, get_overlapping_bucket_mask
from ringledger.streaming.runner import run_batches

_ANSWERED_CALLS_SCHEMA = build_schema(
    call_center=TEXT,
    call_id=BIGINT,
    call_date=TIMESTAMP_NTZ,
    status=TEXT,
    written_at=TIMESTAMP_NTZ,
    log_date=DATE,
)
_WINDOW_KEY_FIELDS = {
    "call_center": TEXT,
    "window_start": TIMESTAMP_NTZ,
    "window_end": TIMESTAMP_NTZ,
    "log_date": DATE,
}
_WINDOW_COUNT_COLUMNS = ("drop_calls", "answered_calls")
_WINDOWS_SCHEMA = build_schema(
    **_WINDOW_KEY_FIELDS,
    **dict.fromkeys(_WINDOW_COUNT_COLUMNS, BIGINT),
    is_alert=BOOLEAN,
    batch_id=BIGINT,
)


@dataclass(frozen=True)
class AlertRule:
    """Alert on windows with at least ``min_drops`` drops and a drop rate above ``limit_percent``.

    The rate is relative to answered calls. Only calls written within ``max_lag_sec`` before or
    after their start time are counted.
    """

    limit_percent: int = 3
    min_drops: int = 2
    window_sec: int = 3600
    slide_sec: int = 900
    max_lag_sec: int = 7200


def _get_latest_windows(windows: DataFrame) -> DataFrame:
    latest_metrics = {
        name: f"max_by({name}, batch_id)"
        for name in (*_WINDOW_COUNT_COLUMNS, "is_alert")
    }
    return windows.groupBy(*_WINDOW_KEY_FIELDS).agg(
        *aliased_columns(batch_id="max(batch_id)", **latest_metrics)
    )


class DropAlerts:
    """Maintain sliding-window counts in a table, so arbitrarily late calls are still counted.

    Each batch adds its new calls to their windows and appends the updated windows. An alert is
    active while ``is_alert`` is true, and clears if later calls bring its window under the limit.
    """

    def __init__(self, spark: SparkSession, path: str, rule: AlertRule = AlertRule()):
        self.rule = rule
        self.seen = DeduplicationStore(
            spark, f"{path}/calls", _ANSWERED_CALLS_SCHEMA, CALL_KEYS
        )
        self.table = PublishedTable(
            spark, f"{path}/windows", _WINDOWS_SCHEMA, combine=_get_latest_windows
        )
        self.tables = [self.seen, self.table]

    def start(
        self, call_log: DataFrame, flags: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        within_max_lag = (
            f"abs(written_at - call_date) <= INTERVAL {self.rule.max_lag_sec:d} SECONDS"
        )
        answered_calls = (
            with_flags(call_log.filter(within_max_lag), flags)
            .filter(f"is_human OR {IS_DROP}")
            .withColumn("log_date", F.to_date("call_date"))
            .select(*_ANSWERED_CALLS_SCHEMA.names)
        )
        return run_batches(answered_calls, self.tables, self._store, every)

    def read(self) -> DataFrame:
        """Return the active alerts."""
        alerts = (
            self.table.read()
            .filter("is_alert")
            .drop("log_date", "is_alert", "batch_id")
        )
        return alerts.selectExpr("*", "drop_calls / answered_calls AS drop_rate")

    def _store(self, answered_calls: DataFrame, batch_id: int) -> None:
        rule, (new_calls, batch_stats) = self.rule, self.seen.append_unseen(
            answered_calls, batch_id
        )
        durations = (
            f"{seconds:d} seconds" for seconds in (rule.window_sec, rule.slide_sec)
        )
        batch_counts = (
            new_calls.groupBy(
                "call_center", F.window(to_utc_instant("call_date"), *durations)
            )
            .agg(
                *aliased_columns(
                    drop_calls=f"count_if({IS_DROP})", answered_calls="count(*)"
                )
            )
            .withColumns(
                {
                    f"window_{bound}": to_local_time(f"window.{bound}")
                    for bound in ("start", "end")
                }
            )
            .selectExpr(
                "*", "to_date(window_start) AS log_date", f"{batch_id:d}L AS batch_id"
            )
        )
        stored_days = parse_partition_dates(self.table.folders)
        affected_days = [
            day
            for day in stored_days
            if get_overlapping_bucket_mask(batch_stats, day, day, rule.window_sec)
        ]
        over_limit = f"100 * drop_calls > {rule.limit_percent} * answered_calls"
        updated_windows = (
            batch_counts.unionByName(
                self.table.read(affected_days), allowMissingColumns=True
            )
            .groupBy(*_WINDOW_KEY_FIELDS)
            .agg(
                *sum_columns(*_WINDOW_COUNT_COLUMNS),
                *aliased_columns(batch_id="max(batch_id)"),
            )
            .filter(f"batch_id = {batch_id:d}")
            .selectExpr(
                "*", f"drop_calls >= {rule.min_drops:d} AND {over_limit} AS is_alert"
            )
        )
        self.table.append(updated_windows, batch_id=batch_id)
