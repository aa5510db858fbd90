"""A live wallboard showing each agent's latest status and their totals for that day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ringledger.functions.expressions import aliased_columns, sum_columns
from ringledger.operators.directory import AGENT_KEYS, normalize_agent_rows
from ringledger.operators.statuses import with_flags
from ringledger.schemas import BIGINT, TEXT, TIMESTAMP_NTZ, build_schema
from ringledger.sinks.published import PublishedTable
from ringledger.streaming.runner import run_batches

_WALLBOARD_SCHEMA = build_schema(
    call_center=TEXT,
    agent_id=TEXT,
    last_event_at=TIMESTAMP_NTZ,
    last_event_id=BIGINT,
    last_status=TEXT,
    day_events=BIGINT,
    day_booked=BIGINT,
)


def merge_agent_states(states: DataFrame) -> DataFrame:
    """Return one row per agent with their latest event and the totals for that day.

    The merge is commutative and associative, so a late row never overwrites a newer one.
    """
    daily_states = states.groupBy(
        *AGENT_KEYS, *aliased_columns(day="to_date(last_event_at)")
    ).agg(
        *aliased_columns(
            latest="max(struct(last_event_at, last_event_id, last_status))"
        ),
        *sum_columns("day_events", "day_booked"),
    )
    return (
        daily_states.groupBy(*AGENT_KEYS)
        .agg(
            *aliased_columns(line="max_by(struct(latest, day_events, day_booked), day)")
        )
        .select(*AGENT_KEYS, "line.latest.*", "line.day_events", "line.day_booked")
    )


class Wallboard:
    """Maintain the wallboard table, the job's only state, which is bounded at one row per agent."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = PublishedTable(spark, path, _WALLBOARD_SCHEMA, partition_by=())
        self.tables = [self.table]

    def start(
        self, agent_log: DataFrame, flags: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        events = with_flags(
            normalize_agent_rows(agent_log.filter("event_time IS NOT NULL")), flags
        )
        updates = events.select(
            *AGENT_KEYS,
            *aliased_columns(
                last_event_at="event_time",
                last_event_id="event_id",
                last_status="status",
                day_events="1L",
                day_booked="bigint(is_sale)",
            ),
        )
        return run_batches(updates, self.tables, self._store, every)

    def read(self) -> DataFrame:
        return self.table.read().drop("last_event_id")

    def _store(self, updates: DataFrame, batch_id: int) -> None:
        merged_states = merge_agent_states(self.table.read().unionByName(updates))
        self.table.publish(
            self.table.stage(merged_states), self.table.folders, batch_id=batch_id
        )
