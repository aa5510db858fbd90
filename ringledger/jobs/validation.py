"""Validation that splits the raw agent log into clean and quarantined events."""

from pyspark.sql import DataFrame, SparkSession

from ringledger.functions.codes import normalize_code
from ringledger.functions.expressions import aliased_columns
from ringledger.functions.times import is_sound_duration
from ringledger.operators.directory import listed_agents
from ringledger.operators.joins import salted_lookup
from ringledger.schemas import (
    AGENT_LOG,
    BIGINT,
    DURATION_COLUMNS,
    TEXT,
    conform_to_schema,
    extend_schema,
)
from ringledger.sinks.published import PublishedTable

# The failure condition of each validation rule, in the order used in ``reasons``.
RULES = {
    "bad_duration": " OR ".join(
        f"NOT {is_sound_duration(duration)}" for duration in DURATION_COLUMNS
    ),
    "missing_agent": "login IS NULL OR login = ''",
    "missing_time": "event_time IS NULL",
    "unknown_agent": "login != '' AND is_listed IS NULL",
}


def validate_events(agent_log: DataFrame, dialer_users: DataFrame) -> DataFrame:
    """Deduplicate events, adding their row count as ``copies`` and failed rules as ``reasons``."""
    events = conform_to_schema(agent_log, AGENT_LOG, "agent log").withColumn(
        "login", normalize_code("agent_id")
    )
    known_agents = listed_agents(dialer_users).withColumnRenamed("agent_id", "login")
    reason_exprs = ", ".join(
        f"IF({condition}, '{rule}', NULL)" for rule, condition in RULES.items()
    )
    return (
        salted_lookup(
            events, known_agents, ["call_center", "login"], "left", row_id="event_id"
        )
        .groupBy(
            *AGENT_LOG.names,
            *aliased_columns(reasons=f"concat_ws(',', {reason_exprs})"),
        )
        .agg(*aliased_columns(copies="count(*)"))
    )


class ValidatedLog:
    """Clean and quarantined events, written in a single pass and published atomically."""

    def __init__(self, spark: SparkSession, path: str):
        schema = extend_schema(AGENT_LOG, reasons=TEXT, copies=BIGINT, verdict=TEXT)
        self._tables = PublishedTable(spark, path, schema, partition_by=["verdict"])

    def refresh(self, agent_log: DataFrame, dialer_users: DataFrame) -> None:
        validated_events = validate_events(agent_log, dialer_users)
        labeled_events = validated_events.selectExpr(
            "*", "IF(reasons = '', 'clean', 'quarantine') AS verdict"
        )
        self._tables.publish(self._tables.stage(labeled_events), self._tables.folders)

    def clean(self) -> DataFrame:
        return self._tables.read(["clean"]).select(*AGENT_LOG.names)

    def quarantine(self) -> DataFrame:
        return self._tables.read(["quarantine"]).drop("verdict")
