"""Operators for the central history table, in which reruns have duplicated some agent-days."""

from pyspark.sql import DataFrame

from ringledger.functions.codes import normalize_code
from ringledger.functions.expressions import aliased_columns
from ringledger.operators.directory import AGENT_DAY_KEYS, normalize_agent_rows
from ringledger.operators.joins import lookup
from ringledger.schemas import METRIC_COLUMNS, REPORT, REPORT_HISTORY


def filter_attributed_rows(history: DataFrame) -> DataFrame:
    """Keep rows with a non-null site and agent, and normalize the login."""
    return normalize_agent_rows(history.filter("call_center IS NOT NULL"))


def get_latest_records(history: DataFrame) -> DataFrame:
    """Return the most recently loaded record for each site, agent and day.

    Each agent has at most one row per day, so per-agent windows stay small. Each column is
    aggregated separately, which lets Spark prune those that the caller does not use.
    """
    latest = {
        column: f"max_by({column}, id)" for column in ("full_name", *METRIC_COLUMNS)
    }
    return (
        filter_attributed_rows(history)
        .groupBy(*AGENT_DAY_KEYS)
        .agg(*aliased_columns(**latest))
    )


def deduplicate_history(history: DataFrame) -> DataFrame:
    """Keep the latest row per site, day, agent and name; add ``copies`` and ``figures_differ``."""
    metrics = f"struct({', '.join(METRIC_COLUMNS)})"
    return (
        history.groupBy(
            "call_center", "log_date", "full_name", normalize_code("agent_id")
        )
        .agg(
            *aliased_columns(
                newest=f"max_by(struct(id, agent_id, {', '.join(METRIC_COLUMNS)}), id)",
                copies="count(*)",
                figures_differ=f"min({metrics}) != max({metrics})",
            )
        )
        .select(
            "call_center",
            "log_date",
            "full_name",
            "newest.*",
            "copies",
            "figures_differ",
        )
        .select(*REPORT_HISTORY.names, "copies", "figures_differ")
    )


def upsert_history(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates``, which has one report row per site, agent and day, into ``history``.

    ``merge_action`` is ``updated``, ``kept`` or ``inserted``; inserted rows have no id yet. A left
    join and an anti join replace a full outer join, whose skewed partitions Spark cannot split.
    """
    join_keys = ["call_center", "log_date", "login"]
    report_struct = f"struct({', '.join(REPORT.names)})"
    target = history.withColumn("login", normalize_code("agent_id")).selectExpr(
        *join_keys, "id", f"{report_struct} AS old"
    )
    source = updates.withColumn("login", normalize_code("agent_id")).selectExpr(
        *join_keys, f"{report_struct} AS new"
    )
    merged = lookup(target, source, join_keys, "left").selectExpr(
        "id",
        "coalesce(new, old) AS report",
        "IF(new IS NULL, 'kept', 'updated') AS merge_action",
    )
    inserted = source.join(
        target.select(*join_keys).distinct(), join_keys, "left_anti"
    ).selectExpr("NULL AS id", "new AS report", "'inserted' AS merge_action")
    return merged.unionByName(inserted).select("id", "report.*", "merge_action")
