"""Per-site status code flags, and lookups that apply them to log rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.functions.codes import normalize_code, is_yes
from ringledger.functions.expressions import aliased_columns
from ringledger.operators.joins import broadcast_if_small

STATUS_KEYS = ["call_center", "status"]


def status_listings(
    system_statuses: DataFrame, campaign_statuses: DataFrame | None = None
) -> DataFrame:
    """Union both status tables, normalize codes and add ``in_system``, ``says_human``, ``says_sale``.

    Only the system table can mark a status as human-answered.
    """
    statuses = system_statuses.withColumns(
        {"in_system": F.lit(True), "says_human": is_yes("human_answered")}
    )
    if campaign_statuses is not None:
        campaign_rows = campaign_statuses.selectExpr(
            "*", "false AS in_system", "false AS says_human"
        )
        statuses = statuses.unionByName(campaign_rows, allowMissingColumns=True)
    return statuses.filter("status IS NOT NULL").withColumns(
        {"status": normalize_code("status"), "says_sale": is_yes("sale")}
    )


def flags_by_status(
    system_statuses: DataFrame, campaign_statuses: DataFrame | None = None
) -> DataFrame:
    """Return one row per site and code. A flag set on any of a code's rows applies site-wide."""
    status_tables = [
        df for df in (system_statuses, campaign_statuses) if df is not None
    ]
    flags = aliased_columns(
        is_human="bool_or(says_human)",
        is_sale="bool_or(says_sale)",
        is_system_sale="bool_or(says_sale AND in_system)",
        is_campaign_sale="bool_or(says_sale AND NOT in_system)",
    )
    return broadcast_if_small(
        status_listings(*status_tables).groupBy(*STATUS_KEYS).agg(*flags),
        *status_tables
    )


def with_flags(log: DataFrame, flags: DataFrame) -> DataFrame:
    """Normalize the status and join its flags. Unknown codes are neither human-answered nor sales."""
    return (
        log.withColumn("status", normalize_code("status"))
        .join(flags, STATUS_KEYS, "left")
        .fillna(False, ["is_human", "is_sale"])
    )


def filter_by_flag(log: DataFrame, flags: DataFrame, flag: str) -> DataFrame:
    """Normalize the status and keep rows whose status has the given flag, such as ``is_sale``."""
    return log.withColumn("status", normalize_code("status")).join(
        flags.filter(flag), STATUS_KEYS, "left_semi"
    )


def filter_by_status(log: DataFrame, code: str) -> DataFrame:
    """Keep rows whose status matches ``code`` after normalization."""
    return log.filter(normalize_code("status") == normalize_code(F.lit(code)))
