"""Agent identity resolution: logins get reassigned, and one person can use several logins."""

from pyspark.sql import DataFrame, SparkSession

from ringledger.files import materialize
from ringledger.functions.expressions import aliased_columns, over
from ringledger.operators.components import component_roots
from ringledger.operators.directory import AGENT_KEYS
from ringledger.operators.history import filter_attributed_rows, get_latest_records
from ringledger.operators.joins import lookup
from ringledger.sources.tables import read_table


def agent_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of the name associated with each login.

    Each version is valid from ``valid_from`` until the next version starts. ``valid_to`` is null
    for the current version.
    """
    date_window = over(AGENT_KEYS, "log_date")
    version_window = over(AGENT_KEYS, "version_no")
    return (
        get_latest_records(read_table(spark, data_dir, "report_history"))
        .selectExpr(
            "*",
            f"NOT struct(full_name) <=> lag(struct(full_name)) {date_window} AS is_change",
        )
        .selectExpr("*", f"int(count_if(is_change) {date_window}) AS version_no")
        .groupBy(*AGENT_KEYS, "version_no", "full_name")
        .agg(*aliased_columns(valid_from="min(log_date)", report_days="count(*)"))
        .selectExpr(
            "* EXCEPT (report_days)",
            f"lead(valid_from) {version_window} AS valid_to",
            "report_days",
        )
    )


def linked_agent_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group logins into connected components linked by shared names, within and across sites."""
    login_names = filter_attributed_rows(
        read_table(spark, data_dir, "report_history")
    ).selectExpr(
        "struct(call_center, agent_id) AS node",
        "nullif(upper(trim(full_name)), '') AS name",
    )
    login_names = materialize(login_names.distinct(), "names")
    # Linking each login to the smallest one sharing its name gives the same components as all pairs.
    min_nodes = login_names.groupBy("name").agg(
        *aliased_columns(first_node="min(node)")
    )
    roots = component_roots(
        lookup(login_names, min_nodes, ["name"]), "node", "first_node"
    )
    members = (
        login_names.selectExpr("node", "node AS root")
        .unionByName(roots)
        .groupBy("node")
        .agg(*aliased_columns(root="min(root)"))
    )
    clusters = members.groupBy("root").agg(
        *aliased_columns(
            cluster_logins="count(*)", cluster_sites="count(DISTINCT node.call_center)"
        )
    )
    return lookup(members, clusters, ["root"]).selectExpr(
        "node.*",
        "root.call_center AS root_call_center",
        "root.agent_id AS root_agent_id",
        "cluster_logins",
        "cluster_sites",
    )
