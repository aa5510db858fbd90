"""Check that the manually maintained registry covers every site with dialer activity."""

from pyspark.sql import DataFrame, SparkSession

from ringledger.functions.expressions import aliased_columns
from ringledger.operators.sites import active_rows
from ringledger.sources.tables import read_combined_logs, read_table

_COVERAGE_STATUS_EXPR = """CASE WHEN listings = 0 THEN 'unlisted'
                   WHEN active_listings = 0 THEN 'switched_off'
                   WHEN log_rows = 0 THEN 'no_data'
                   WHEN active_listings > 1 THEN 'loaded_twice'
                   ELSE 'ok' END"""


def registry_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the nightly job skips, double-loads or finds no data for each known site.

    ``pending_rows`` counts the site's log rows dated after ``last_reported``. For an unlisted site,
    ``listed_as`` is a registry name that matches when case and surrounding spaces are ignored.
    """
    registry = read_table(spark, data_dir, "site_registry")
    history = read_table(spark, data_dir, "report_history")
    log_counts = (
        read_combined_logs(spark, data_dir)
        .groupBy("call_center", "log_date")
        .count()
        .groupBy("call_center")
        .agg(
            *aliased_columns(
                log_rows="sum(count)", days="collect_list(struct(log_date, count))"
            )
        )
    )
    sites = log_counts
    for source_df, agg_columns in (
        (registry, aliased_columns(listings="count(*)")),
        (active_rows(registry), aliased_columns(active_listings="count(*)")),
        (history, aliased_columns(last_reported="max(log_date)")),
    ):
        sites = sites.join(
            source_df.groupBy("call_center").agg(*agg_columns), "call_center", "full"
        )
    normalized_name = aliased_columns(loose_name="upper(trim(call_center))")
    registry_names = registry.groupBy(*normalized_name).agg(
        *aliased_columns(spelling="min(call_center)")
    )
    is_pending = "coalesce(day.log_date > last_reported, day.log_date IS NOT NULL)"
    pending_rows_expr = (
        f"aggregate(days, 0L, (total, day) -> total + IF({is_pending}, day.count, 0))"
    )
    return (
        sites.filter("call_center IS NOT NULL")
        .fillna(0)
        .select("*", *normalized_name)
        .join(registry_names, "loose_name", "left")
        .selectExpr(
            "call_center",
            "listings",
            "active_listings",
            "log_rows",
            "last_reported",
            f"coalesce({pending_rows_expr}, 0) AS pending_rows",
            f"{_COVERAGE_STATUS_EXPR} AS verdict",
            "IF(listings = 0, spelling, NULL) AS listed_as",
        )
    )
