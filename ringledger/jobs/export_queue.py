"""Building a queue of download URLs from manually entered export requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.functions.expressions import aliased_columns, over
from ringledger.functions.labels import reported_day
from ringledger.functions.urls import ExportPage, extract_host
from ringledger.operators.joins import lookup
from ringledger.schemas import BIGINT, DATE, TEXT, build_schema
from ringledger.sinks.published import PublishedTable

_OUTCOME_SCHEMA = build_schema(
    request_id=BIGINT, log_date=DATE, outcome=TEXT, url=TEXT, served_by=BIGINT
)


def route_requests(
    requests: DataFrame, dialer_users: DataFrame, page: ExportPage
) -> DataFrame:
    """Return each request with its ``outcome`` and the ``url`` for its date and its site's teams.

    Requests are deduplicated by URL: the first is ``queued``, and each ``duplicate`` references it
    in ``served_by``. Requests with outcome ``no_host`` or ``bad_date`` have a null URL.
    """
    teams = dialer_users.groupBy("call_center").agg(
        *aliased_columns(teams="sort_array(collect_set('user_group[]=' || user_group))")
    )
    parsed = requests.withColumns(
        {"host": extract_host("site_url"), "log_date": reported_day("run_date")}
    ).selectExpr("request_id", "struct(call_center, host, log_date) AS wish")
    # URLs are long, so build and compare them once per distinct (call_center, host, log_date).
    urls = (
        parsed.filter("wish.host IS NOT NULL AND wish.log_date IS NOT NULL")
        .groupBy("wish")
        .agg(*aliased_columns(first_id="min(request_id)"))
        .join(teams, F.expr("wish.call_center = call_center"), "left")
        .withColumn("url", page.url("wish.host", "wish.log_date", "teams"))
        .selectExpr("wish", "url", f"min(first_id) {over(['url'])} AS served_by")
    )
    outcome_expr = """CASE WHEN wish.host IS NULL THEN 'no_host'
                      WHEN wish.log_date IS NULL THEN 'bad_date'
                      WHEN request_id = served_by THEN 'queued'
                      ELSE 'duplicate' END AS outcome"""
    return lookup(parsed, urls, ["wish"], "left").selectExpr(
        "request_id", "wish.log_date", outcome_expr, "url", "served_by"
    )


class ExportQueue:
    """The download queue and the quarantine, as partitions of one atomically updated table."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = PublishedTable(
            spark, path, _OUTCOME_SCHEMA, partition_by=("outcome",)
        )

    def refresh(
        self, requests: DataFrame, dialer_users: DataFrame, page: ExportPage
    ) -> None:
        """Overwrite the table with the outcomes of these requests."""
        self._table.replace(route_requests(requests, dialer_users, page))

    def read(self) -> DataFrame:
        return self._table.read()

    def queue(self) -> DataFrame:
        """Return the queued requests, one per distinct URL."""
        return self._table.read(["queued"]).select("url", "log_date", "request_id")

    def quarantine(self) -> DataFrame:
        """Return the invalid requests with their rejection reason."""
        return self._table.read(["no_host", "bad_date"]).select("request_id", "outcome")
