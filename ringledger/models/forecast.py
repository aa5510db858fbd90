"""Forecast each site's daily call volume for the coming week."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.files import materialize
from ringledger.functions.expressions import aliased_columns, over
from ringledger.operators.grids import fill_missing_steps
from ringledger.operators.logs import distinct_calls
from ringledger.periods import CALLS_SCORED_FROM
from ringledger.sources.tables import read_table

# Weight of the weekly seasonality pooled across all sites, in weeks of a site's own data.
_POOLING_WEEKS = 4


def site_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = CALLS_SCORED_FROM,
    days: int = 7,
) -> DataFrame:
    """Return forecast and actual daily call volumes per site, starting on ``first_day``.

    The baseline is the site's mean over all earlier days. The forecast is its mean for that weekday,
    shrunk towards the weekly seasonality of all sites, since a few weeks of one site's data are noisy.
    """
    calls = read_table(spark, data_dir, "call_log").filter("call_date IS NOT NULL")
    daily_calls = materialize(
        distinct_calls(
            calls.selectExpr("*", "to_date(call_date) AS log_date"), "log_date"
        )
        .groupBy("call_center", "log_date")
        .agg(*aliased_columns(calls="count(*)")),
        "volumes",
    )
    start = F.least(daily_calls.selectExpr("min(log_date)").scalar(), F.lit(first_day))
    calendar = F.sequence(start, F.lit(first_day + timedelta(days=days - 1)))
    series = fill_missing_steps(
        daily_calls, ["call_center"], "log_date", calendar, ["calls"]
    ).selectExpr(
        "*",
        "weekday(log_date) AS weekday",
        f"IF(log_date < DATE '{first_day}', calls, NULL) AS known",
    )
    # The data is aggregated to one row per site and day, so the window partitions are small.
    site_window = over(["call_center", "weekday"])
    pooled_window = over(["weekday"])
    seasonality = (
        f"try_divide(avg(known) {pooled_window}, avg(baseline) {pooled_window})"
    )
    forecast = (
        f"(coalesce(sum(known) {site_window}, 0) + {_POOLING_WEEKS} * baseline * coalesce({seasonality}, 1))"
        f" / (count(known) {site_window} + {_POOLING_WEEKS})"
    )
    return (
        series.selectExpr("*", f"avg(known) {over(['call_center'])} AS baseline")
        .filter("baseline > 0")
        .selectExpr(
            "call_center",
            "log_date",
            "calls AS actual_calls",
            "baseline AS baseline_calls",
            f"{forecast} AS forecast_calls",
        )
        .filter(f"log_date >= DATE '{first_day}'")
    )
