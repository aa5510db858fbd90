"""Predict agent attrition."""

from datetime import date, timedelta

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession

from ringledger.files import materialize, create_scratch_dir
from ringledger.functions.expressions import aliased_columns
from ringledger.models import logistic
from ringledger.operators.directory import AGENT_KEYS
from ringledger.operators.history import get_latest_records
from ringledger.operators.joins import lookup
from ringledger.periods import AGENTS_SCORED_AT
from ringledger.sources.tables import read_table

# An agent is active if they have a record within this many days before a cutoff date, and has left
# if they have none in the same number of days starting on that date.
SPAN_DAYS = 14

FEATURES = (
    "attendance",
    "last_week_attendance",
    "idleness",
    "workload",
    "workload_trend",
)


def agent_features(history: DataFrame, last_cutoff: date) -> DataFrame:
    """Build features and a ``has_left`` label per active agent and weekly cutoff up to ``last_cutoff``.

    Attendance and idleness are relative to the days on which the agent's site reported any data, so
    that a site outage is not mistaken for attrition. Sites with no records in the days after a
    cutoff have no labels and are excluded.
    """
    weeks_back = f"int(floor(datediff(DATE '{last_cutoff}', log_date) / 7))"
    span_weeks = SPAN_DAYS // 7
    agent_days = (
        get_latest_records(history)
        .selectExpr(
            "*",
            f"explode(sequence({weeks_back} - {span_weeks}, {weeks_back} + {span_weeks})) AS n",
        )
        .selectExpr(
            "*",
            f"DATE '{last_cutoff}' - 7 * n AS cut",
            "datediff(cut, log_date) AS age",
        )
        .filter(f"n >= 0 AND age BETWEEN {1 - SPAN_DAYS} AND {SPAN_DAYS}")
        .selectExpr(*AGENT_KEYS, "cut", "age", "log1p(total_calls) AS load")
    )
    attendance_aggs = {
        "recent_days": "count_if(age > 0)",
        "last_week_days": "count_if(age BETWEEN 1 AND 7)",
        "last_seen": "min(IF(age > 0, age, NULL))",
        "later_days": "count_if(age <= 0)",
    }
    agent_stats = agent_days.groupBy(*AGENT_KEYS, "cut").agg(
        *aliased_columns(
            **attendance_aggs,
            workload="avg(IF(age > 0, load, NULL))",
            last_workload="avg(IF(age BETWEEN 1 AND 7, load, NULL))",
        )
    )
    site_stats = (
        agent_days.select("call_center", "cut", "age")
        .distinct()
        .groupBy("call_center", "cut")
        .agg(
            *aliased_columns(
                **{f"site_{name}": expr for name, expr in attendance_aggs.items()}
            )
        )
    )
    return (
        lookup(agent_stats, site_stats, ["call_center", "cut"])
        .filter("recent_days > 0 AND site_later_days > 0")
        .selectExpr(
            *AGENT_KEYS,
            "cut",
            "recent_days",
            "later_days = 0 AS has_left",
            "recent_days / site_recent_days AS attendance",
            "try_divide(last_week_days, site_last_week_days) AS last_week_attendance",
            "(last_seen - site_last_seen) / 7 AS idleness",
            "workload",
            "last_workload - workload AS workload_trend",
        )
    )


def agent_attrition_model(
    spark: SparkSession,
    data_dir: str,
    scored_at: date = AGENTS_SCORED_AT,
    path: str | None = None,
) -> DataFrame:
    """Train an attrition model on the daily report history and score the active agents.

    Training uses only cutoff dates whose outcome was known by ``scored_at``. The model is saved to
    the new directory ``path``, along with its ROC AUC on the scored agents.
    """
    path = path or create_scratch_dir(spark, "model")
    history = read_table(spark, data_dir, "report_history")
    examples = materialize(agent_features(history, scored_at), "features")
    labelled = examples.filter(f"cut <= DATE '{scored_at - timedelta(days=SPAN_DAYS)}'")
    train_df = labelled.selectExpr(
        *FEATURES, "double(has_left) AS share", "1L AS weight"
    )
    logistic.train(train_df, FEATURES, path, slots=128)
    scored = logistic.score(examples.filter(f"cut = DATE '{scored_at}'"), path, "risk")
    logistic.report_metrics(spark, path, area_under_roc=_area_under_roc(scored))
    return scored.select(*AGENT_KEYS, "recent_days", "has_left", "risk")


def _area_under_roc(scored: DataFrame) -> float | None:
    """Return the ROC AUC, or None if either class is missing."""
    if scored.select("has_left").distinct().count() < 2:
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0)
    return evaluator.evaluate(scored.selectExpr("risk", "double(has_left) AS label"))
