"""Predict the probability that a call is answered by a human."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ringledger.files import materialize, create_scratch_dir
from ringledger.functions.expressions import aliased_columns
from ringledger.models import logistic
from ringledger.operators.joins import lookup
from ringledger.operators.logs import CALL_KEYS, LEAD_KEYS, distinct_calls
from ringledger.operators.ordering import with_preceding_aggregates
from ringledger.operators.statuses import with_flags
from ringledger.periods import CALLS_SCORED_FROM
from ringledger.sources.tables import read_system_flags, read_table

FEATURES = ("call_center", "campaign_id", "hour", "lead_record")


def call_features(call_log: DataFrame, flags: DataFrame) -> DataFrame:
    """Build point-in-time features and the ``is_human`` label for each call that has a date.

    ``lead_record`` is a category like ``1 of 3``: the lead's human answers out of its prior attempts.
    """
    dated_calls = call_log.filter("call_date IS NOT NULL")
    deduplicated = distinct_calls(
        dated_calls, "lead_id", "campaign_id", "call_date", "status"
    )
    calls = with_flags(deduplicated, flags)
    calls_with_lead = with_preceding_aggregates(
        calls.filter("lead_id IS NOT NULL"),
        LEAD_KEYS,
        "call_date",
        attempts=("sum", "1"),
        contacts=("sum", "int(is_human)"),
    ).selectExpr(
        "*", "least(contacts, 4) || ' of ' || least(attempts, 8) AS lead_record"
    )
    calls_without_lead = calls.filter("lead_id IS NULL")
    return (
        calls_with_lead.unionByName(calls_without_lead, allowMissingColumns=True)
        .selectExpr("*", "string(hour(call_date)) AS hour")
        .select("call_id", "call_date", "is_human", *FEATURES)
    )


def human_answer_model(
    spark: SparkSession,
    data_dir: str,
    scored_from: date = CALLS_SCORED_FROM,
    path: str | None = None,
) -> DataFrame:
    """Train a human-answer model on the calls before ``scored_from`` and score the remaining calls.

    The model is saved to the new directory ``path``, along with its log loss and that of a baseline
    that always predicts the human answer rate of the training set.
    """
    path = path or create_scratch_dir(spark, "model")
    features = call_features(
        read_table(spark, data_dir, "call_log"), read_system_flags(spark, data_dir)
    )
    calls = materialize(
        features.selectExpr(
            *CALL_KEYS,
            "is_human",
            f"struct({', '.join(FEATURES)}) AS kind",
            f"call_date >= TIMESTAMP_NTZ '{scored_from}' AS is_scored",
        ),
        "features",
    )
    # All features are categorical, so the model needs only one weighted row per feature combination.
    aggregated = calls.groupBy("kind", "is_scored").agg(
        *aliased_columns(share="avg(double(is_human))", weight="count(*)")
    )
    examples = materialize(aggregated, "cases").select("*", "kind.*")
    logistic.train(examples.filter("NOT is_scored"), FEATURES, path, slots=512)
    scored = logistic.score(examples.filter("is_scored"), path, "probability")

    baseline = (
        examples.filter("NOT is_scored")
        .selectExpr("sum(weight * share) / sum(weight)")
        .scalar()
    )
    losses = scored.withColumn("baseline", baseline).agg(
        *aliased_columns(
            log_loss=_log_loss("probability"), baseline_log_loss=_log_loss("baseline")
        )
    )
    logistic.report_metrics(spark, path, **losses.first().asDict())
    probabilities = scored.select("kind", "probability")
    return lookup(calls.filter("is_scored"), probabilities, ["kind"]).drop(
        "kind", "is_scored"
    )


def _log_loss(prob_col: str) -> str:
    return f"-sum(weight * (share * ln({prob_col}) + (1 - share) * ln(1 - {prob_col}))) / sum(weight)"
