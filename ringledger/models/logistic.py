"""Train, save and apply the logistic regression model used for binary predictions."""

import json
import logging
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession

from ringledger.files import SharedPath
from ringledger.frames import cached

logger = logging.getLogger(__name__)

# Keeps predicted probabilities strictly between 0 and 1, so that the log loss stays finite.
_EPSILON = 1e-6


def train(train_df: DataFrame, features: Sequence[str], path: str, slots: int) -> None:
    """Fit a model and save it to the new directory ``path``.

    Each row represents ``weight`` examples with identical features, and ``share`` is the fraction
    that are positive. String features are categorical. All features are hashed into ``slots``
    buckets, so null and unseen values need no special handling.
    """
    # One example labelled 0.5 acts as a prior, so a solution exists even for single-class data.
    prior = train_df.sparkSession.sql("SELECT 0.5D AS share, 1L AS weight")
    regression = GeneralizedLinearRegression(
        family="binomial",
        labelCol="share",
        weightCol="weight",
        regParam=1e-4,
        maxIter=10,
        tol=1e-2,
    )
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=slots
    )
    with cached(
        train_df.unionByName(prior, allowMissingColumns=True)
    ) as weighted_examples:
        Pipeline(stages=[hasher, regression]).fit(weighted_examples).save(
            f"{path}/model"
        )


def score(df: DataFrame, path: str, output_col: str) -> DataFrame:
    """Add the probability predicted by the model saved under ``path`` as ``output_col``."""
    predictions = PipelineModel.load(f"{path}/model").transform(df)
    clipped_prob = f"least(greatest(prediction, {_EPSILON}), 1 - {_EPSILON})"
    return predictions.selectExpr(*df.columns, f"{clipped_prob} AS {output_col}")


def report_metrics(spark: SparkSession, path: str, **metrics: float | None) -> None:
    """Log how well a model did, and keep that beside it as ``quality.json``."""
    logger.info("model %s: %s", path, metrics)
    SharedPath(spark, f"{path}/quality.json").create_text(json.dumps(metrics))
