"""Segment agents by their mean talk, wait and pause durations."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from ringledger.files import materialize
from ringledger.frames import from_records
from ringledger.functions.expressions import aliased_columns
from ringledger.functions.times import is_sound_duration
from ringledger.operators.directory import AGENT_KEYS, normalize_agent_rows
from ringledger.operators.logs import distinct_events
from ringledger.schemas import INT, extend_schema
from ringledger.sources.tables import read_table

_DURATION_COLUMNS = ("talk_sec", "wait_sec", "pause_sec")
_MEAN_DURATIONS = {f"mean_{column}": f"avg({column})" for column in _DURATION_COLUMNS}


def agent_profiles(agent_log: DataFrame, min_events: int) -> DataFrame:
    """Return mean durations for agents with at least ``min_events`` events where all three are valid."""
    valid_events = normalize_agent_rows(agent_log).filter(
        " AND ".join(map(is_sound_duration, _DURATION_COLUMNS))
    )
    return (
        distinct_events(valid_events, "agent_id", *_DURATION_COLUMNS)
        .groupBy(*AGENT_KEYS)
        .agg(*aliased_columns(event_count="count(*)", **_MEAN_DURATIONS))
        .filter(f"event_count >= {min_events:d}")
    )


def agent_segments(
    spark: SparkSession,
    data_dir: str,
    num_segments: int = 4,
    min_events: int = 20,
    seed: int = 42,
) -> DataFrame:
    """Cluster agents across all sites using k-means on their standardized mean durations."""
    agent_log = read_table(spark, data_dir, "agent_log")
    profiles = materialize(agent_profiles(agent_log, min_events), "profiles")
    distinct_means = profiles.select(*_MEAN_DURATIONS).distinct()
    if len(points := distinct_means.take(num_segments + 1)) <= num_segments:
        # K-means needs more points than segments. With too few, give each point its own segment.
        records = [
            {**point.asDict(), "segment": i} for i, point in enumerate(sorted(points))
        ]
        assignments = from_records(
            spark, records, extend_schema(distinct_means.schema, segment=INT)
        )
        return profiles.join(assignments, list(_MEAN_DURATIONS)).select(
            *profiles.columns, "segment"
        )
    assembled = VectorAssembler(
        inputCols=list(_MEAN_DURATIONS), outputCol="means"
    ).transform(profiles)
    scaler = StandardScaler(inputCol="means", outputCol="features", withMean=True)
    standardized = scaler.fit(assembled).transform(assembled)
    kmeans = KMeans(
        k=num_segments, predictionCol="segment", seed=seed, maxIter=50, tol=1e-3
    )
    return (
        kmeans.fit(standardized)
        .transform(standardized)
        .select(*profiles.columns, "segment")
    )
