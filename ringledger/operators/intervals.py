"""Operators on time spans defined by the ``start_at`` and ``end_at`` columns.

They avoid pairwise row comparisons and never sort a whole site or agent in one task: time is
bucketed into blocks, and rows are pre-aggregated within each block.
"""

import math
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.files import SharedPath, materialize
from ringledger.functions.expressions import aliased_columns, over, sum_columns
from ringledger.functions.times import slot_start, time_slot
from ringledger.operators.joins import broadcast_if_small, lookup

# Gives at most 288 blocks per group and day. Affects work distribution only, not results.
BLOCK_SEC = 300

# Target bytes of span input files per sort task. Does not affect results.
TASK_BYTES = 8 * 2**20


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap_sec: int, total_cols: Sequence[str]
) -> DataFrame:
    """Merge spans in each group that overlap or are at most ``gap_sec`` apart.

    The ``total_cols`` are summed. The output has the same shape as the input, so it can be merged
    again with late-arriving spans.
    """
    if gap_sec < 1:
        raise ValueError("the gap must be at least one second")
    merge_aggs = [
        *aliased_columns(start_at="min(start_at)", end_at="max(end_at)"),
        *sum_columns(*total_cols),
    ]
    # Spans that start in the same gap_sec slot always merge, so pre-aggregating them limits the
    # window below to one row per slot.
    slot_spans = spans.groupBy(*keys, time_slot("start_at", gap_sec)).agg(*merge_aggs)
    merge_cutoff = f"{_max_preceding_end(keys)} + INTERVAL {gap_sec:d} SECONDS"
    return (
        slot_spans.selectExpr("*", f"start_at > {merge_cutoff} AS _after_gap")
        .selectExpr("*", f"count_if(_after_gap) {over(keys, 'start_at')} AS _run")
        .groupBy(*keys, "_run")
        .agg(*merge_aggs)
        .drop("_run")
    )


def covered_seconds(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``covered_sec`` per group: the whole seconds covered by at least one span."""
    block_keys = [*keys, "block"]
    clipped_start = F.greatest("start_at", slot_start("block", BLOCK_SEC))
    clipped_end = F.least("end_at", slot_start("block + 1", BLOCK_SEC))
    added_duration = (
        f"end_at - least(greatest(start_at, {_max_preceding_end(block_keys)}), end_at)"
    )
    return (
        _explode_into_blocks(spans)
        .groupBy(*block_keys, clipped_start.alias("start_at"))
        .agg(F.max(clipped_end).alias("end_at"))
        .selectExpr(*keys, f"{added_duration} AS added")
        .groupBy(*keys)
        .agg(*aliased_columns(covered_sec="sum(added) DIV INTERVAL 1 SECOND"))
    )


def daily_peaks(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``starts`` per group and ``log_date``, with the ``peak`` concurrency at any of them.

    ``peak_at`` is the first start time that reaches the peak. Span ends are exclusive.
    """
    # Spans that start in the same block share most of their timestamps. Colocating them keeps each
    # task's aggregation state small, and Spark can still split a skewed block across tasks.
    deltas = (
        spans.select(
            *keys, "start_at", "end_at", time_slot("start_at", BLOCK_SEC).alias("block")
        )
        .hint("rebalance", *keys, "block")
        .selectExpr(*keys, "stack(2, start_at, 1, end_at, -1) AS (moment, step)")
        .groupBy(*keys, "moment")
        .agg(*aliased_columns(change="sum(step)", starts="count_if(step > 0)"))
        .withColumn("block", time_slot("moment", BLOCK_SEC))
        .selectExpr("*", f"sum(change) {over([*keys, 'block'], 'moment')} AS rise")
    )
    # The time of a block's peak does not depend on the concurrency at the start of the block.
    block_peaks = deltas.groupBy("block", *reversed(keys)).agg(
        *sum_columns("change", "starts"),
        *aliased_columns(
            top="min(IF(starts > 0, struct(-rise AS depth, moment), NULL))"
        ),
    )
    initial_concurrency = f"sum(change) {over(keys, 'block')} - change"
    return (
        block_peaks.selectExpr(
            *keys, "starts", "top.moment", f"{initial_concurrency} - top.depth AS level"
        )
        .filter("starts > 0")
        .groupBy(*keys, *aliased_columns(log_date="to_date(moment)"))
        .agg(
            *sum_columns("starts"),
            *aliased_columns(
                peak="max(level)", peak_at="min_by(moment, struct(-level, moment))"
            ),
        )
    )


def with_open_members(
    probes: DataFrame,
    time_col: str,
    spans: DataFrame,
    keys: Sequence[str],
    member: str,
    tag: str,
) -> DataFrame:
    """For each probe row, count the distinct members of its group with a span open at ``time_col``.

    ``open_members`` counts all of them, and ``open_with_tag`` counts those whose open span has the
    same non-null ``tag`` as the probe. Spans are half-open intervals: ``[start_at, end_at)``.
    """
    block_keys = [*keys, "block"]
    # Deduplicate the probes so that each combination of keys, tag and time is evaluated once.
    probe_key = F.struct(*keys, tag, time_col).alias("question")
    distinct_probes = probes.select(*keys, tag, time_col).distinct()
    probe_events = distinct_probes.withColumn(
        "block", time_slot(time_col, BLOCK_SEC)
    ).selectExpr(
        "*", f"{time_col} AS moment", "0 AS step", "0 AS tag_step", "true AS is_probe"
    )
    # Use each block's probe time range to filter out irrelevant spans before the shuffle.
    probe_bounds = probe_events.groupBy(*block_keys).agg(
        *aliased_columns(earliest="min(moment)", latest="max(moment)")
    )
    candidate_spans = (
        _explode_into_blocks(spans)
        .join(broadcast_if_small(materialize(probe_bounds, "probes")), block_keys)
        .filter("start_at <= latest AND earliest < end_at")
        .groupBy(*block_keys, member, tag, "start_at")
        .agg(*aliased_columns(end_at="max(end_at)"))
    )

    # Trim overlap with a member's earlier spans, so the open span count equals the member count.
    def build_trimmed_start(*group_keys: str) -> str:
        return f"least(greatest(start_at, {_max_preceding_end([*group_keys, *block_keys])}), end_at)"

    endpoints = "stack(3, opens, 1, 0, opens_tag, 0, 1, end_at, -1, -1) AS (moment, step, tag_step)"
    num_partitions = _sort_partition_count(spans)
    deltas = (
        candidate_spans.repartition(num_partitions, member, *block_keys)
        .selectExpr("*", f"{build_trimmed_start(member)} AS opens")
        .selectExpr("*", f"{build_trimmed_start(tag, member)} AS opens_tag")
        .selectExpr(*block_keys, tag, endpoints)
        .groupBy(*block_keys, tag, "moment")
        .agg(*sum_columns("step", "tag_step"))
    )
    running_counts = aliased_columns(
        open_members=f"sum(step) {over(block_keys, 'moment')}",
        open_with_tag=f"IF({tag} IS NULL, 0, sum(tag_step) {over([tag, *block_keys], 'moment')})",
    )
    probe_results = (
        probe_events.unionByName(deltas, allowMissingColumns=True)
        .repartition(num_partitions, *block_keys)
        .select(probe_key, "is_probe", *running_counts)
        .filter("is_probe")
    )
    return lookup(probes.select("*", probe_key), probe_results, ["question"]).drop(
        "question", "is_probe"
    )


def _sort_partition_count(spans: DataFrame) -> int:
    """Derive a partition count from input file size, or use the session setting without files.

    By default, Spark sizes tasks by compressed bytes, regardless of how often the rows are sorted.
    """
    spark = spans.sparkSession
    if not (files := spans.inputFiles()):
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    input_bytes = sum(SharedPath(spark, unquote(uri)).size() for uri in files)
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(input_bytes / TASK_BYTES)
    )


def _explode_into_blocks(spans: DataFrame) -> DataFrame:
    """Emit one row per span and ``block`` it touches, so blocks can be processed independently."""
    block_ids = F.sequence(
        time_slot("start_at", BLOCK_SEC), time_slot("end_at", BLOCK_SEC)
    )
    return spans.filter("start_at < end_at").withColumn("block", F.explode(block_ids))


def _max_preceding_end(keys: Sequence[str]) -> str:
    preceding_window = over(
        keys, "start_at", "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    return f"max(end_at) {preceding_window}"
