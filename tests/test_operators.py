"""Test generic operators against brute-force results, using rows near block boundaries."""

import math
import random
import statistics
from collections import Counter
from datetime import datetime, timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from ringledger.frames import from_records
from ringledger.operators import histograms, intervals, ordering
from ringledger.operators.components import component_roots
from ringledger.schemas import BIGINT, TEXT, TIMESTAMP_NTZ, build_schema
from tests.comparison import assert_same_rows

SCHEMA = build_schema(
    key=TEXT, id=BIGINT, start_at=TIMESTAMP_NTZ, end_at=TIMESTAMP_NTZ, value=BIGINT
)


@pytest.fixture(scope="module")
def records():
    rng = random.Random(3)
    rows = []
    for row_id in range(300):
        offset = rng.randint(-40, 40) * intervals.BLOCK_SEC + rng.choice(
            [0, 0, 1e-6, -1, 90]
        )
        start = datetime(2024, 1, 15) + timedelta(seconds=offset)
        end = start + timedelta(seconds=rng.choice([0, 1, 1, 210, 300, 1500]))
        key = rng.choice("aaaabbc")
        value = rng.choice([None, *range(-2, 9)])
        rows.append(dict(zip(SCHEMA.names, (key, row_id, start, end, value))))
    return rows


@pytest.fixture(scope="module")
def rows(spark, records):
    return from_records(spark, records, SCHEMA)


def group(records, key):
    return sorted(
        (r for r in records if r["key"] == key), key=lambda r: (r["start_at"], r["id"])
    )


def values(records):
    return sorted(r["value"] for r in records if r["value"] is not None)


def test_preceding_aggregates_exclude_ties(rows, records):
    actual = ordering.with_preceding_aggregates(
        rows, ["key"], "start_at", total=("sum", "value"), top=("max", "value")
    ).collect()
    assert len(actual) == len(records)
    for row in actual:
        preceding = values(
            r for r in group(records, row.key) if r["start_at"] < row.start_at
        )
        assert (row.total, row.top) == (sum(preceding), max(preceding, default=None))


def test_following_aggregates_support_forward_as_of_match(rows, records):
    actual_df = ordering.with_following_aggregates(
        rows, ["key"], "start_at", match=("min", "struct(start_at, id)")
    )
    for row in actual_df.collect():
        following_ids = [
            r["id"] for r in group(records, row.key) if r["start_at"] > row.start_at
        ]
        assert (row.match and row.match.id) == next(iter(following_ids), None)


def test_next_value(rows, records):
    expected = []
    for key in "abc":
        ordered = group(records, key)
        expected += zip(
            [r["id"] for r in ordered], [*(r["value"] for r in ordered[1:]), None]
        )
    actual_df = ordering.with_next(rows, ["key"], "start_at", "id", "value")
    assert_same_rows(actual_df.select("id", "next_value").collect(), expected)


def test_group_with_tied_timestamps_is_spread_across_partitions(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    size = 20_000
    tied_df = spark.range(size).selectExpr(
        "'a' AS key", "id", "DATE '2024-01-15' AS time"
    )
    for result_df, expected in (
        (
            ordering.with_preceding_aggregates(
                tied_df, ["key"], "time", n=("sum", "1")
            ),
            [0] * size,
        ),
        (
            ordering.with_following_aggregates(
                tied_df, ["key"], "time", "id", n=("sum", "1")
            ),
            range(size)[::-1],
        ),
        (
            ordering.with_next(tied_df, ["key"], "time", "id", "id"),
            [*range(1, size), None],
        ),
    ):
        with_partition_id = result_df.select(
            "id", result_df.columns[-1], F.spark_partition_id()
        )
        _, actual, partition_ids = zip(*sorted(with_partition_id.collect()))
        assert (
            list(actual) == list(expected)
            and max(Counter(partition_ids).values()) < 0.6 * size
        )


def test_positions(rows, records):
    bucketed_df = rows.selectExpr(
        "*", "to_date(start_at) AS day", "hour(start_at) AS hour"
    )
    actual_df = ordering.with_position(
        bucketed_df, ["key"], ["day", "hour"], "start_at, id"
    )
    expected = [
        (r["id"], n) for key in "abc" for n, r in enumerate(group(records, key))
    ]
    assert_same_rows(actual_df.select("id", "position").collect(), expected)


def test_quantiles_skip_nulls(rows, records):
    histogram_df = histograms.histogram(rows, ["key"], "value")
    median_df = histograms.with_median(histogram_df, ["key"], "value", "median")
    for row in histograms.with_percentiles(
        median_df, ["key"], "value", p90=90
    ).collect():
        group_values = values(group(records, row.key))
        assert row.median == statistics.median(group_values)
        assert row.p90 == group_values[math.ceil(9 * len(group_values) / 10) - 1]


def test_rank_stats(rows, records):
    for row in histograms.with_rank_stats(rows.dropna(), ["key"], "value").collect():
        group_values = values(group(records, row.key))
        assert row.place == 1 + sum(value > row.value for value in group_values)
        assert row.share_below == sum(
            value < row.value for value in group_values
        ) / len(group_values)


def test_merge_spans_matches_in_batch_and_incremental_runs(rows, records):
    expected = []
    for r in (r for key in "abc" for r in group(records, key)):
        last = expected[-1] if expected else [None]
        if last[0] == r["key"] and r["start_at"] <= last[2] + timedelta(seconds=300):
            last[2:] = max(last[2], r["end_at"]), last[3] + r["id"]
        else:
            expected.append([r["key"], r["start_at"], r["end_at"], r["id"]])

    def merge(spans_df):
        return intervals.merge_spans(spans_df, ["key"], 300, ["id"])

    assert_same_rows(merge(rows).collect(), expected)
    increment_df = rows.filter("id >= 150").drop("value")
    assert_same_rows(
        merge(merge(rows.filter("id < 150")).unionByName(increment_df)).collect(),
        expected,
    )


def test_covered_seconds_count_overlaps_once(rows, records):
    expected = []
    for key in "abc":
        endpoints = sorted(
            {r[col] for r in group(records, key) for col in ("start_at", "end_at")}
        )
        durations = [
            end - start
            for start, end in pairwise(endpoints)
            if get_active_records(records, key, start)
        ]
        expected.append((key, sum(durations, timedelta()) // timedelta(seconds=1)))
    assert_same_rows(intervals.covered_seconds(rows, ["key"]).collect(), expected)


def get_active_records(records, key, timestamp):
    return [
        r
        for r in records
        if r["key"] == key and r["start_at"] <= timestamp < r["end_at"]
    ]


def test_daily_peaks(rows, records):
    peaks = intervals.daily_peaks(rows, ["key"]).collect()
    assert len(peaks) == 6
    for row in peaks:
        starts = [r["start_at"] for r in group(records, row.key)]
        starts = [start for start in starts if start.date() == row.log_date]
        concurrency = [
            len(get_active_records(records, row.key, start)) for start in starts
        ]
        assert (row.starts, row.peak) == (len(starts), max(concurrency))
        assert row.peak_at == starts[concurrency.index(row.peak)]


def test_open_members_count_overlapping_spans_once(rows, records):
    tagged_df = rows.selectExpr("*", "nullif(id % 3, 0) AS tag")
    probes_df = tagged_df.selectExpr("key", "tag", "end_at AS asked")
    spans_df = tagged_df.filter("value IS NOT NULL")
    actual = intervals.with_open_members(
        probes_df, "asked", spans_df, ["key"], "value", "tag"
    ).collect()
    assert len(actual) == len(records)
    for row in actual:
        open_spans = get_active_records(records, row.key, row.asked)
        assert row.open_members == len(set(values(open_spans)))
        same_tag_spans = [r for r in open_spans if r["id"] % 3 == row.tag]
        assert row.open_with_tag == len(set(values(same_tag_spans)))


def test_connected_components_of_chain_star_and_cycle_graphs(spark):
    chain = random.Random(5).sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((150, leaf) for leaf in range(100, 150))]
    edges += [(200, 201), (201, 202), (202, 200), (201, 200), (300, 300)]
    edges_df = from_records(
        spark, [{"a": a, "b": b} for a, b in edges], build_schema(a=BIGINT, b=BIGINT)
    )
    expected = [
        (node, node // 100 * 100) for node in [*range(151), 201, 202] if node % 100
    ]
    assert_same_rows(component_roots(edges_df, "a", "b").collect(), expected)
