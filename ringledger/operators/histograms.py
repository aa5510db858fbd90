"""Exact ranks and quantiles of integer columns, computed from value frequencies.

Counts and durations in seconds have low cardinality, so a group's histogram stays small regardless
of its row count. Only the histograms are sorted, never the underlying rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ringledger.functions.expressions import aliased_columns, over
from ringledger.operators.joins import lookup


def histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count the rows per group and value as ``frequency``."""
    return df.groupBy(*keys, value_col).agg(*aliased_columns(frequency="count(*)"))


def _with_running_count(
    frequencies: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    non_null_count = f"sum(IF({value_col} IS NULL, 0, frequency))"
    return frequencies.selectExpr(
        "*",
        f"{non_null_count} {over(keys, value_col)} AS _through",
        f"{non_null_count} {over(keys)} AS _size",
    )


def _value_at(keys: Sequence[str], value_col: str, position: str) -> str:
    return f"min(IF(_through >= {position}, {value_col}, NULL)) {over(keys)}"


def with_median(
    frequencies: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the median of each group's non-null values, averaging the middle two for even counts."""
    lower = _value_at(keys, value_col, "(_size + 1) DIV 2")
    upper = _value_at(keys, value_col, "_size DIV 2 + 1")
    return _with_running_count(frequencies, keys, value_col).selectExpr(
        *frequencies.columns, f"(CAST({lower} AS DOUBLE) + {upper}) / 2 AS {output_col}"
    )


def with_percentiles(
    frequencies: DataFrame, keys: Sequence[str], value_col: str, **percentiles: int
) -> DataFrame:
    """Add a column for each named percentile, using the nearest-rank method."""
    percentile_exprs = (
        f"{_value_at(keys, value_col, f'(_size * {percent:d} + 99) DIV 100')} AS {name}"
        for name, percent in percentiles.items()
    )
    return _with_running_count(frequencies, keys, value_col).selectExpr(
        *frequencies.columns, *percentile_exprs
    )


def with_rank_stats(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add ``place`` (descending rank within the group, shared by ties) and ``share_below``.

    Keys and values must not be null.
    """
    ranks = _with_running_count(
        histogram(df, keys, value_col), keys, value_col
    ).selectExpr(
        *keys,
        value_col,
        "_size - _through + 1 AS place",
        "(_through - frequency) / _size AS share_below",
    )
    return lookup(df, ranks, [*keys, value_col])
