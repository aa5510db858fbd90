"""Ordered window operations for groups that may be too large for one task.

A window over a whole group sorts it in a single task, and one test lead or one workbook can hold
a large share of all rows. These operators split each group into consecutive blocks, process the
blocks in parallel, and combine only the block summaries per group. Blocks are similarly sized
range partitions over the full sort key, so even rows with the same timestamp can be split.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.files import materialize
from ringledger.functions.expressions import aliased_columns, over

# SQL templates that combine a row's within-block aggregate with that of the preceding blocks.
_COMBINE_TEMPLATES = {
    "sum": "coalesce({0}, 0) + coalesce({1}, 0)",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}

Aggregate = tuple[str, str]


def with_preceding_aggregates(
    df: DataFrame, keys: Sequence[str], *order_cols: str, **aggregates: Aggregate
) -> DataFrame:
    """Add aggregates over the rows of the same group that sort strictly earlier by ``order_cols``.

    An aggregate is ``sum``, ``min`` or ``max`` with a SQL expression, such as ``("sum", "1")``.
    For an empty frame, a sum is 0 and the others are null. Rows with a null key or order column
    are dropped.
    """
    return _prefix_scan(df, keys, order_cols, False, aggregates)


def with_following_aggregates(
    df: DataFrame, keys: Sequence[str], *order_cols: str, **aggregates: Aggregate
) -> DataFrame:
    """Add aggregates like `with_preceding_aggregates`, but over strictly later rows.

    With ``min`` this is a forward as-of join.
    """
    return _prefix_scan(df, keys, order_cols, True, aggregates)


def _prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    descending: bool,
    aggregates: Mapping[str, Aggregate],
) -> DataFrame:
    """Compute an exclusive prefix scan per group.

    Each row is split into a probe row that receives the result and a value row (``_gives``) that
    feeds the aggregates. Probes sort first, which excludes the row itself and any ties.
    """
    block_keys = ["_block", *keys]
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    order_prefix = "".join(
        f"{column} {'DESC' if descending else 'ASC'}, " for column in order_cols
    )
    block_window = over(block_keys, f"{order_prefix}_gives", frame)
    group_window = over(keys, "_block", frame)
    block_aggs = {}
    local_aggs = {}
    carry_aggs = {}
    combined_aggs = {}
    for name, (agg_func, expr) in aggregates.items():
        block_aggs[name] = f"{agg_func}(IF(_gives, {expr}, NULL))"
        local_aggs[f"_near_{name}"] = f"{block_aggs[name]} {block_window}"
        carry_aggs[f"_far_{name}"] = f"{agg_func}({name}) {group_window}"
        combined_aggs[name] = _COMBINE_TEMPLATES[agg_func].format(
            f"_near_{name}", f"_far_{name}"
        )

    has_value = " OR ".join(f"({expr}) IS NOT NULL" for _, expr in aggregates.values())
    direction = F.desc if descending else F.asc
    tiebreak = F.xxhash64(*df.columns)
    partitioned = materialize(
        df.dropna(subset=[*keys, *order_cols])
        .selectExpr("*", "explode(array(false, true)) AS _gives")
        .filter(f"NOT _gives OR {has_value}")
        .repartitionByRange(*keys, *map(direction, order_cols), "_gives", tiebreak)
        .withColumn("_block", F.spark_partition_id()),
        "blocks",
    )
    block_prefixes = (
        partitioned.groupBy(*block_keys)
        .agg(*aliased_columns(**block_aggs))
        .select(*block_keys, *aliased_columns(**carry_aggs))
    )
    return (
        partitioned.select("*", *aliased_columns(**local_aggs))
        .filter("NOT _gives")
        .join(block_prefixes, block_keys, "left")
        .select(*df.columns, *aliased_columns(**combined_aggs))
    )


def with_next(
    df: DataFrame, keys: Sequence[str], time_col: str, tiebreak_col: str, value_col: str
) -> DataFrame:
    """Add ``next_<value_col>``: the value in the group's next row, or null for the last row.

    Only the first and last row of each block go into a group-wide window partition.
    """
    block_window = over(["_block", *keys], f"{time_col}, {tiebreak_col}")
    boundary_window = over(["_inner_block", *keys], f"{time_col}, {tiebreak_col}")
    return (
        df.repartitionByRange(*keys, time_col, tiebreak_col)
        .withColumn("_block", F.spark_partition_id())
        .selectExpr(
            "*",
            f"lead({value_col}) {block_window} AS _next_in_block",
            f"lag(_block) {block_window} IS NULL AS _opens",
            f"lead(_block) {block_window} IS NULL AS _closes",
        )
        .selectExpr("*", "IF(_opens OR _closes, NULL, _block) AS _inner_block")
        .selectExpr(
            *df.columns,
            f"IF(_closes, lead({value_col}) {boundary_window}, _next_in_block) AS next_{value_col}",
        )
    )


def with_position(
    df: DataFrame, keys: Sequence[str], block_cols: Sequence[str], order_by: str
) -> DataFrame:
    """Add ``position``, a zero-based row number per group, by ``block_cols`` and then ``order_by``.

    ``block_cols`` are the coarse prefix of the sort key. Like the keys, they must not be null.
    """
    block_keys = [*keys, *block_cols]
    group_window = over(keys, ", ".join(block_cols))
    offsets = (
        df.groupBy(*block_keys)
        .agg(*aliased_columns(_size="count(*)"))
        .selectExpr(*block_keys, f"sum(_size) {group_window} - _size AS _offset")
    )
    return (
        df.selectExpr("*", f"row_number() {over(block_keys, order_by)} AS _number")
        .join(offsets, block_keys)
        .selectExpr(*df.columns, "_offset + _number - 1 AS position")
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, n: int, output_col: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``output_col``.

    Spark applies this limit in every task before the shuffle, for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``, so a large group is never shuffled in full.
    """
    ranked = df.selectExpr("*", f"row_number() {over(keys, order_by)} AS {output_col}")
    return ranked.filter(f"{output_col} <= {n:d}")
