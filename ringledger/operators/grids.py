"""Gap filling for time series in which a group has no row for some dates or time slots."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from ringledger.functions.expressions import aliased_columns


def fill_missing_steps(
    counts: DataFrame,
    keys: Sequence[str],
    step_col: str,
    all_steps: Column,
    total_cols: Sequence[str],
) -> DataFrame:
    """Return one row per group and element of the ``all_steps`` array, with missing totals as 0.

    ``counts`` must be unique per group and ``step_col``, so the number of steps bounds group size.
    """
    map_entry = f"struct({step_col}, struct({', '.join(total_cols)}))"
    return (
        counts.groupBy(*keys)
        .agg(*aliased_columns(_found=f"map_from_entries(collect_list({map_entry}))"))
        .withColumn("_steps", all_steps)
        .selectExpr(*keys, "_found", f"explode(_steps) AS {step_col}")
        .selectExpr(
            *keys,
            step_col,
            *(f"coalesce(_found[{step_col}].{c}, 0) AS {c}" for c in total_cols),
        )
    )
