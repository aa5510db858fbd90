"""Expression helpers for select lists, aggregations and windows."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def aliased_columns(**expressions: str) -> list[Column]:
    """Build columns from SQL expressions, using each keyword as the alias."""
    return [F.expr(f"{sql} AS {name}") for name, sql in expressions.items()]


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, aliasing the result to the original column name."""
    return aliased_columns(**{column: f"sum({column})" for column in columns})


def over(keys: Sequence[str], order: str = "", frame: str = "") -> str:
    """Build an ``OVER`` clause partitioned by ``keys``, given from least to most granular.

    The keys are reversed because Spark sorts fastest when the leading column has high cardinality.
    """
    return f"OVER (PARTITION BY {', '.join(reversed(keys))} {order and 'ORDER BY'} {order} {frame})"
