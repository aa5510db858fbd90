"""Normalization and comparison of dialer logins, status codes and flags."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Predicates on a normalized status, for the codes that mean the same at every site: a dropped call,
# an answering machine and a disconnected number.
IS_DROP = "status = 'DROP'"
IS_MACHINE = "status = 'A'"
IS_DISCONNECTED = "status = 'ADC'"


def normalize_code(column: str | Column) -> Column:
    """Normalize a code for comparison by uppercasing it and trimming trailing spaces.

    Accents, leading spaces and leading zeros remain significant.
    """
    return F.upper(F.rtrim(column))


def is_yes(flag: str) -> Column:
    """Return whether a Y/N flag normalizes to Y. Any other value, including null, is false."""
    return F.equal_null(normalize_code(flag), F.lit("Y"))
