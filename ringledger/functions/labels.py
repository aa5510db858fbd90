"""Parsing and formatting of dates in user input and in workbook and worksheet titles.

Parsing is strict: the entire string must match and whitespace is not trimmed. Invalid input
returns null instead of raising an error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Title formats: 05-Jan-2024 for a worksheet, and Jan-2024 as the suffix of a workbook title.
TAB_FORMAT = "dd-MMM-yyyy"
MONTH_FORMAT = "MMM-yyyy"

_TAB_TITLE_PATTERN = r"\A[0-9]{1,2}-[A-Za-z]{3}-(?!0000)[0-9]{4}\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def tab_title(day: str | Column) -> Column:
    """Format a date as a worksheet title."""
    return F.date_format(day, TAB_FORMAT)


def workbook_title(base_title: str | Column, day: str | Column) -> Column:
    """Build the monthly workbook title for a date. Return null if either input is null."""
    return F.concat(base_title, F.lit(" "), F.date_format(day, MONTH_FORMAT))


def parse_tab_title(title: str) -> Column:
    """Parse a worksheet title like ``05-Jan-2024`` or ``5-jan-2024`` as a date."""
    return F.when(
        F.rlike(title, F.lit(_TAB_TITLE_PATTERN)), F.try_to_date(title, "d-MMM-yyyy")
    )


def parse_date_string(column: str) -> Column:
    """Parse a string like ``2024-03-01`` or ``2024-3-1`` as a date."""
    return F.when(F.rlike(column, F.lit(_DATE_PATTERN)), F.try_to_date(column))


def reported_day(run_date: str) -> Column:
    """Parse ``run_date`` and return its report date, the previous day; null if either is invalid."""
    return F.date_sub(
        F.nullif(parse_date_string(run_date), F.expr("DATE '0001-01-01'")), 1
    )
