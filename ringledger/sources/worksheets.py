"""Read worksheets exported as CSV, either standalone or as the tabs of a workbook::

<workbook>/tab_index=0/tab_title=Log In/*.csv
"""

import logging
import re
from collections.abc import Iterable, Sequence
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.files import SharedPath, partition_folder
from ringledger.formats import CSV
from ringledger.operators.sites import Rule
from ringledger.schemas import SchemaError

logger = logging.getLogger(__name__)

_HEADER_BYTES = 2**18


def get_tab_folder(workbook: str, index: int, title: str) -> str:
    """Return the path of the folder that holds a workbook tab's files."""
    return f"{workbook}/tab_index={index:d}/{partition_folder('tab_title', title)}"


def _detect_line_separator(spark: SparkSession, path: str) -> str:
    """Detect the header's line separator. Without it, Spark rewrites line endings inside cells."""
    for uri in spark.read.text(path).inputFiles():
        head_bytes = SharedPath(spark, unquote(uri)).read_start(_HEADER_BYTES)
        if line_end := re.search(rb"\r\n|\n|\r", re.sub(rb'"[^"]*"', b"", head_bytes)):
            return line_end[0].decode()
    return "\n"


class Worksheet:
    """A CSV file, or a folder of files with the same header and line endings, read as strings."""

    def __init__(self, spark: SparkSession, path: str, title: str = "the worksheet"):
        self.title = title
        options = {"mode": "PERMISSIVE", "lineSep": _detect_line_separator(spark, path)}
        self._lines = CSV.reader(spark).load(path, header=False, **options)
        reader = CSV.reader(spark).schema(self._lines.schema)
        self.records = reader.load(path, enforceSchema=True, **options)

    @classmethod
    def pick(
        cls, spark: SparkSession, workbook: str, title_or_index: str | int
    ) -> "Worksheet":
        """Load a workbook tab by exact title or zero-based index."""
        for index_dir in SharedPath(spark, workbook).children():
            if index_dir.startswith("tab_index="):
                for title_dir in SharedPath(
                    spark, f"{workbook}/{index_dir}"
                ).children():
                    column, _, title = map(unquote, title_dir.partition("="))
                    if column == "tab_title" and title_or_index in (
                        title,
                        int(index_dir.partition("=")[2]),
                    ):
                        return cls(spark, f"{workbook}/{index_dir}/{title_dir}", title)
        raise FileNotFoundError(f"{workbook} has no worksheet {title_or_index!r}")

    @cached_property
    def header(self) -> list[str]:
        """The column names in order, with blank names as empty strings."""
        return [name or "" for name in self._lines.first() or ()]

    def cell(self, name: str) -> Column:
        """Return the first `records` column with this header name, with nulls as empty strings."""
        if name not in self.header:
            raise SchemaError(f"{self.title}: {name} is missing")
        return F.coalesce(self.records.columns[self.header.index(name)], F.lit(""))

    def report_undeclared(self, declared_columns: Iterable[str]) -> list[str]:
        """Log and return the header names that are not declared.

        Validate the required columns first. If they are missing, the first row may be a data row
        containing passwords.
        """
        known = {"", *declared_columns}
        if undeclared := [name for name in self.header if name not in known]:
            logger.warning("%s has undeclared columns: %s", self.title, undeclared)
        return undeclared


def import_worksheet(
    sheet: Worksheet,
    declared_columns: Iterable[str],
    exclusions: Iterable[Rule],
    output_columns: Sequence[str],
) -> DataFrame:
    """Filter out excluded records and select ``worksheet``, ``output_columns`` and ``header_ok``.

    An exclusion rule may reference any column without adding it to the output. A missing rule or
    output column raises `SchemaError`. Undeclared columns are only logged, and set ``header_ok``
    to false.
    """
    records = sheet.records
    columns = [sheet.cell(name).alias(name) for name in output_columns]
    for name, value in exclusions:
        records = records.filter(sheet.cell(name) != value)
    header_ok = F.lit(not sheet.report_undeclared(declared_columns)).alias("header_ok")
    return records.select(F.lit(sheet.title).alias("worksheet"), *columns, header_ok)
