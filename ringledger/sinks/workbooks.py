"""Human-readable CSV report export: a folder per monthly workbook and a subfolder per daily tab."""

import csv
import io
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.files import SharedPath
from ringledger.formats import CSV
from ringledger.functions.expressions import aliased_columns, over
from ringledger.functions.labels import parse_tab_title, tab_title, workbook_title
from ringledger.schemas import REPORT, TEXT, extend_schema
from ringledger.sinks.published import PublishedTable

_TITLE_COLUMNS = ("workbook_title", "tab_title")


class WorkbookSink:
    """A sink that exports CSV workbooks under ``path``.

    Replaced tabs stay on disk, so the latest file in ``index/`` lists each current tab's folder.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = extend_schema(REPORT, workbook_title=TEXT, tab_title=TEXT)
        self._table = PublishedTable(spark, path, schema, _TITLE_COLUMNS, CSV, depth=2)

    def export(self, report: DataFrame, base_title: str) -> None:
        """Create or overwrite a tab for each day in ``report``, leaving other tabs unchanged."""
        table = self._table
        report_with_titles = report.withColumns(
            {
                "workbook_title": workbook_title(F.lit(base_title), "log_date"),
                "tab_title": tab_title("log_date"),
            }
        )
        staged = table.stage(table.balanced(report_with_titles))
        table.publish(staged, table.superseded_by(staged))
        self._write_index()

    def locations(self) -> list[str]:
        """Return the folder path of each current tab."""
        return [f"{self._table.path}/{folder}" for folder in self._table.folders]

    def read(self) -> DataFrame:
        """Read all exported rows with their workbook and tab titles."""
        return self._table.read()

    def contents(self) -> DataFrame:
        """Return one row per tab, indexed newest first, with control totals from the files."""
        tabs = (
            self.read()
            .groupBy(*_TITLE_COLUMNS)
            .agg(
                *aliased_columns(
                    row_count="count(*)",
                    total_calls="sum(coalesce(total_calls, 0))",
                    name_chars="sum(coalesce(length(full_name), 0))",
                )
            )
        )
        tab_index_expr = f"row_number() {over(['workbook_title'], 'log_date DESC')} - 1"
        return tabs.withColumn("log_date", parse_tab_title("tab_title")).selectExpr(
            *_TITLE_COLUMNS,
            "log_date",
            f"{tab_index_expr} AS tab_index",
            "row_count",
            "total_calls",
            "name_chars",
        )

    def _write_index(self) -> None:
        table, buffer = self._table, io.StringIO()
        index_rows = (
            [
                *(unquote(part.partition("=")[2]) for part in folder.split("/")[1:]),
                folder,
            ]
            for folder in table.folders
        )
        csv.writer(buffer).writerows([[*_TITLE_COLUMNS, "folder"], *sorted(index_rows)])
        index_path = SharedPath(
            table.spark, f"{table.path}/index/{table.version:010d}.csv"
        )
        index_path.create_text(buffer.getvalue())
