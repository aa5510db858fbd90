"""The central Parquet table: the twelve report columns and an ``id``, partitioned by date."""

from collections.abc import Collection, Iterable
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.days import DayRange
from ringledger.files import materialize
from ringledger.frames import cached
from ringledger.operators.history import upsert_history, deduplicate_history
from ringledger.schemas import (
    REPORT,
    REPORT_HISTORY,
    TEXT,
    conform_to_schema,
    extend_schema,
)
from ringledger.sinks.published import PublishedTable, collect_log_dates

_STORED_SCHEMA = extend_schema(REPORT_HISTORY, merge_action=TEXT)


def assign_missing_ids(df: DataFrame, last_id: int) -> DataFrame:
    """Assign a unique ``id`` greater than ``last_id`` to every row without one.

    Each task uses its own id range, which avoids a shuffle but leaves gaps.
    """
    new_id = F.monotonically_increasing_id() + (last_id + 1)
    return df.withColumn(
        "id", F.coalesce("id", new_id) if "id" in df.columns else new_id
    )


def get_max_id(df: DataFrame) -> int:
    """Return the maximum ``id``, or 0 if there are no rows."""
    return df.selectExpr("coalesce(max(id), 0)").first()[0]


def _build_date_predicate(dates: Iterable[date | str]) -> str:
    date_literals = ", ".join(f"DATE '{day}'" for day in dates)
    return f"log_date IN ({date_literals})" if date_literals else "false"


class CentralTable:
    """A report table whose writes are atomic and rewrite only the affected date partitions.

    A table can extend an existing ``history``, which is neither copied nor modified: its rows stay
    visible until their date is overwritten. Always open such a table with the same history.
    """

    def __init__(
        self, spark: SparkSession, path: str, history: DataFrame | None = None
    ):
        self._table = PublishedTable(spark, path, _STORED_SCHEMA)
        self._history = (
            None
            if history is None
            else conform_to_schema(history, REPORT_HISTORY, "history")
        )
        if self._table.version and self._table.notes["has_history"] != (
            history is not None
        ):
            raise ValueError(
                f"{path} must be opened with the history that it was started from"
            )

    @cached_property
    def last_id(self) -> int:
        """The highest id that the table has ever held (its high-water mark)."""
        return (
            self._table.notes["last_id"]
            if self._table.version
            else get_max_id(self.read())
        )

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the stored rows, optionally filtered to ``dates``."""
        return self.read_with_actions(dates).drop("merge_action")

    def read_with_actions(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the stored rows with ``merge_action``, which is null unless set by a merge."""
        df = self._table.read(dates)
        if self._history is None:
            return df
        history_df = self._history.filter(
            f"NOT {_build_date_predicate(self._rewritten_days())}"
        )
        if dates is not None:
            history_df = history_df.filter(_build_date_predicate(dates))
        return df.unionByName(history_df, allowMissingColumns=True)

    def append(self, report: DataFrame) -> None:
        """Append report rows with new ids, without checking for duplicates."""
        self._write(report.select(*REPORT.names), replacing=[])

    def replace(
        self, report: DataFrame, days: DayRange, sites: Collection[str | None]
    ) -> None:
        """Overwrite the given sites and days with ``report``, clearing those it has no rows for."""
        dates = days.dates()
        is_target_site = F.col("call_center").isin(
            [site for site in sites if site is not None]
        )
        retained_df = self.read(dates).filter(F.isnull("call_center") | ~is_target_site)
        combined_df = retained_df.unionByName(
            report.select(*REPORT.names), allowMissingColumns=True
        )
        self._write(combined_df, replacing=dates)

    def merge(self, report: DataFrame) -> None:
        """Upsert ``report`` by agent and date, preserving the ids of updated rows."""
        with cached(report):
            dates = collect_log_dates(report)
            self._write(upsert_history(self.read(dates), report), replacing=dates)

    def deduplicate(self) -> DataFrame:
        """Remove duplicates left by reruns and return the remaining rows with ``copies`` counts."""
        deduplicated_df = materialize(deduplicate_history(self.read()), "survivors")
        if dates := collect_log_dates(deduplicated_df.filter("copies > 1")):
            self._write(
                deduplicated_df.filter(_build_date_predicate(dates)), replacing=dates
            )
        return deduplicated_df

    def compact(self) -> None:
        """Compact date partitions fragmented by multiple loads."""
        self._table.compact()

    def _write(self, df: DataFrame, replacing: Collection[date]) -> None:
        table = self._table
        if "merge_action" not in df.columns:
            df = df.selectExpr("*", "CAST(NULL AS STRING) AS merge_action")
        sorted_df = table.balanced(df).sortWithinPartitions("log_date", "call_center")
        staged = table.stage(assign_missing_ids(sorted_df, self.last_id))
        self.last_id = max(self.last_id, get_max_id(table.read_folders(staged)))
        table.publish(
            staged,
            table.folders_of(replacing),
            last_id=self.last_id,
            has_history=self._history is not None,
            rewritten_days=sorted({*self._rewritten_days(), *map(str, replacing)}),
        )

    def _rewritten_days(self) -> list[str]:
        return self._table.notes.get("rewritten_days", [])
