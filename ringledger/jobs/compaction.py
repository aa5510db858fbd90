"""Compaction of the small files that batch writes leave in a log table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.frames import from_records
from ringledger.functions.expressions import aliased_columns
from ringledger.schemas import BIGINT, DATE, build_schema
from ringledger.sinks.published import PublishedTable, parse_partition_date

_PIECE_COUNTS_SCHEMA = build_schema(day=DATE, pieces_before=BIGINT, pieces_after=BIGINT)


def compact_call_log(log_table: PublishedTable) -> DataFrame:
    """Compact each daily partition of a call log, and return control totals per site and day.

    ``pieces_before`` and ``pieces_after`` are per day, not per site. No row is changed or dropped.
    """
    before = log_table.pieces()
    log_table.compact()
    partition_stats = [
        {
            "day": parse_partition_date(name),
            "pieces_before": len(before[name]),
            "pieces_after": len(after),
        }
        for name, after in log_table.pieces().items()
    ]
    totals = {
        "row_count": "count(*)",
        "calls": "count(DISTINCT call_id)",
        "total_sec": "sum(length_in_sec)",
        "last_written_at": "max(written_at)",
    }
    return (
        log_table.read()
        .groupBy("call_center", "log_date")
        .agg(*aliased_columns(**totals))
        .join(
            from_records(log_table.spark, partition_stats, _PIECE_COUNTS_SCHEMA),
            F.expr("log_date <=> day"),
        )
        .select("call_center", "log_date", "pieces_before", "pieces_after", *totals)
    )
