"""Validate the header rows of saved registry exports against the declared labels.

Labels must match exactly. Blank cells, column order, duplicates and missing columns do not fail
validation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.sources.registry import LABEL_TO_COLUMN, REQUIRED_LABELS, WORKSHEET
from ringledger.sources.tables import read_table

_IS_UNKNOWN = "cell != '' AND NOT array_contains(declared, cell)"


def registry_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each export's header has only declared labels, and list missing required ones."""
    return (
        _read_registry_headers(spark, data_dir)
        .withColumn("needed", F.lit(list(REQUIRED_LABELS)))
        .selectExpr("*", f"filter(cells, cell -> {_IS_UNKNOWN}) AS unknown_cells")
        .selectExpr(
            "export_id",
            "size(unknown_cells) = 0 AS passes",
            "size(unknown_cells) AS unknown_count",
            "get(unknown_cells, 0) AS first_unknown",
            "array_join(array_except(needed, cells), ',') AS missing_needed",
        )
    )


def header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each export's header cells as ``declared``, ``blank`` or ``unknown``."""
    cell_status_expr = (
        f"IF({_IS_UNKNOWN}, 'unknown', IF(cell != '', 'declared', 'blank'))"
    )
    return (
        _read_registry_headers(spark, data_dir)
        .selectExpr("*", "posexplode(cells) AS (cell_index, cell)")
        .selectExpr("export_id", "cell_index", "cell", f"{cell_status_expr} AS verdict")
    )


def _read_registry_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "sheet_headers")
        .filter(F.col("worksheet") == WORKSHEET)
        .selectExpr("export_id", "coalesce(header_cells, array()) AS cells")
        .withColumn("declared", F.lit(list(LABEL_TO_COLUMN)))
    )
