"""Reader for the CSV export of the manually maintained site registry."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.schemas import SITE_REGISTRY, conform_to_schema
from ringledger.sources.worksheets import Worksheet

# The registry's worksheet title, and the mapping from its header labels to column names.
WORKSHEET = "Log In"
LABEL_TO_COLUMN = {
    "pr": "call_center",
    "SSH": "ssh_login",
    "Password": "ssh_password",
    "Portal URL": "portal_url",
    "Dialer URL": "site_url",
    "Admin User": "admin_user",
    "Pass": "admin_pass",
    "Server IP": "server_ip",
    "Carrier": "carrier_note",
    "Caller ID": "caller_id_note",
    "Host A": "host_a_note",
    "Host B": "host_b_note",
    "Registrar": "registrar_note",
    "Database": "database_note",
    "Changed": "changed_flag",
    "Portal": "portal_flag",
    "Activate Report": "activate_report",
    "Live Date": "live_date",
}
REQUIRED_LABELS = tuple(
    label for label, column in LABEL_TO_COLUMN.items() if column in SITE_REGISTRY.names
)


def read_registry_export(
    spark: SparkSession,
    path: str,
    label_to_column: Mapping[str, str] = LABEL_TO_COLUMN,
    worksheet: str | int | None = None,
) -> DataFrame:
    """Read the required columns by header label or column name, with blank cells as empty strings.

    If ``worksheet`` (a title or index) is given, ``path`` is a workbook. Other mapped columns,
    including passwords, are omitted from the result, but a filter such as an exclusion rule can
    still reference them. Unmapped columns are logged; only a missing required column is an error.
    For a single file without ``sheet_row``, row numbers are generated to match the spreadsheet.
    """
    if worksheet is None:
        sheet = Worksheet(spark, path, "the registry export")
    else:
        sheet = Worksheet.pick(spark, path, worksheet)
    header_to_column = {
        name: name for name in ("sheet_row", *label_to_column.values())
    } | dict(label_to_column)
    columns = {
        header_to_column[label]: sheet.cell(label)
        for label in reversed(sheet.header)
        if label in header_to_column
    }
    if "sheet_row" in columns:
        columns["sheet_row"] = columns["sheet_row"].cast("long")
    elif len(sheet.records.inputFiles()) == 1:
        columns["sheet_row"] = F.monotonically_increasing_id() + 2
    registry = conform_to_schema(
        sheet.records.withColumns(columns), SITE_REGISTRY, "registry export"
    )
    sheet.report_undeclared(header_to_column)
    return registry
