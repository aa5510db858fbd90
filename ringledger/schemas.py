"""Table schemas and input schema validation.

All timestamps are site-local wall-clock times without a time zone. Agent, call, event and lead ids,
campaigns and status codes are scoped to their ``call_center``.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    CharType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FractionalType,
    IntegerType,
    IntegralType,
    LongType,
    NullType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


class SchemaError(ValueError):
    """Raised when a required input column is missing or has an incompatible type."""


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


def subset_schema(schema: StructType, names: Iterable[str]) -> StructType:
    """Return a schema containing only the named columns."""
    return StructType([schema[name] for name in names])


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a schema with the given columns appended."""
    return StructType([*schema, *build_schema(**columns)])


CALL_LOG = build_schema(
    call_id=BIGINT,
    call_center=TEXT,
    agent_id=TEXT,
    call_date=TIMESTAMP_NTZ,
    status=TEXT,
    campaign_id=TEXT,
    lead_id=BIGINT,
    length_in_sec=INT,
    written_at=TIMESTAMP_NTZ,
)
AGENT_LOG = build_schema(
    event_id=BIGINT,
    call_center=TEXT,
    agent_id=TEXT,
    event_time=TIMESTAMP_NTZ,
    status=TEXT,
    talk_sec=INT,
    wait_sec=INT,
    pause_sec=INT,
    dispo_sec=INT,
    dead_sec=INT,
    campaign_id=TEXT,
    call_id=BIGINT,
    written_at=TIMESTAMP_NTZ,
)
DIALER_USERS = build_schema(
    call_center=TEXT, agent_id=TEXT, full_name=TEXT, user_group=TEXT
)
SYSTEM_STATUSES = build_schema(
    call_center=TEXT, status=TEXT, human_answered=TEXT, sale=TEXT
)
CAMPAIGN_STATUSES = build_schema(
    call_center=TEXT, campaign_id=TEXT, status=TEXT, human_answered=TEXT, sale=TEXT
)

# The registry also holds logins and passwords. They are omitted here to keep them out of results.
SITE_REGISTRY = build_schema(
    sheet_row=BIGINT,
    call_center=TEXT,
    server_ip=TEXT,
    activate_report=TEXT,
    site_url=TEXT,
)
SITE_OUTAGES = build_schema(
    outage_id=BIGINT,
    call_center=TEXT,
    fault=TEXT,
    starts_at=TIMESTAMP_NTZ,
    ends_at=TIMESTAMP_NTZ,
)

REPORT = build_schema(
    call_center=TEXT,
    agent_id=TEXT,
    full_name=TEXT,
    total_calls=BIGINT,
    human_answered_calls=BIGINT,
    drop_calls=BIGINT,
    booked_calls=BIGINT,
    answering_machine_calls=BIGINT,
    adc_calls=BIGINT,
    average_wait_sec=DOUBLE,
    log_date=DATE,
    total_dialer_time=DOUBLE,
)
REPORT_HISTORY = StructType([StructField("id", BIGINT), *REPORT])
LOAD_AUDIT = build_schema(
    sheet_row=BIGINT,
    call_center=TEXT,
    log_date=DATE,
    step=TEXT,
    ok=BOOLEAN,
    report_rows=BIGINT,
    error=TEXT,
    recorded_at=TimestampType(),
    run_id=TEXT,
)

REPORT_TABS = build_schema(tab_id=BIGINT, workbook_id=BIGINT, tab_index=INT, title=TEXT)
SHEET_HEADERS = build_schema(
    export_id=BIGINT, worksheet=TEXT, header_cells=ArrayType(TEXT)
)
EXPORT_REQUESTS = build_schema(
    request_id=BIGINT, call_center=TEXT, site_url=TEXT, run_date=TEXT, base_title=TEXT
)

TABLE_SCHEMAS = {
    "call_log": CALL_LOG,
    "agent_log": AGENT_LOG,
    "dialer_users": DIALER_USERS,
    "system_statuses": SYSTEM_STATUSES,
    "campaign_statuses": CAMPAIGN_STATUSES,
    "site_registry": SITE_REGISTRY,
    "site_outages": SITE_OUTAGES,
    "report_history": REPORT_HISTORY,
    "report_tabs": REPORT_TABS,
    "sheet_headers": SHEET_HEADERS,
    "export_requests": EXPORT_REQUESTS,
}

# The event-time column of each log table.
LOG_TIMESTAMP_COLUMNS = {"call_log": "call_date", "agent_log": "event_time"}

DURATION_COLUMNS = ("talk_sec", "wait_sec", "pause_sec", "dispo_sec", "dead_sec")
COUNT_COLUMNS = (
    "total_calls",
    "human_answered_calls",
    "drop_calls",
    "booked_calls",
    "answering_machine_calls",
    "adc_calls",
)
METRIC_COLUMNS = (*COUNT_COLUMNS, "average_wait_sec", "total_dialer_time")

# Databases and file writers may use different types within a family for the same data.
_TYPE_FAMILIES = (
    (IntegralType,),
    (FractionalType,),
    (StringType, VarcharType, CharType),
    (TimestampNTZType, TimestampType),
)


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if actual.simpleString() == expected.simpleString() or isinstance(actual, NullType):
        return True
    if isinstance(actual, DecimalType) and isinstance(expected, IntegralType):
        return actual.scale == 0
    return any(
        isinstance(actual, family) and isinstance(expected, family)
        for family in _TYPE_FAMILIES
    )


def conform_to_schema(df: DataFrame, schema: StructType, source_name: str) -> DataFrame:
    """Select and cast the schema's columns, or raise `SchemaError` listing every violation."""
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    errors = []
    for field in schema:
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif not _is_compatible_type(actual_types[field.name], field.dataType):
            errors.append(
                f"{field.name} is {actual_types[field.name].simpleString()}"
                f" instead of {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(f"{source_name}: {'; '.join(errors)}")
    # A redundant alias can prevent shuffle reuse, so columns that already match are not cast.
    actual_fields = set(df.dtypes)
    expected_fields = [(field.name, field.dataType.simpleString()) for field in schema]
    return df.selectExpr(
        *(
            (
                name
                if (name, dtype) in actual_fields
                else f"CAST({name} AS {dtype}) AS {name}"
            )
            for name, dtype in expected_fields
        )
    )
