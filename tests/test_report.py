"""Test the daily report against manually calculated metrics."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ringledger.plans.report.daily import agent_performance, report_rows
from ringledger.schemas import SchemaError
from tests.comparison import assert_same_rows
from tests.datasets import (
    DAY,
    make_call,
    make_event,
    make_rows,
    write_rows,
    write_tables,
)

INPUT_TABLES = {
    "dialer_users": make_rows(
        "dialer_users",
        ("east", "a1", "Ada"),
        ("east", "a2", "Ben"),
        ("east", "a3", "Cy"),
        ("east", "a5", "Eli"),
        ("east", "a6", None),
        ("west", "a1", "Wes"),
    ),
    "agent_log": [
        make_event(1, "2024-01-14 23:59:59", "SALE", (999, 999, 999, 999, 999)),
        make_event(2, "00:00", "SALE", (1800, 10, 100, 20, 5)),
        make_event(3, "12:00", "APPT", (900, 20, 0, 10, None)),
        make_event(4, "23:59:59.5", "A", (30, 1, 0, 4, 0)),
        make_event(5, "2024-01-16 00:00", "SALE", (999, 999, 999, 999, 999)),
        make_event(6, "09:00", None, (600, 30, 60, 10, None), agent_id="a2"),
        make_event(7, "10:00", "DROP", (600, None, 60, 10, None), agent_id="a2"),
        make_event(8, "09:00", "a", (10, None, 0, 0, 0), agent_id="a3"),
        make_event(9, "09:00", "SALE", (10, 10, 10, 10, 10), agent_id="a4"),
        make_event(10, "09:00", None, (0, 0, 3600, 0, 0), agent_id="a6"),
        make_event(11, "09:00", "SALE", (10, 10, 10, 10, 10), agent_id=None),
        make_event(1, "09:00", "APPT", (100, 7, 0, 0, 0), call_center="west"),
    ],
    "call_log": [
        make_call(1, "00:00", "SALE"),
        make_call(2, "10:00", "APPT"),
        make_call(3, "11:00", "DROP"),
        make_call(4, "11:30", "drop "),
        make_call(5, "12:00", "ADC"),
        make_call(6, "13:00", None),
        make_call(7, "23:59:59", "A"),
        make_call(8, "2024-01-16 00:00", "SALE"),
        make_call(9, "09:00", "NI", agent_id="A3"),
        make_call(10, "09:00", "SALE", agent_id="a5"),
        make_call(1, "09:00", "NI", call_center="west"),
    ],
    "system_statuses": make_rows(
        "system_statuses",
        ("east", "SALE", "Y", "Y"),
        ("east", "NI", "Y", "N"),
        ("east", "DROP", "Y", "N"),
        ("east", "A", "N", "N"),
        ("west", "SALE", "Y", "Y"),
        ("west", "NI", "N", "N"),
    ),
    "campaign_statuses": make_rows(
        "campaign_statuses",
        ("east", "c1", "APPT", "Y", "Y"),
        ("east", "c2", "APPT", "Y", "N"),
        ("west", "c1", "APPT", "Y", "N"),
    ),
}
EXPECTED = [
    ("east", "a1", "Ada", 7, 3, 2, 2, 1, 1, 10.3333, DAY, 0.8056),
    ("east", "a2", "Ben", 0, 0, 0, 0, 0, 0, 30.0, DAY, 0.0),
    ("east", "a3", "Cy", 1, 1, 0, 0, 1, 0, 0.0, DAY, 0.0),
    ("east", "a6", None, 0, 0, 0, 0, 0, 0, 0.0, DAY, 1.0),
    ("west", "a1", "Wes", 1, 0, 0, 0, 0, 0, 7.0, DAY, 0.0297),
]


def run_report_with_overrides(spark, base_dir, **overrides):
    return agent_performance(
        spark, write_tables(base_dir, **{**INPUT_TABLES, **overrides})
    ).collect()


def test_report_matches_expected_metrics(spark, tmp_path):
    assert_same_rows(run_report_with_overrides(spark, tmp_path), EXPECTED)


def test_duplicate_lookup_rows_do_not_affect_report(spark, tmp_path):
    lookup_names = ("dialer_users", "system_statuses", "campaign_statuses")
    duplicated_lookups = {name: INPUT_TABLES[name] * 3 for name in lookup_names}
    assert_same_rows(
        run_report_with_overrides(spark, tmp_path, **duplicated_lookups), EXPECTED
    )


def test_reports_full_metrics_for_each_agent_name_variant(spark, tmp_path):
    users = make_rows("dialer_users", ("west", "a1", "Wes"), ("west", "A1 ", "Wes "))
    variant_row = ("west", "a1", "Wes ", *EXPECTED[-1][3:])
    assert_same_rows(
        run_report_with_overrides(spark, tmp_path, dialer_users=users),
        [EXPECTED[-1], variant_row],
    )


def test_reports_min_agent_id_variant_from_agent_log(spark, tmp_path):
    events = [
        make_event(1, "09:00", agent_id="a1 "),
        make_event(2, "10:00", agent_id="a1"),
    ]
    calls = [make_call(1, "09:00", agent_id="A1")]
    [row] = run_report_with_overrides(spark, tmp_path, agent_log=events, call_log=calls)
    assert (row.agent_id, row.total_calls) == ("a1", 1)


@pytest.mark.parametrize("total, mean", [(41, 0.2563), (-41, -0.2563)])
def test_average_wait_rounds_half_away_from_zero(spark, tmp_path, total, mean):
    events = [
        make_event(n, "09:00", seconds=(0, 0 if n else total, 0, 0, 0))
        for n in range(160)
    ]
    [row] = run_report_with_overrides(spark, tmp_path, agent_log=events)
    assert row.average_wait_sec == mean


def test_full_report_equals_union_of_daily_reports(spark, tmp_path):
    data_dir = write_tables(tmp_path, **INPUT_TABLES)
    daily_reports = [
        agent_performance(spark, data_dir, date(2024, 1, n)).collect()
        for n in (14, 15, 16)
    ]
    assert all(daily_reports)
    assert_same_rows(report_rows(spark, data_dir).collect(), sum(daily_reports, []))


def test_prunes_log_partitions_to_report_date(spark, tmp_path):
    data_dir = write_tables(tmp_path, **INPUT_TABLES)
    log_path = tmp_path / "call_log.parquet"
    log_path.unlink()
    calls = [row for row in INPUT_TABLES["call_log"] if row["call_date"].date() == DAY]
    write_rows(log_path / "log_date=2024-01-15" / "calls.parquet", "call_log", calls)
    # This invalid Parquet file would fail the report if it were read.
    (log_path / "log_date=2024-01-16").mkdir()
    (log_path / "log_date=2024-01-16" / "calls.parquet").write_text("unreadable")
    assert_same_rows(agent_performance(spark, data_dir).collect(), EXPECTED)


def test_unused_columns_are_not_required(spark, tmp_path):
    data_dir = write_tables(tmp_path, **INPUT_TABLES)
    path = tmp_path / "call_log.parquet"
    pq.write_table(pq.read_table(path).drop(["lead_id"]), path)
    assert_same_rows(agent_performance(spark, data_dir).collect(), EXPECTED)


def test_schema_error_lists_missing_columns_and_type_mismatches(spark, tmp_path):
    data_dir = write_tables(tmp_path, **INPUT_TABLES)
    invalid_table = pa.table(
        {"call_center": ["east"], "agent_id": ["a1"], "call_date": ["today"]}
    )
    pq.write_table(invalid_table, tmp_path / "call_log.parquet")
    with pytest.raises(SchemaError, match="call_date is string .* status is missing"):
        agent_performance(spark, data_dir)
