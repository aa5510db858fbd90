from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from ringledger.days import DayRange, scheduled_run_time
from ringledger.frames import from_records
from ringledger.functions import labels, times, urls
from ringledger.functions.codes import normalize_code, is_yes
from ringledger.schemas import TEXT, TIMESTAMP_NTZ, build_schema


def assert_expression_results(spark, expression, cases, data_type=TEXT):
    """Assert that an expression on column ``x`` maps each key of ``cases`` to its value."""
    input_df = from_records(
        spark, [{"x": value} for value in cases], build_schema(x=data_type)
    )
    assert dict(input_df.select("x", expression).collect()) == cases


def test_normalize_code_changes_only_case_and_trailing_spaces(spark):
    assert_expression_results(
        spark,
        normalize_code("x"),
        {"a1  ": "A1", " á01": " Á01", "a\t": "A\t", " ": "", None: None},
    )


def test_is_yes_accepts_only_y(spark):
    assert_expression_results(
        spark,
        is_yes("x"),
        {"Y": True, "y ": True, " Y": False, "Yes": False, None: False},
    )


def test_parse_tab_title(spark):
    valid = {
        "05-Jan-2024": date(2024, 1, 5),
        "1-feb-2024": date(2024, 2, 1),
        "29-FEB-2024": date(2024, 2, 29),
    }
    invalid = [
        "Sheet1",
        "31-Feb-2024",
        "05-Jan-24",
        "05-March-2024",
        "05-Jan-2024\n",
        "1-Jan-0000",
    ]
    assert_expression_results(
        spark, labels.parse_tab_title("x"), {**valid, **dict.fromkeys(invalid)}
    )


def test_parse_date_string(spark):
    valid = dict.fromkeys(["2024-03-01", "2024-3-1"], date(2024, 3, 1))
    invalid = [
        "2024",
        "2024-02-30",
        "2024-01-05 10:00:00",
        " 2024-01-05",
        "24-01-05",
        "",
        None,
    ]
    assert_expression_results(
        spark, labels.parse_date_string("x"), {**valid, **dict.fromkeys(invalid)}
    )


def test_workbook_titles(spark):
    title = labels.workbook_title("x", F.lit(date(2024, 2, 29)))
    assert_expression_results(
        spark, title, {"Agents": "Agents Feb-2024", "": " Feb-2024", None: None}
    )


def test_extract_host(spark):
    # The credentials in the fourth URL are fake.
    cases = {
        "https://a.example.com:8443/x": "a.example.com",
        "see http://b.example.org/p": "b.example.org",
        "https://bücher.example/x": "bücher.example",
        "https://u:p@c.example.com": "u",
        "https:///broken then https://D.example.com.": "D.example.com.",
        **dict.fromkeys(["HTTPS://d.example.com", "e.example.com", "", None]),
    }
    assert_expression_results(spark, urls.extract_host("x"), cases)


def test_urls_are_not_percent_encoded(spark):
    url = urls.https_url("x", "report.php", F.lit(["", "group[]=Main St"]))
    assert_expression_results(
        spark, url, {"a.example": "https://a.example/report.php?&group[]=Main St"}
    )


def test_time_functions_ignore_session_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "America/New_York")
    dst_gap_time = datetime(2024, 3, 10, 2, 29, 59, 500_000)
    results = F.struct(
        times.plus_seconds("x", "3600"),
        times.slot_start("slot", 1800),
        times.to_local_time("instant"),
        times.run_time("x"),
        times.week_start("x"),
    )
    df = from_records(
        spark, [{"x": dst_gap_time}], build_schema(x=TIMESTAMP_NTZ)
    ).withColumns(
        {"slot": times.time_slot("x", 1800), "instant": times.to_utc_instant("x")}
    )
    assert tuple(df.select(results).first()[0]) == (
        dst_gap_time.replace(hour=3),
        datetime(2024, 3, 10, 2),
        dst_gap_time,
        datetime(2024, 3, 11, 1),
        date(2024, 3, 4),
    )


def test_seconds_between_rounds_down(spark):
    cases = {
        datetime(2024, 1, 1, 0, 0, 1, 900_000): 1,
        datetime(2023, 12, 31, 23, 59, 59, 9): -1,
    }
    assert_expression_results(
        spark,
        times.seconds_between("TIMESTAMP_NTZ '2024-01-01'", "x"),
        cases,
        TIMESTAMP_NTZ,
    )


def test_day_ranges():
    leap_day = date(2024, 2, 29)
    next_day = date(2024, 3, 1)
    assert DayRange(leap_day, next_day).dates() == [leap_day, next_day]
    assert next_day in DayRange(first=leap_day) and next_day not in DayRange(
        last=leap_day
    )
    assert scheduled_run_time(leap_day) == datetime(2024, 3, 1, 1)
    with pytest.raises(ValueError):
        DayRange(next_day, leap_day)
