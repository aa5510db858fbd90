"""Test that table writes are atomic and affect only the targeted partitions."""

import csv
from datetime import date
from pathlib import Path

import pytest

from ringledger.files import materialize, partition_folder, create_scratch_dir
from ringledger.frames import from_records
from ringledger.schemas import BIGINT, DATE, REPORT, TEXT, build_schema
from ringledger.sinks.published import (
    PublishedTable,
    SiteDayTable,
    list_obsolete_folders,
)
from ringledger.sinks.workbooks import WorkbookSink
from ringledger.sources.tables import read_table
from tests.comparison import assert_same_rows

SCHEMA = build_schema(call_center=TEXT, log_date=DATE, value=BIGINT)
MONDAY = date(2024, 1, 15)
TUESDAY = date(2024, 1, 16)


def make_df(spark, *rows):
    return from_records(spark, [dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def stored(spark, path):
    return PublishedTable(spark, str(path), SCHEMA).read().collect()


def test_staged_rows_stay_invisible_until_published(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path), SCHEMA)
    staged = table.stage(make_df(spark, ("east", MONDAY, 1), ("east", None, 2)))
    assert stored(spark, tmp_path) == []
    table.publish(staged, mark=7)
    assert_same_rows(stored(spark, tmp_path), [("east", MONDAY, 1), ("east", None, 2)])
    assert PublishedTable(spark, str(tmp_path), SCHEMA).notes == {"mark": 7}


def test_replace_can_clear_partition_and_preserves_reader_snapshot(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path), SCHEMA)
    table.append(make_df(spark, ("east", MONDAY, 1), ("east", TUESDAY, 2)))
    snapshot_df = table.read()
    table.replace(make_df(spark), [MONDAY])
    assert_same_rows(stored(spark, tmp_path), [("east", TUESDAY, 2)])
    assert snapshot_df.count() == 2


def test_replaced_and_orphaned_folders_are_listed_but_not_deleted(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path), SCHEMA)
    table.append(make_df(spark, ("east", MONDAY, 1), ("east", TUESDAY, 2)))
    [replaced] = table.folders_of([MONDAY])
    table.replace(make_df(spark, ("east", MONDAY, 3)), [MONDAY])
    [orphaned] = table.stage(make_df(spark, ("east", MONDAY, 4)))
    obsolete = set(map(Path, list_obsolete_folders(spark, str(tmp_path))))
    assert obsolete == {tmp_path / replaced, (tmp_path / orphaned).parent}
    assert all(folder.exists() for folder in obsolete)


def test_second_concurrent_writer_fails(spark, tmp_path):
    first, second = (PublishedTable(spark, str(tmp_path), SCHEMA) for _ in range(2))
    first.append(make_df(spark, ("east", MONDAY, 1)))
    with pytest.raises(FileExistsError):
        second.append(make_df(spark, ("west", MONDAY, 2)))
    assert_same_rows(stored(spark, tmp_path), [("east", MONDAY, 1)])


def test_upsert_replaces_only_matching_site_days(spark, tmp_path):
    table = SiteDayTable(spark, str(tmp_path), SCHEMA)
    unchanged = [("007", TUESDAY, 1), ("", MONDAY, 1), ("a/b=c %41 ", None, 1)]
    updates = [("007", MONDAY, 2), ("007", None, 2)]
    table.append(make_df(spark, *unchanged, ("007", MONDAY, 1), ("007", None, 1)))
    table.upsert(make_df(spark, *updates), key=["log_date", "call_center"])
    assert_same_rows(table.read().collect(), unchanged + updates)


def test_partition_folder_names_match_spark_output(spark, tmp_path):
    names = [
        "",
        "星 é",
        "".join(map(chr, range(1, 48))),
        "".join(map(chr, range(48, 128))),
    ]
    df = make_df(spark, *((name, MONDAY, 1) for name in names))
    df.write.partitionBy("call_center").parquet(str(tmp_path / "table"))
    written = {
        folder.name for folder in (tmp_path / "table").iterdir() if folder.is_dir()
    }
    assert written == {partition_folder("call_center", name) for name in names}


def test_workbook_export_round_trips_and_is_idempotent(spark, awkward_dir, tmp_path):
    history_df = read_table(spark, awkward_dir, "report_history", REPORT.names)
    WorkbookSink(spark, str(tmp_path)).export(history_df, "Night team")
    WorkbookSink(spark, str(tmp_path)).export(
        history_df.filter("year(log_date) = 2024"), "Night team"
    )
    workbooks = WorkbookSink(spark, str(tmp_path))
    assert_same_rows(
        workbooks.read().select(*REPORT.names).collect(), history_df.collect()
    )
    [tab] = [
        Path(folder)
        for folder in workbooks.locations()
        if "tab_title=08-Jan-2024" in folder
    ]
    assert tab.parent.name == "workbook_title=Night team Jan-2024"
    assert next(tab.glob("*.csv")).read_text().startswith(",".join(REPORT.names) + "\n")


def test_reexporting_a_day_replaces_only_its_tab(spark, awkward_dir, tmp_path):
    history_df = read_table(spark, awkward_dir, "report_history", REPORT.names)
    history_df = history_df.filter("log_date >= DATE '2024-01-08'")
    reexport_df = history_df.filter(
        "log_date = DATE '2024-01-14' AND call_center = 'east'"
    )
    for report_df in (history_df, reexport_df):
        WorkbookSink(spark, str(tmp_path)).export(report_df, "A/B")
    expected_df = history_df.filter("log_date != DATE '2024-01-14'").union(reexport_df)
    actual_df = WorkbookSink(spark, str(tmp_path)).read().select(*REPORT.names)
    assert_same_rows(actual_df.collect(), expected_df.collect())

    def read_csv(path):
        with path.open(newline="") as csv_file:
            return list(csv.DictReader(csv_file))

    index = {
        tab["tab_title"]: tab for tab in read_csv(max(tmp_path.glob("index/*.csv")))
    }
    files = (tmp_path / index["14-Jan-2024"]["folder"]).glob("*.csv")
    assert sum(len(read_csv(file)) for file in files) == reexport_df.count()
    assert index["08-Jan-2024"]["workbook_title"] == "A/B Jan-2024"
    [replaced] = list_obsolete_folders(spark, str(tmp_path))
    assert replaced.endswith("tab_title=14-Jan-2024")


def test_compaction_leaves_one_folder_per_partition_and_is_crash_safe(
    spark, tmp_path, monkeypatch
):
    table = PublishedTable(spark, str(tmp_path), SCHEMA)
    repeated_rows = [("east", MONDAY, 1), ("", None, 2)]
    single_row = (None, TUESDAY, 3)
    for rows in (repeated_rows, repeated_rows, repeated_rows, [single_row]):
        table.append(make_df(spark, *rows))
    folders_before = table.pieces()
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(PublishedTable, "publish", lambda *_: 1 / 0)
        table.compact()
    table = PublishedTable(spark, str(tmp_path), SCHEMA)
    assert table.pieces() == folders_before
    for _ in range(2):
        table.compact()
        assert (table.version, len(table.folders)) == (5, 3)
    assert table.folders_of([TUESDAY]) == folders_before[f"log_date={TUESDAY}"]
    table.append(make_df(spark, *repeated_rows))
    assert_same_rows(stored(spark, tmp_path), [*repeated_rows * 4, single_row])


def test_scratch_files_are_written_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert create_scratch_dir(spark, "test") != create_scratch_dir(spark, "test")
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
    assert sorted(row.id for row in materialized_df.collect()) == [0, 1, 2]
