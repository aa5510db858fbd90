"""Test that streaming jobs converge to batch results regardless of arrival order or restarts."""

import os
import re
from datetime import timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ringledger.definitions import load_definition
from ringledger.schemas import CALL_LOG, LOG_TIMESTAMP_COLUMNS
from ringledger.sinks.published import PublishedTable, parse_partition_dates
from ringledger.sources.tables import read_flags, read_table
from ringledger.streaming import buckets
from ringledger.streaming.drop_alerts import DropAlerts
from ringledger.streaming.landing import CallLanding
from ringledger.streaming.live_report import LiveReport
from ringledger.streaming.matching import CallEventMatch
from ringledger.streaming.runner import COMPACTION_FAN_IN, read_inbox_stream
from ringledger.streaming.sessions import CallingSessions
from ringledger.streaming.wallboard import Wallboard
from tests.comparison import assert_same_rows, run_sql
from tests.datasets import (
    DAY,
    at,
    make_call,
    make_event,
    read_rows,
    make_rows,
    write_rows,
    write_tables,
)


class Inbox:
    """Test harness that writes input files and restarts the streaming job for each delivery."""

    def __init__(self, spark, base_dir, monkeypatch):
        self.spark = spark
        self.folder = base_dir
        self.monkeypatch = monkeypatch
        self.numbers = count()
        for log in LOG_TIMESTAMP_COLUMNS:
            (base_dir / log).mkdir()
        self.calls, self.events = (
            read_inbox_stream(spark, str(base_dir / log), log)
            for log in LOG_TIMESTAMP_COLUMNS
        )

    def feed(self, job_class, *inputs):
        self.job_class, self.inputs = job_class, inputs

    def deliver(self, calls=(), events=(), stops=0):
        """Run the job on new rows and return all rows in its output table.

        Simulate ``stops`` crashes before the successful run. Each crash occurs just after
        publishing to a table and before Spark commits the batch to the checkpoint.
        """
        for log, rows in zip(LOG_TIMESTAMP_COLUMNS, (calls, events)):
            write_rows(
                self.folder / log / f"{next(self.numbers)}.parquet", log, list(rows)
            )
        for _ in range(stops):
            with self.monkeypatch.context() as patch:
                patch.setattr(
                    PublishedTable, "publish", self._dying(PublishedTable.publish)
                )
                with pytest.raises(StreamingQueryException, match="power cut"):
                    self._run()
        return self._run().read().collect()

    def open_job(self):
        return self.job_class(self.spark, str(self.folder / "job"))

    def folders(self):
        return {folder for table in self.open_job().tables for folder in table.folders}

    def _run(self):
        job, self.opened, original_read_folders = (
            self.open_job(),
            set(),
            PublishedTable.read_folders,
        )

        def track_folder_reads(table, folders):
            self.opened.update(folders)
            return original_read_folders(table, folders)

        with self.monkeypatch.context() as patch:
            patch.setattr(PublishedTable, "read_folders", track_folder_reads)
            query = job.start(*self.inputs)
            query.awaitTermination()
        self.rows_read = sum(progress.numInputRows for progress in query.recentProgress)
        return job

    @staticmethod
    def _dying(publish):
        def publish_then_fail(*args, **kwargs):
            publish(*args, **kwargs)
            raise RuntimeError("power cut")

        return publish_then_fail


@pytest.fixture
def inbox(spark, tmp_path, monkeypatch, configure):
    configure("spark.sql.shuffle.partitions", "2")
    return Inbox(spark, tmp_path, monkeypatch)


@pytest.fixture
def flags(spark, tmp_path):
    statuses = make_rows(
        "system_statuses", ("east", "SALE", "Y", "Y"), ("east", "NI", "Y", "N")
    )
    return read_flags(
        spark, write_tables(tmp_path / "lookups", system_statuses=statuses)
    )


def test_live_report_matches_batch_report(spark, inbox, awkward_dir):
    users_df = read_table(spark, awkward_dir, "dialer_users")
    inbox.feed(
        LiveReport, inbox.calls, inbox.events, users_df, read_flags(spark, awkward_dir)
    )
    calls, events = (read_rows(awkward_dir, log) for log in LOG_TIMESTAMP_COLUMNS)
    assert inbox.deliver(calls[:700]) == []
    inbox.deliver(calls[700:1200], events[:900], stops=1)
    actual = inbox.deliver(calls[1200:], events[900:])
    assert_same_rows(actual, run_sql(awkward_dir, load_definition("daily_report")))


def test_live_report_handles_empty_users_table(spark, inbox, flags, empty_dir):
    users_df = read_table(spark, empty_dir, "dialer_users")
    inbox.feed(LiveReport, inbox.calls, inbox.events, users_df, flags)
    assert inbox.deliver([make_call(1, "09:00")], [make_event(1, "09:00")]) == []


def test_landing_deduplicates_calls_across_batches(inbox, awkward_dir):
    inbox.feed(CallLanding, inbox.calls)
    calls = read_rows(awkward_dir, "call_log")
    inbox.deliver(calls[:600])
    inbox.deliver(calls[600:], stops=1)
    actual = inbox.deliver(calls[:50])
    sql = f"""SELECT DISTINCT {", ".join(CALL_LOG.names)}, call_date::DATE,
                     (written_at > call_date::DATE + INTERVAL 25 HOUR) IS true FROM call_log"""
    assert_same_rows(actual, run_sql(awkward_dir, sql))


def test_batch_is_scanned_once_for_sizing_and_once_for_writing(inbox, monkeypatch):
    monkeypatch.setattr(buckets, "TASK_ROWS", 50)
    inbox.feed(CallLanding, inbox.calls)
    calls = [make_call(1000 * n, f"2024-01-1{n % 3} 09:00") for n in range(200)]
    assert len(inbox.deliver(calls)) == len(calls)
    assert inbox.rows_read == 2 * len(calls)


@pytest.mark.parametrize("copies", [0, 2000])
def test_skewed_bucket_is_split_evenly_across_tasks(inbox, monkeypatch, copies):
    monkeypatch.setattr(buckets, "TASK_ROWS", 1000)
    inbox.feed(CallLanding, inbox.calls)
    calls = [
        make_call(call_id, "09:00")
        for call_id in (*range(3000), *range(5000, 5_005_000, 5000))
    ]
    assert len(inbox.deliver([*calls, *[calls[-1]] * copies])) == len(calls)
    file_row_counts = [
        pq.read_metadata(file).num_rows
        for file in inbox.folder.glob("job/*/*/*.parquet")
    ]
    assert len(file_row_counts) == (len(calls) + copies) // 1000
    assert max(file_row_counts) < 1.2 * len(calls) / len(file_row_counts)


def test_landing_handles_edge_cases_with_multiple_write_tasks(inbox, monkeypatch):
    monkeypatch.setattr(buckets, "TASK_ROWS", 3)
    inbox.feed(CallLanding, inbox.calls)
    assert inbox.deliver() == []
    null_key_calls = [
        {**make_call(1, "09:00"), "call_id": None},
        make_call(2, "09:00", call_center=None),
    ]
    keyed_calls = [
        make_call(3, "09:00", "NI"),
        make_call(3, "09:00", None),
        make_call(4, None),
        make_call(4, "1970-01-01 09:00"),
        make_call(5, "1969-12-31 09:00", "", call_center=""),
        {**make_call(9000, "09:00"), "written_at": None},
    ]
    inbox.deliver([*null_key_calls, *keyed_calls] * 2)
    actual = inbox.deliver(
        [*null_key_calls, *keyed_calls, make_call(3, "09:00", "SALE")]
    )
    # Rows with a null key column cannot be deduplicated across batches.
    expected = [
        tuple(row.get(name) for name in CALL_LOG.names)
        for row in [*null_key_calls * 2, *keyed_calls]
    ]
    assert_same_rows([row[: len(CALL_LOG)] for row in actual], expected)


def test_landing_ingests_file_with_old_modification_time(inbox):
    inbox.feed(CallLanding, inbox.calls)
    inbox.deliver([make_call(1, "09:00")])
    restored_path = inbox.folder / "call_log" / "restored.parquet"
    write_rows(restored_path, "call_log", [make_call(2, "09:00")])
    os.utime(restored_path, (86400, 86400))
    assert len(inbox.deliver()) == 2


def test_late_call_merges_sessions_across_midnight(inbox):
    inbox.feed(CallingSessions, inbox.calls)
    before_midnight = make_call(1, "23:40", "drop")
    after_midnight = make_call(2, "2024-01-16 00:10", agent_id="A1 ")
    after_gap = make_call(3, "2024-01-16 00:25:00.000001")
    assert (
        len(
            inbox.deliver(
                [before_midnight, after_midnight, after_gap, make_call(4, None)]
            )
        )
        == 3
    )
    expected = [
        ("east", "A1", before_midnight["call_date"], after_midnight["call_date"], 3, 1),
        ("east", "A1", after_gap["call_date"], after_gap["call_date"], 1, 0),
    ]
    assert_same_rows(
        inbox.deliver([make_call(5, "23:55"), before_midnight], stops=2), expected
    )
    assert_same_rows(inbox.deliver([after_midnight]), expected)


def test_call_after_midnight_extends_previous_day_session(inbox):
    inbox.feed(CallingSessions, inbox.calls)
    inbox.deliver([make_call(1, "23:50")])
    [session] = inbox.deliver([make_call(2, "2024-01-16 00:05")])
    assert session.calls == 2


def test_matcher_joins_calls_and_events_in_either_arrival_order(inbox):
    inbox.feed(CallEventMatch, inbox.calls, inbox.events)
    first_call = make_call(1, "23:30", "ni ")
    early_event = make_event(20, "08:00", "a", call_id=2)
    unmatched_rows = inbox.deliver([first_call], [early_event, make_event(21, "23:30")])
    assert_same_rows(unmatched_rows, [("east", 1, None, at("23:30"), "NI", None, None)])
    late_events = [
        make_event(10, "2024-01-16 00:30", "SALE", call_id=1),
        make_event(11, "2024-01-16 00:30:01", call_id=1),
        make_event(12, "23:30", call_id=1, call_center="west"),
    ]
    inbox.deliver(events=late_events[:2], stops=2)
    actual = inbox.deliver(
        [first_call, make_call(2, "09:00"), make_call(3, "09:00")],
        [early_event, *late_events],
    )
    expected = [
        ("east", 1, 10, at("23:30"), "NI", "SALE", 0),
        ("east", 2, 20, at("09:00"), "NA", "A", 0),
        ("east", 3, None, at("09:00"), "NA", None, None),
    ]
    assert_same_rows(actual, expected)


def test_matcher_stores_batch_with_one_shuffle_and_matches_with_one_join(
    inbox, configure, monkeypatch, capsys
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    inbox.feed(CallEventMatch, inbox.calls, inbox.events)
    inbox.deliver([make_call(1, "09:00")], [make_event(20, "09:00", call_id=2)])
    plans, original_stage = [], PublishedTable.stage

    def explain_and_stage(table, df):
        df.explain()
        plans.append(capsys.readouterr().out)
        return original_stage(table, df)

    monkeypatch.setattr(PublishedTable, "stage", explain_and_stage)
    pairs = inbox.deliver(
        [make_call(1, "09:00"), make_call(2, "09:00")],
        [make_event(10, "09:00", call_id=1)],
    )
    assert sorted((pair.call_id, pair.event_id) for pair in pairs) == [(1, 10), (2, 20)]
    arrivals_plan, matches_plan = plans
    assert arrivals_plan.count("Exchange") == 1
    assert len(re.findall(r"Join \[[^\]]*call_id", matches_plan)) == 1


def test_matches_are_unchanged_with_multiple_write_tasks(inbox, monkeypatch):
    monkeypatch.setattr(buckets, "TASK_ROWS", 50)
    inbox.feed(CallEventMatch, inbox.calls, inbox.events)
    call_ids = [-(2**63), *range(-70, 70), 2**63 - 1]
    calls = [make_call(call_id, "09:00") for call_id in call_ids]
    events = [
        make_event(n, "09:30", call_id=call_id)
        for n, call_id in enumerate(call_ids * 2)
    ]
    inbox.deliver(calls[::2], events[::3])
    inbox.deliver([*calls[::3], calls[3]], events[1::3])
    pairs = inbox.deliver([*calls, *[calls[1]] * 500], events[2::3])
    expected = sorted((row["call_id"], row["event_id"]) for row in events)
    assert sorted((pair.call_id, pair.event_id) for pair in pairs) == expected


def test_arrival_files_are_sorted_by_record_type_before_and_after_compaction(inbox):
    inbox.feed(CallEventMatch, inbox.calls, inbox.events)
    for start_id in (0, 1):
        ids = range(start_id, 100_000, 5000)
        inbox.deliver(
            [make_call(n, "09:00") for n in ids],
            [make_event(n, "09:00", call_id=n) for n in ids],
        )
    inbox.open_job().seen.compact()
    files = list(inbox.folder.glob("job/arrivals/*/*/*.parquet"))
    assert len(files) == 3
    for file in files:
        is_call = pq.ParquetFile(file).read(["is_call"])["is_call"].to_pylist()
        assert is_call == sorted(is_call)


def test_batch_without_prior_state_is_scanned_once_per_join_side(
    inbox, monkeypatch, capsys
):
    inbox.feed(CallEventMatch, inbox.calls, inbox.events)
    original_append = PublishedTable.append

    def explain_and_append(table, df, **kwargs):
        df.explain()
        original_append(table, df, **kwargs)

    monkeypatch.setattr(PublishedTable, "append", explain_and_append)
    [pair] = inbox.deliver(
        [make_call(1, "09:00")], [make_event(10, "09:00", call_id=1)]
    )
    assert pair.event_id == 10
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 2 and "Broadcast" not in plan


def test_matcher_handles_edge_cases_when_state_is_compacted_before_retry(
    inbox, monkeypatch
):
    inbox.feed(CallEventMatch, inbox.calls, inbox.events)
    calls = [
        make_call(1, "09:00", None),
        make_call(1, "09:00", "NI"),
        make_call(2, "09:00", call_center=None),
    ]
    inbox.deliver([*calls, *calls, make_call(3, None), make_call(None, "09:00")])
    events = [
        make_event(1, "09:00", "", call_id=1),
        make_event(None, "09:00", None, call_id=1),
        make_event(2, "09:00", call_id=2, call_center=None),
        make_event(3, None, call_id=1),
    ]
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="by zero"
    ):
        patch.setattr(PublishedTable, "append", lambda *args, **kwargs: 1 / 0)
        inbox.deliver(events=events * 2)
    inbox.open_job().seen.compact()
    expected = [
        ("east", 1, event_id, at("09:00"), call_status, event_status, 0)
        for call_status in (None, "NI")
        for event_id, event_status in ((1, ""), (None, None))
    ]
    assert_same_rows(
        inbox.deliver(), [*expected, (None, 2, None, at("09:00"), "NA", None, None)]
    )


def test_late_event_does_not_overwrite_newer_wallboard_event(inbox, flags):
    inbox.feed(Wallboard, inbox.events, flags)
    inbox.deliver(
        events=[make_event(1, "2024-01-14 09:00", "SALE"), make_event(3, "10:00", None)]
    )
    late_events = [make_event(2, "10:00", "sale")] * 2 + [
        make_event(4, "2024-01-14 23:00", "SALE")
    ]
    actual = inbox.deliver(events=late_events, stops=1)
    assert_same_rows(actual, [("east", "A1", at("10:00"), None, 3, 2)])
    actual = inbox.deliver(events=[make_event(5, "2024-01-16 08:00", "ni")])
    assert_same_rows(actual, [("east", "A1", at("2024-01-16 08:00"), "NI", 1, 0)])


def test_alerts_are_emitted_immediately_and_retracted_when_drop_rate_falls(
    inbox, flags, configure
):
    configure("spark.sql.session.timeZone", "Asia/Kathmandu")
    inbox.feed(DropAlerts, inbox.calls, flags)
    dropped_calls = [make_call(1, "09:00", "DROP"), make_call(2, "09:44", "drop")]
    too_late_call = make_call(3, "09:10", "DROP", written_at=at("11:10:01"))
    window_starts = (at("08:45"), at("09:00"))
    expected = [
        ("east", start, start + timedelta(hours=1), 2, 2, 1.0)
        for start in window_starts
    ]
    assert_same_rows(
        inbox.deliver([*dropped_calls, too_late_call, make_call(4, "09:20", "A")]),
        expected,
    )
    answered_calls = [make_call(10 + n, "09:50", "NI") for n in range(65)]
    assert_same_rows(
        inbox.deliver([*answered_calls, dropped_calls[0]], stops=1), expected[:1]
    )


def test_late_arriving_files_trigger_alerts(inbox, flags):
    inbox.feed(DropAlerts, inbox.calls, flags)
    for call_id in (1, 2):
        assert inbox.deliver([make_call(call_id, "2024-06-01 09:00", "NI")]) == []
    assert (
        len(
            inbox.deliver(
                [make_call(3, "09:00", "DROP"), make_call(4, "09:00", "DROP")]
            )
        )
        == 4
    )


def test_alerts_are_independent_of_batch_boundaries(
    spark, inbox, awkward_dir, tmp_path
):
    flags = read_flags(spark, awkward_dir)
    calls = read_rows(awkward_dir, "call_log")
    inbox.feed(DropAlerts, inbox.calls, flags)
    calls.sort(key=lambda row: (row["call_center"], row["written_at"]), reverse=True)
    for start in range(0, len(calls), 700):
        incremental_alerts = inbox.deliver(calls[start : start + 700])
    single_batch_job = DropAlerts(spark, str(tmp_path / "at-once"))
    single_batch_job.start(inbox.calls, flags).awaitTermination()
    assert incremental_alerts
    assert_same_rows(incremental_alerts, single_batch_job.read().collect())


@pytest.mark.parametrize("job", [LiveReport, CallingSessions, CallEventMatch])
def test_late_row_does_not_read_or_rewrite_unrelated_partitions(
    spark, inbox, flags, awkward_dir, job
):
    inputs = [
        inbox.calls,
        inbox.events,
        read_table(spark, awkward_dir, "dialer_users"),
        flags,
    ]
    inbox.feed(
        job, *inputs[: {LiveReport: 4, CallingSessions: 1, CallEventMatch: 2}[job]]
    )
    other_day_calls = [
        make_call(1, "2024-01-10 09:00"),
        make_call(2, "2024-01-20 09:00"),
    ]
    inbox.deliver([*other_day_calls, make_call(3, "09:00", call_center="west")])
    unrelated_folders = inbox.folders()
    inbox.deliver([make_call(4, "09:00")], [make_event(4, "09:00", call_id=5)])
    folders_before = inbox.folders()
    inbox.deliver([make_call(5, "09:05", written_at=at("2024-02-15 00:00"))])
    assert not inbox.opened & unrelated_folders
    assert folders_before < inbox.folders() and parse_partition_dates(
        inbox.folders() - folders_before
    ) == {DAY}


def test_late_call_merges_into_multi_day_session(inbox):
    inbox.feed(CallingSessions, inbox.calls)
    inbox.deliver(
        [make_call(n, str(at("00:00") + n * timedelta(minutes=15))) for n in range(500)]
    )
    [session] = inbox.deliver([make_call(500, "00:01")])
    assert session.calls == 501


def test_retracted_session_stays_retracted_when_scanned_for_other_updates(inbox):
    inbox.feed(CallingSessions, inbox.calls)
    inbox.deliver([make_call(1, "09:00"), make_call(2, "09:00", agent_id="b2")])
    inbox.deliver([make_call(3, "09:05")])
    inbox.deliver([make_call(4, "09:10"), make_call(5, "09:05", agent_id="b2")])
    sessions = inbox.deliver(
        [make_call(6, "2024-01-20 09:00"), make_call(7, "09:10", agent_id="b2")]
    )
    assert sorted((s.agent_id, s.calls) for s in sessions) == [
        ("A1", 1),
        ("A1", 3),
        ("B2", 3),
    ]


def test_many_small_batches_are_compacted_and_still_deduplicated(spark, inbox):
    calls = [make_call(n, f"09:{n:02d}") for n in range(COMPACTION_FAN_IN + 1)]
    for row in calls:
        write_rows(
            inbox.folder / "call_log" / f"call-{row['call_id']}.parquet",
            "call_log",
            [row],
        )
    inbox.feed(
        CallingSessions,
        read_inbox_stream(spark, str(inbox.folder / "call_log"), "call_log", 1),
    )
    [session] = inbox.deliver(calls[:2])
    for table in inbox.open_job().tables:
        assert len(table.folders) == len(table.details) <= 2
        table.compact()
    assert len(inbox.folders()) == 2 and inbox.deliver(calls) == [session]
    assert session.calls == len(calls)


def test_job_fails_when_table_is_ahead_of_checkpoint(spark, inbox):
    CallLanding(spark, str(inbox.folder / "job")).table.publish([], batch_id=5)
    inbox.feed(CallLanding, inbox.calls)
    with pytest.raises(StreamingQueryException, match="at batch 5"):
        inbox.deliver([make_call(1, "09:00")])
