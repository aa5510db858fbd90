"""Test loading, reloading, upserting and deduplicating the central table."""

import pytest
from ringledger.jobs import rebuild
from ringledger.jobs.validation import ValidatedLog
from ringledger.sinks.central import CentralTable
from ringledger.sources.tables import read_dialer, read_table
from tests.comparison import assert_same_rows, run_sql
from tests.datasets import DAY, at, make_event, make_rows, write_tables


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


def stop(*args, **kwargs):
    raise SimulatedCrash


def write_three_site_dataset(base_dir, day=DAY, **tables):
    """Write a dataset with one active agent each in east and west, north idle and a west outage."""
    sites = ("east", "west", "north")
    registry = [
        (row_number, site, "192.0.2.1", "Y") for row_number, site in enumerate(sites)
    ]
    return write_tables(
        base_dir / "data",
        site_registry=make_rows("site_registry", *registry),
        site_outages=make_rows("site_outages", (1, "west", "connect", at("00:00"))),
        dialer_users=make_rows(
            "dialer_users", *((site, "a1", "Ada") for site in sites)
        ),
        agent_log=[
            make_event(1, f"{day} 09:00", call_center=site) for site in sites[:2]
        ],
        **tables,
    )


def make_central_table(spark, data_dir, base_dir):
    return CentralTable(
        spark, f"{base_dir}/central", read_table(spark, data_dir, "report_history")
    )


def collect_site_days(job):
    return job.central.read().select("call_center", "log_date").collect()


def assert_fresh_ids(ids, data_dir):
    [(max_id,)] = run_sql(data_dir, "SELECT max(id) FROM report_history")
    assert len(set(ids)) == len(ids)
    assert all(new_id > max_id for new_id in ids)


def test_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    snapshots = []
    for _ in range(2):
        central = make_central_table(spark, awkward_dir, tmp_path)
        rebuild.upsert(read_dialer(spark, awkward_dir), central)
        snapshots.append(central.read().collect())
    assert_same_rows(*snapshots)
    assert len({row.id for row in snapshots[0]}) == len(snapshots[0])


def test_deduplicate_writes_result_and_leaves_no_duplicates(
    spark, awkward_dir, tmp_path
):
    deduped_df = make_central_table(spark, awkward_dir, tmp_path).deduplicate()
    reopened = make_central_table(spark, awkward_dir, tmp_path)
    assert_same_rows(
        reopened.read().collect(), deduped_df.drop("copies", "figures_differ").collect()
    )
    assert reopened.deduplicate().filter("copies > 1").isEmpty()


def test_every_event_is_either_valid_or_quarantined(spark, awkward_dir, tmp_path):
    agent_log = read_table(spark, awkward_dir, "agent_log")
    validated = ValidatedLog(spark, str(tmp_path))
    for _ in range(2):
        validated.refresh(agent_log, read_table(spark, awkward_dir, "dialer_users"))
    valid_rows = validated.clean().collect()
    quarantined_rows = validated.quarantine().drop("reasons", "copies").collect()
    assert valid_rows and quarantined_rows
    assert_same_rows(valid_rows + quarantined_rows, agent_log.distinct().collect())
