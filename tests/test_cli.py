"""Tests for the CLI commands, including consecutive runs against the same data directory."""

import pytest

from ringledger.cli import main
from ringledger.sources.tables import read_table
from ringledger.streaming.landing import CallLanding
from tests.datasets import make_call, read_rows, write_rows, write_tables

LOOKUP_TABLES = (
    "site_registry",
    "dialer_users",
    "system_statuses",
    "campaign_statuses",
)


def run(command):
    main(command.split())


def test_load_fails_when_no_site_is_reachable(spark, awkward_dir, tmp_path):
    data_dir = write_tables(
        tmp_path, site_registry=read_rows(awkward_dir, "site_registry")
    )
    with pytest.raises(SystemExit, match="none of 8 sites"):
        run(f"load --data {data_dir} --site-url jdbc:nowhere://{{server_ip}}")


def test_stream_processes_available_data_and_exits(spark, empty_dir, tmp_path):
    write_rows(
        tmp_path / "call_log" / "1.parquet", "call_log", [make_call(1, "09:00")] * 2
    )
    run(f"stream landing --data {empty_dir} --inbox {tmp_path} --out {tmp_path}/landed")
    assert CallLanding(spark, f"{tmp_path}/landed").read().count() == 1
    write_rows(tmp_path / "call_log" / "2.parquet", "call_log", [make_call(2, "10:00")])
    run(f"stream landing --data {empty_dir} --inbox {tmp_path} --out {tmp_path}/landed")
    run(f"compact landed --job landing --data {tmp_path}")
    landing = CallLanding(spark, f"{tmp_path}/landed")
    assert (len(landing.table.folders), landing.read().count()) == (1, 2)


def test_export_urls_preserve_custom_query_parameter_order(
    spark, awkward_dir, tmp_path
):
    overrides = "--set first_argument=db=0 --set further_arguments=z=1 --set further_arguments=a[]=2"
    run(
        f"plan report_url_manifest --data {awkward_dir} --out {tmp_path}/urls {overrides}"
    )
    urls = [row.url for row in spark.read.parquet(f"{tmp_path}/urls").collect()]
    assert urls and all(
        "php?db=0&query_date" in url and url.endswith("&z=1&a[]=2") for url in urls
    )


def test_plan_settings_are_parsed_and_validated(spark, awkward_dir, capsys):
    run(f"plan agent_performance --data {awkward_dir} --set report_date=2024-01-22")
    assert "2024-01-22" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="no setting day"):
        run(f"plan agent_performance --data {awkward_dir} --set day=2024-01-22")
