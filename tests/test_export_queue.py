from ringledger.functions.urls import ExportPage
from ringledger.jobs.export_queue import ExportQueue
from ringledger.sources.tables import read_table
from tests.comparison import assert_same_rows
from tests.datasets import DAY, make_rows, write_tables


def test_deduplicates_urls_and_quarantines_invalid_requests(spark, tmp_path):
    requests = make_rows(
        "export_requests",
        (1, None, "http://a.example", "2024-1-16"),
        (2, "west", "see https://a.example/x", "2024-01-16"),
        (3, "east", "http://a.example", "2024-01-16"),
        (4, "east", "a.example", "never"),
        (5, "east", "http://a.example", "2024-02-30"),
    )
    users = make_rows(
        "dialer_users", *[("east", "a1", "Ada", team) for team in ("b", "", "b", None)]
    )
    data_dir = write_tables(tmp_path, export_requests=requests, dialer_users=users)
    tables = [
        read_table(spark, data_dir, name)
        for name in ("export_requests", "dialer_users")
    ]
    queue = ExportQueue(spark, f"{tmp_path}/queue")
    for _ in range(2):
        queue.refresh(*tables, ExportPage("p", "x", ["y"], ["z"]))
    url_prefix = f"https://a.example/p?x&query_date={DAY}&end_date={DAY}&y"
    expected = [
        (f"{url_prefix}&z", DAY, 1),
        (f"{url_prefix}&user_group[]=&user_group[]=b&z", DAY, 3),
    ]
    assert_same_rows(queue.queue().collect(), expected)
    assert_same_rows(queue.quarantine().collect(), [(4, "no_host"), (5, "bad_date")])
