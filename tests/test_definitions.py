"""Check that every deterministic plan matches its SQL definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ringledger.catalog import all_plans
from ringledger.definitions import load_definition
from tests.comparison import assert_matches_sql

PLANS = all_plans()


def check(spark, name, data_dir, is_empty):
    result_df = PLANS[name](spark, data_dir)
    if is_empty:
        assert result_df.collect() == []
    else:
        sql = load_definition("daily_report" if name == "report_rows" else name)
        assert_matches_sql(result_df, data_dir, sql)


@pytest.fixture(scope="module")
def checks(request, spark):
    """Run the selected checks concurrently, since a single small Spark job leaves most cores idle."""
    futures = {}
    with ThreadPoolExecutor(4) as pool:
        for item in request.session.items:
            if item.module is request.module:
                name, dataset = item.callspec.params["name"], item.callspec.params.get(
                    "data", "empty"
                )
                data_dir = request.getfixturevalue(f"{dataset}_dir")
                futures[name, dataset] = pool.submit(
                    check, spark, name, data_dir, dataset == "empty"
                )
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(PLANS))
def test_empty_input_returns_no_rows(checks, name):
    checks[name, "empty"].result()
