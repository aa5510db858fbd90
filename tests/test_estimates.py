"""Test sketch-based estimates and sampling against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from ringledger.definitions import load_definition
from ringledger.plans.calls.leads import approx_distinct_leads, approx_overdialed_leads
from ringledger.plans.calls.traffic import call_review_sample
from ringledger.plans.workforce.time_use import approx_wait_quantiles
from tests.comparison import assert_same_rows, run_sql
from tests.datasets import make_call, read_rows, make_rows, write_tables


@pytest.fixture(params=["large", "awkward"])
def data_dir(request):
    """Return each dataset directory. Only the large one pushes the sketches out of exact mode."""
    return request.getfixturevalue(f"{request.param}_dir")


def get_week_start(timestamp):
    return timestamp.date() - timedelta(days=timestamp.weekday())


def test_distinct_leads_are_within_five_percent(spark, data_dir):
    leads = defaultdict(list)
    for row in read_rows(data_dir, "call_log"):
        if row["lead_id"] is not None and row["call_date"]:
            for week in (get_week_start(row["call_date"]), None):
                leads[row["call_center"], week].append(row["lead_id"])
    actual = approx_distinct_leads(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in actual], [(*key, len(ids)) for key, ids in leads.items()]
    )
    for row in actual:
        assert row.approx_leads == pytest.approx(
            len(set(leads[row[:2]])), rel=0.05, abs=2
        )


def test_distinct_lead_sketching_is_idempotent(spark, awkward_dir, tmp_path):
    first, second = (
        approx_distinct_leads(spark, awkward_dir, str(tmp_path)) for _ in range(2)
    )
    assert_same_rows(second.collect(), first.collect())


def test_wait_quantiles_are_within_rank_tolerance(spark, data_dir):
    sql = """SELECT call_center, campaign_id, list(wait_sec ORDER BY wait_sec)
             FROM agent_log WHERE wait_sec IS NOT NULL GROUP BY 1, 2"""
    waits = {
        (site, campaign): values for site, campaign, values in run_sql(data_dir, sql)
    }
    actual = approx_wait_quantiles(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in actual], [(*key, len(v)) for key, v in waits.items()]
    )
    for row in actual:
        values, tolerance = waits[row[:2]], 0.005 * row.waits + 1
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * row.waits <= max_rank + tolerance


def test_overdialed_leads_include_heavy_hitters_and_exclude_infrequent_leads(
    spark, data_dir
):
    dialed = run_sql(
        data_dir, "SELECT call_center, lead_id FROM call_log WHERE lead_id NOTNULL"
    )
    per_lead = Counter(dialed)
    per_site = Counter(site for site, _ in dialed)
    actual = {
        row[:2]: row for row in approx_overdialed_leads(spark, data_dir).collect()
    }
    assert {
        lead for lead, n in per_lead.items() if n >= 0.01 * per_site[lead[0]]
    } <= set(actual)
    for lead, row in actual.items():
        assert row.site_calls == per_site[row.call_center]
        assert per_lead[lead] >= 0.005 * row.site_calls
        assert abs(row.approx_calls - per_lead[lead]) <= 0.005 * row.site_calls


def test_sample_selects_up_to_three_distinct_calls_per_group(spark, data_dir):
    sql = f"""SELECT call_center, login, date_trunc('week', log_date)::DATE, list(call_id)
              FROM ({load_definition("dated_calls")}) WHERE is_human AND login NOTNULL GROUP BY ALL"""
    eligible = {row[:3]: set(row[3]) for row in run_sql(data_dir, sql)}
    sampled = defaultdict(dict)
    for row in call_review_sample(spark, data_dir).collect():
        assert row.eligible_calls == len(eligible[row[:3]])
        sampled[row[:3]][row.pick] = row.call_id
    for group, calls in eligible.items():
        assert sorted(sampled[group]) == [1, 2, 3][: len(calls)]
        assert len(calls & set(sampled[group].values())) == len(sampled[group])


def test_sample_is_uniform_and_deterministic_for_a_seed(spark, tmp_path):
    calls = [make_call(n, "09:00", agent_id=f"a{n // 6}") for n in range(6000)]
    statuses = make_rows("system_statuses", ("east", "NA", "Y"))

    def sample_ids(name, rows, seed):
        data_dir = write_tables(
            tmp_path / name, call_log=rows, system_statuses=statuses
        )
        return {
            row.call_id
            for row in call_review_sample(spark, data_dir, seed=seed).collect()
        }

    sampled = sample_ids("plain", calls, 42)
    assert (
        sampled
        == sample_ids("shuffled", calls[::-1] + calls[:50], 42)
        != sample_ids("other", calls, 43)
    )
    assert all(440 < count < 560 for count in Counter(n % 6 for n in sampled).values())
