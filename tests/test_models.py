"""Test models against Python reference implementations or by accuracy on held-out data."""

import json
import math
from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pytest

from ringledger.definitions import load_definition
from ringledger.models.attrition import agent_attrition_model
from ringledger.models.booking_strength import campaign_adjusted_bookings
from ringledger.models.forecast import site_volume_forecast
from ringledger.models.human_answer import call_features, human_answer_model
from ringledger.models.sale_outlook import status_sale_outlook
from ringledger.models.segments import agent_segments
from ringledger.sources.tables import read_system_flags, read_table
from tests.comparison import assert_same_rows, run_sql
from tests.datasets import make_call, make_event, read_rows, make_rows, write_tables


def select(data_dir, columns, source, clauses=""):
    return run_sql(
        data_dir, f"SELECT {columns} FROM ({load_definition(source)}) {clauses}"
    )


def test_booking_strength(spark, data_dir):
    events = select(
        data_dir,
        "DISTINCT event_id, (call_center, login), (call_center, campaign_id), is_sale",
        "coded_events",
        "WHERE login NOTNULL AND campaign_id NOTNULL AND code NOTNULL",
    )
    event_counts = Counter(agent for _, agent, _, _ in events)
    agent_sales = Counter(agent for _, agent, _, is_sale in events if is_sale)
    campaign_sales = Counter(campaign for _, _, campaign, is_sale in events if is_sale)
    strength = dict.fromkeys(event_counts, 1.0)
    for _ in range(20):
        exposure, expected_sales = defaultdict(float), defaultdict(float)
        for _, agent, campaign, _ in events:
            exposure[campaign] += strength[agent]
        for _, agent, campaign, _ in events:
            expected_sales[agent] += campaign_sales[campaign] / exposure[campaign]
        strength = {
            agent: (agent_sales[agent] + 1) / (expected_sales[agent] + 1)
            for agent in event_counts
        }
    assert_same_rows(
        campaign_adjusted_bookings(spark, data_dir).collect(),
        [
            (*a, event_counts[a], agent_sales[a], expected_sales[a], strength[a])
            for a in event_counts
        ],
    )


def test_sale_outlook(spark, data_dir):
    next_code_sql = "lead(code) OVER (PARTITION BY call_center, lead_id ORDER BY call_date, call_id)"
    transitions, sale_prob = defaultdict(Counter), {}
    for site, code, is_sale, next_code in select(
        data_dir,
        f"call_center, code, is_sale, {next_code_sql}",
        "dated_calls",
        "WHERE lead_id NOTNULL AND code NOTNULL",
    ):
        transitions[site, code][site, next_code] += 1
        sale_prob[site, code] = float(is_sale)
    non_sale_states = [state for state in sale_prob if not sale_prob[state]]
    for state in non_sale_states * 400:
        outgoing = transitions[state]
        sale_prob[state] = (
            sum(n * sale_prob.get(dst, 0) for dst, n in outgoing.items())
            / outgoing.total()
        )
    actual = status_sale_outlook(spark, data_dir).collect()
    expected = [
        (*s, transitions[s].total(), transitions[s][s[0], None], sale_prob[s])
        for s in transitions
    ]
    assert_same_rows(actual, expected)
    assert all(row.sale_chance == 0 for row in actual if not sale_prob[row[:2]])


def test_forecast_beats_the_baseline(spark, large_dir):
    forecasts = site_volume_forecast(spark, large_dir).collect()
    daily_calls = Counter(select(large_dir, "call_center, log_date", "dated_calls"))
    assert len(forecasts) == 7 * len({site for site, _ in daily_calls})
    for row in forecasts:
        assert row.actual_calls == daily_calls[row[:2]]
        training_calls = sum(
            daily_calls[row.call_center, date(2024, 1, day)] for day in range(8, 29)
        )
        assert row.baseline_calls == pytest.approx(training_calls / 21)
    error = sum(abs(row.forecast_calls - row.actual_calls) for row in forecasts)
    assert error < 0.75 * sum(
        abs(row.baseline_calls - row.actual_calls) for row in forecasts
    )


def test_forecast_has_no_leakage_from_holdout_week(spark, awkward_dir, tmp_path):
    calls = read_rows(awkward_dir, "call_log")
    history = [
        row
        for row in calls
        if row["call_date"] and row["call_date"] < datetime(2024, 1, 29)
    ]
    new_site_call = make_call(1, "2024-01-30 09:00", call_center="new")
    forecasts = (
        site_volume_forecast(spark, data_dir).drop("actual_calls").collect()
        for data_dir in (
            awkward_dir,
            write_tables(tmp_path, call_log=[*history, new_site_call]),
        )
    )
    assert_same_rows(*forecasts)


def test_segments_have_low_within_cluster_variance(spark, sample_dir):
    actual = agent_segments(spark, sample_dir).collect()
    sql = f"""SELECT call_center, login, count(*), avg(talk_sec), avg(wait_sec), avg(pause_sec)
              FROM (SELECT DISTINCT * FROM ({load_definition("coded_events")}))
              WHERE login NOTNULL AND talk_sec = talked AND wait_sec = waited AND pause_sec = paused
              GROUP BY 1, 2 HAVING count(*) >= 20"""
    assert_same_rows([row[:6] for row in actual], run_sql(sample_dir, sql))

    points, labels = np.array([row[3:6] for row in actual]), np.array(
        [row[6] for row in actual]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == {0, 1, 2, 3}
    centers = np.array([points[labels == n].mean(axis=0) for n in range(4)])
    distances = ((points[:, None] - centers) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((points - centers[labels]) ** 2).sum() <= 0.6 * (points**2).sum()


def test_identical_agents_share_a_segment(spark, tmp_path):
    events = [make_event(n, "09:00", agent_id=f"a{n % 2}") for n in range(40)]
    actual = agent_segments(spark, write_tables(tmp_path, agent_log=events)).collect()
    assert [row.segment for row in actual] == [0, 0]


def log_loss(labels, probabilities):
    return -np.mean(
        [math.log(p if label else 1 - p) for label, p in zip(labels, probabilities)]
    )


def test_answer_model_beats_the_baseline(spark, sample_dir, tmp_path):
    predictions = human_answer_model(spark, sample_dir, path=str(tmp_path)).collect()
    holdout_filter = "WHERE log_date >= '2024-01-29'"
    expected = select(
        sample_dir, "call_center, call_id, is_human", "dated_calls", holdout_filter
    )
    assert_same_rows([row[:3] for row in predictions], expected)

    [(base_rate,)] = select(
        sample_dir,
        "avg(is_human::INT)",
        "dated_calls",
        holdout_filter.replace(">=", "<"),
    )
    labels = [row.is_human for row in predictions]
    losses = {
        "log_loss": log_loss(labels, [row.probability for row in predictions]),
        "baseline_log_loss": log_loss(labels, [base_rate] * len(predictions)),
    }
    assert losses["log_loss"] < 0.99 * losses["baseline_log_loss"]
    assert json.loads((tmp_path / "quality.json").read_text()) == pytest.approx(losses)


def test_answer_model_scores_calls_with_unseen_feature_values(spark, tmp_path):
    unseen = make_call(1, "2024-01-30 03:00", None, call_center="new", lead_id=None)
    data_dir = write_tables(tmp_path, call_log=[make_call(1, "09:00"), unseen, unseen])
    [row] = human_answer_model(spark, data_dir).collect()
    assert 0 < row.probability < 1 and row.is_human is False


def test_call_features_use_only_strictly_earlier_calls(spark, tmp_path):
    calls = [
        make_call(1, "09:00", "NI"),
        make_call(2, "09:00", "NI"),
        make_call(3, "09:01"),
        make_call(4, "11:00"),
    ]
    calls.append(make_call(5, "12:00", lead_id=None))
    statuses = make_rows("system_statuses", ("east", "NI", "Y"))
    data_dir = write_tables(tmp_path, call_log=calls * 2, system_statuses=statuses)
    features_df = call_features(
        read_table(spark, data_dir, "call_log"), read_system_flags(spark, data_dir)
    )
    lead_records = dict(features_df.select("call_id", "lead_record").collect())
    assert lead_records == {1: "0 of 0", 2: "0 of 0", 3: "2 of 2", 4: "2 of 3", 5: None}


def test_attrition_model_ranks_churned_agents_higher(spark, large_dir, tmp_path):
    predictions = agent_attrition_model(spark, large_dir, path=str(tmp_path)).collect()
    agent_activity = select(
        large_dir,
        """call_center, agent_id, count(*) FILTER (log_date < '2024-01-01'),
           count(*) FILTER (log_date >= '2024-01-01') = 0""",
        "latest_history",
        "WHERE log_date BETWEEN '2023-12-18' AND '2024-01-14' GROUP BY 1, 2",
    )
    active_sites = {site for site, _, _, has_left in agent_activity if not has_left}
    expected = [row for row in agent_activity if row[2] and row[0] in active_sites]
    assert_same_rows([row[:4] for row in predictions], expected)

    churned, retained = (
        np.array([r.risk for r in predictions if r.has_left == label])
        for label in (1, 0)
    )
    auc = (np.sign(churned[:, None] - retained).mean() + 1) / 2
    assert auc >= 0.75
    metrics = json.loads((tmp_path / "quality.json").read_text())
    assert metrics == pytest.approx({"area_under_roc": auc})


def test_attrition_risk_has_no_leakage_from_future_data(spark, awkward_dir, tmp_path):
    history = [
        {**row, "agent_id": "other"} if row["log_date"] >= date(2024, 1, 1) else row
        for row in read_rows(awkward_dir, "report_history")
    ]
    risks = [
        {row[:2]: row.risk for row in agent_attrition_model(spark, data_dir).collect()}
        for data_dir in (awkward_dir, write_tables(tmp_path, report_history=history))
    ]
    assert risks[0] and risks[0] == pytest.approx(risks[1], abs=1e-4)
