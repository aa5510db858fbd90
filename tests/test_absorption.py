"""Tests for sale probabilities at sites with high-cardinality status codes."""

import random
from collections import Counter

import numpy as np
import pytest

from ringledger.models.absorption import FAILURE, GOAL, absorption_probabilities
from ringledger.models.sale_outlook import status_sale_outlook
from tests.datasets import make_call, make_rows, write_tables


def generate_random_walks(n_codes, n_leads, walk_length, seed=0):
    rng, transitions = random.Random(seed), Counter()
    for lead in range(n_leads):
        codes = [f"c{rng.randrange(n_codes)}" for _ in range(walk_length)]
        transitions.update(zip(codes, [*codes[1:], FAILURE if lead % 3 else GOAL]))
    return transitions


@pytest.mark.parametrize(
    "shape", [(5, 9, 4), (30, 3, 50_000), (600, 400, 5), (600, 30, 900)]
)
def test_absorption_probabilities_match_dense_solver(shape):
    transitions = generate_random_walks(*shape)
    state_index = {
        state: i
        for i, state in enumerate([*{state for state, _ in transitions}, GOAL, FAILURE])
    }
    counts = np.zeros((len(state_index) - 2, len(state_index)))
    for (state, next_state), count in transitions.items():
        counts[state_index[state], state_index[next_state]] = count
    expected = np.linalg.solve(np.diag(counts.sum(1)) - counts[:, :-2], counts[:, -2])
    probabilities = absorption_probabilities(
        (*transition, count) for transition, count in transitions.items()
    )
    assert [probabilities[state] for state in state_index] == pytest.approx(
        [*expected, 1, 0], abs=1e-10
    )


def test_solves_large_chain_with_exact_zero_where_goal_is_unreachable():
    transitions = generate_random_walks(50_000, 8000, 50)
    no_sale_states = [f"h{n}" for n in range(20)]
    transitions.update(
        (state, next_state)
        for state in ["c1", *no_sale_states]
        for next_state in [*no_sale_states, FAILURE]
    )
    probabilities = absorption_probabilities(
        (*transition, count) for transition, count in transitions.items()
    )
    residuals = Counter()
    for (state, next_state), count in transitions.items():
        residuals[state] += count * (probabilities[state] - probabilities[next_state])
    assert max(map(abs, residuals.values())) < 1e-11 and not any(
        map(probabilities.get, no_sale_states)
    )


def test_handles_lead_with_50_000_status_codes_at_same_timestamp(spark, tmp_path):
    calls = [
        make_call(n, "09:00", "SALE" if n == 30_000 else str(n)) for n in range(50_000)
    ]
    sale_statuses = make_rows("system_statuses", ("east", "SALE", "Y", "Y"))
    data_dir = write_tables(tmp_path, call_log=calls, system_statuses=sale_statuses)
    actual = {
        row.status: row[2:] for row in status_sale_outlook(spark, data_dir).collect()
    }
    assert actual == {
        row["status"]: (1, n == 49_999, n <= 30_000) for n, row in enumerate(calls)
    }
