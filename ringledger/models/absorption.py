"""Compute the probability that a Markov chain is absorbed in a goal state, from transition counts.

Memory scales with the number of transitions rather than quadratically with the number of states.
Low-degree states, such as rare codes and long chains of them, are eliminated exactly. The remaining
well-connected states are solved by restarted GMRES (Saad and Schultz, 1986).
"""

import sys
from collections import defaultdict, deque
from collections.abc import Hashable, Iterable

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The two absorbing states.
GOAL, FAILURE = True, False

_MAX_NEW_TRANSITIONS = 36
_KRYLOV_VECTORS = 40
_RESIDUAL_TOLERANCE = 2e-15

TransitionMatrix = dict[Hashable, dict[Hashable, float]]


def absorption_probabilities(
    transitions: Iterable[tuple[Hashable, Hashable, int]],
) -> dict[Hashable, float]:
    """Return each state's goal probability (0 if unreachable) from (state, next state, count) tuples."""
    matrix: TransitionMatrix = defaultdict(lambda: defaultdict(float))
    for state, target, count in transitions:
        if target != state:
            matrix[state][target] += count
    eliminated = _eliminate_states(matrix)
    goal_probs = {GOAL: 1.0, FAILURE: 0.0, **_solve(matrix)}
    for state, transition_probs in reversed(eliminated.items()):
        goal_probs[state] = sum(
            prob * goal_probs[target] for target, prob in transition_probs.items()
        )
    return goal_probs


def _normalize_weights(weights: dict[Hashable, float]) -> dict[Hashable, float]:
    total = sum(weights.values())
    return {target: weight / total for target, weight in weights.items()}


def _eliminate_states(matrix: TransitionMatrix) -> TransitionMatrix:
    """Eliminate low-degree states in place and return their transition probabilities at removal."""
    predecessors, eliminated = defaultdict(dict), {}
    for state, weights in matrix.items():
        for target in weights:
            predecessors[target][state] = None
    queue = deque(matrix)
    while queue:
        state = queue.popleft()
        if (
            state in eliminated
            or len(predecessors[state]) * len(matrix[state]) > _MAX_NEW_TRANSITIONS
        ):
            continue
        transition_probs = eliminated[state] = _normalize_weights(matrix.pop(state))
        for target in transition_probs:
            del predecessors[target][state]
        for source in predecessors.pop(state):
            weight = matrix[source].pop(state)
            for target, prob in transition_probs.items():
                if target != source:
                    matrix[source][target] += weight * prob
                    predecessors[target][source] = None
            queue.append(source)
        queue.extend(target for target in transition_probs if target in matrix)
    return eliminated


def _solve(matrix: TransitionMatrix) -> dict[Hashable, float]:
    if not matrix:
        return {}
    state_indices = {
        state: index for index, state in enumerate([*matrix, GOAL, FAILURE])
    }
    entries = (
        (state_indices[state], state_indices[target], prob)
        for state, weights in matrix.items()
        for target, prob in _normalize_weights(weights).items()
    )
    rows, columns, transition_probs = map(np.array, zip(*entries))
    row_starts = np.flatnonzero(np.diff(rows, prepend=-1))

    def apply_transitions(vector: np.ndarray, goal_value: float) -> np.ndarray:
        return np.add.reduceat(
            transition_probs * np.append(vector, [goal_value, 0])[columns], row_starts
        )

    goal_probs = np.zeros(len(matrix))
    basis_size = _KRYLOV_VECTORS
    previous_error = np.inf
    while True:
        residual = apply_transitions(goal_probs, 1) - goal_probs
        error = np.linalg.norm(residual)
        is_stagnating = error > previous_error / 2
        if error <= _RESIDUAL_TOLERANCE * np.linalg.norm(goal_probs) * (
            1000 if is_stagnating else 1
        ):
            return dict(zip(matrix, np.abs(goal_probs).clip(max=1).tolist()))
        basis_size = min(basis_size * (2 if is_stagnating else 1), len(matrix))
        previous_error = error
        basis, basis_images = np.zeros((2, basis_size, len(matrix)))
        direction = residual
        for k in range(basis_size):
            for _ in range(2):
                direction = direction - basis[:k].T @ (basis[:k] @ direction)
            basis[k] = direction / (np.linalg.norm(direction) or 1)
            basis_images[k] = direction = basis[k] - apply_transitions(basis[k], 0)
        goal_probs += basis.T @ np.linalg.lstsq(basis_images.T, residual, rcond=None)[0]
