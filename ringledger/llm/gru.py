"""A gated recurrent unit (GRU) language model (Cho et al., 2014) for next-token prediction.

The output is a class-factored softmax (Goodman, 2001): one softmax predicts a class of tokens with
similar frequencies, and another predicts the token within it. Every document ends with
`END_TOKEN_ID`, which resets the hidden state.
"""

from collections.abc import Iterator
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np

from ringledger.llm import arrays
from ringledger.llm.learning import Adam, Weights, scatter_add_rows

END_TOKEN_ID = 0
_SCORING_BATCH_SIZE = 4096
# Caps logits relative to the target so their exponentials do not overflow float32.
_MAX_LOG_ODDS = 70


class _ForwardPass(NamedTuple):
    """Forward-pass activations for each input. ``gates`` holds update, reset and candidate."""

    embedded: np.ndarray
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    after: np.ndarray


class _Softmax(NamedTuple):
    """An unnormalized softmax over ``rows`` of the output layer, for a slice of ``tokens``.

    ``odds`` is ``exp(options @ states.T)``: each row's probability relative to the target's.
    """

    tokens: slice
    rows: slice
    options: np.ndarray
    states: np.ndarray
    odds: np.ndarray


class Gru:
    """A GRU initialized to the unigram distribution of token ``counts``, which must be positive."""

    def __init__(
        self, counts: np.ndarray, hidden_size: int, n_classes: int, seed: int = 0
    ):
        cumulative_mass = np.cumsum(np.sqrt(counts))
        self._classes = np.unique(
            (cumulative_mass - 1) * n_classes // cumulative_mass[-1],
            return_inverse=True,
        )[1]
        self._class_bounds = arrays.sizes_to_offsets(np.bincount(self._classes))
        class_counts = np.bincount(self._classes, counts)
        rng = np.random.default_rng(seed)
        weights = {
            "embeddings": rng.normal(0, 0.3, (len(counts), hidden_size)),
            "input": rng.normal(0, hidden_size**-0.5, (3, hidden_size, hidden_size)),
            "recurrent": rng.normal(
                0, hidden_size**-0.5, (3, hidden_size, hidden_size)
            ),
            # One row per token, followed by one row per class.
            "output": np.zeros((len(counts) + len(class_counts), hidden_size)),
            "bias": np.log(np.append(counts, class_counts)),
        }
        # The first embedding dimension acts as the gate bias, initialized to retain most state.
        weights["embeddings"][:, 0] = weights["input"][0, 0] = 1
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }

    def flattened(self) -> np.ndarray:
        return np.concatenate([values.ravel() for values in self.weights.values()])

    def assign(self, flat_weights: np.ndarray) -> None:
        ends = np.cumsum([values.size for values in self.weights.values()])
        for values, new_values in zip(
            self.weights.values(), np.split(flat_weights, ends)
        ):
            values.flat = new_values

    def log_likelihoods(self, token_ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the total log-likelihood (natural log) of each document.

        Documents are batched longest first, and hidden states carry over between windows.
        """
        lengths = np.diff(bounds)
        inputs = np.roll(token_ids, 1)
        doc_starts = bounds[np.argsort(-lengths, kind="stable")]
        n_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(n_active) // _SCORING_BATCH_SIZE)) + 1
        )
        state = self._blank_state(len(lengths))
        log_probs = np.zeros(len(token_ids))
        for steps in np.split(np.arange(len(n_active)), split_points):
            batch_sizes = n_active[steps]
            positions = doc_starts[arrays.concat_ranges(0, batch_sizes)] + steps.repeat(
                batch_sizes
            )
            states = self._forward(inputs[positions], batch_sizes, state).after
            order = self._by_class(token_ids[positions])
            state = states[-batch_sizes[-1] :]
            positions, inverse_probs = positions[order], np.ones(len(positions))
            for softmax in self._softmaxes(states.take(order, 0), token_ids[positions]):
                inverse_probs[softmax.tokens] *= softmax.odds.sum(0)
            log_probs[positions] = -np.log(inverse_probs)
        return np.add.reduceat(log_probs, bounds[:-1])

    def learn(
        self,
        token_ids: np.ndarray,
        optimizer: Adam,
        learning_rate: float,
        lanes: int,
        steps: int,
    ) -> None:
        """Train one epoch on ``lanes`` parallel sequences, with BPTT truncated to ``steps``."""
        lanes = min(lanes, -(-len(token_ids) // steps))
        shape = lanes, -(-len(token_ids) // lanes)
        inputs, targets = (
            np.resize(stream, shape).T for stream in (np.roll(token_ids, 1), token_ids)
        )
        state = self._blank_state(lanes)
        for start in range(0, len(inputs), steps):
            window = slice(start, start + steps)
            grads, state = self.gradients(inputs[window], targets[window], state)
            optimizer.step(grads, learning_rate)

    def gradients(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[Weights, np.ndarray]:
        """Return mean cross-entropy gradients and the final state of a ``(steps, lanes)`` batch."""
        (steps, lanes), inputs, weights = inputs.shape, inputs.ravel(), self.weights
        activations = self._forward(inputs, np.full(steps, lanes), state)
        grads, grad_states = self._output_gradients(activations.after, targets.ravel())
        update, reset, candidate = activations.gates
        candidate_derivative = (1 - update) * (1 - candidate * candidate)
        grad_gates = np.empty_like(activations.gates)
        grad_gates[0] = (activations.after - candidate) * (1 - update)
        grad_gates[2] = candidate_derivative * reset
        grad_gates[1] = grad_gates[2] * activations.recalled * (1 - reset)
        recurrent_transposed = weights["recurrent"].transpose(0, 2, 1).copy()
        grad_carry = 0
        for start in reversed(range(0, len(inputs), lanes)):
            step = slice(start, start + lanes)
            grad_states[step] += grad_carry
            grad_gates[:, step] *= grad_states[step]
            grad_carry = grad_states[step] * update[step] + (
                grad_gates[:, step] @ recurrent_transposed
            ).sum(0)
            grad_carry[inputs[step] == END_TOKEN_ID] = 0
        grads["recurrent"] = activations.before.T @ grad_gates
        grad_gates[2] = candidate_derivative * grad_states
        grads["input"] = activations.embedded.T @ grad_gates
        grad_embedded = (grad_gates @ weights["input"].transpose(0, 2, 1)).sum(0)
        grads["embeddings"] = scatter_add_rows(
            inputs, grad_embedded, len(weights["embeddings"])
        )
        return {
            name: values / len(inputs) for name, values in grads.items()
        }, activations.after[-lanes:]

    def _blank_state(self, lanes: int) -> np.ndarray:
        return np.zeros_like(
            self.weights["input"], shape=(lanes, self.weights["input"].shape[1])
        )

    def _forward(
        self, inputs: np.ndarray, batch_sizes: np.ndarray, state: np.ndarray
    ) -> _ForwardPass:
        """Run the forward pass over packed, time-major inputs.

        Step ``t`` covers the first ``batch_sizes[t]`` sequences.
        """
        embedded = self.weights["embeddings"].take(inputs, 0)
        is_doc_start = inputs == END_TOKEN_ID
        gates = embedded @ self.weights["input"]
        prev_states, candidate_proj, new_states = np.empty_like(gates)
        with np.errstate(over="ignore"):
            for start, stop in pairwise(arrays.sizes_to_offsets(batch_sizes).tolist()):
                prev_state, gate = prev_states[start:stop], gates[:, start:stop]
                prev_state[:] = state[: stop - start]
                prev_state[is_doc_start[start:stop]] = 0
                hidden_proj = prev_state @ self.weights["recurrent"]
                np.reciprocal(np.exp(-(gate[:2] + hidden_proj[:2])) + 1, out=gate[:2])
                candidate = np.tanh(gate[1] * hidden_proj[2] + gate[2], out=gate[2])
                candidate_proj[start:stop] = hidden_proj[2]
                state = np.add(
                    (prev_state - candidate) * gate[0],
                    candidate,
                    out=new_states[start:stop],
                )
        return _ForwardPass(embedded, prev_states, gates, candidate_proj, new_states)

    def _by_class(self, targets: np.ndarray) -> np.ndarray:
        return np.argsort(self._classes[targets].astype(np.uint16), kind="stable")

    def _softmaxes(self, states: np.ndarray, targets: np.ndarray) -> Iterator[_Softmax]:
        """Yield the class softmax, then each within-class softmax. Targets must be sorted by class.

        Two extra columns let a single matrix product add the bias and subtract the target logit.
        """
        ones = np.ones_like(self.weights["bias"])
        classes = self._classes[targets]
        augmented_weights = np.column_stack(
            [self.weights["output"], self.weights["bias"], ones]
        )
        token_slices = starmap(
            slice, pairwise(arrays.sizes_to_offsets(np.bincount(classes)).tolist())
        )
        within_class = zip(
            token_slices, starmap(slice, pairwise(self._class_bounds.tolist()))
        )
        across_classes = [(slice(None), slice(len(self._classes), None))]
        for target_rows, groups in (
            (len(self._classes) + classes, across_classes),
            (targets, within_class),
        ):
            augmented_states = np.zeros(
                (len(states), augmented_weights.shape[1]), states.dtype
            )
            augmented_states[:, :-2], augmented_states[:, -2] = states, 1
            augmented_states[:, -1] = -np.einsum(
                "ij,ij->i", augmented_states, augmented_weights.take(target_rows, 0)
            )
            for tokens, rows in groups:
                group_weights = augmented_weights[rows]
                group_states = augmented_states[tokens]
                logits = group_weights @ group_states.T
                np.minimum(logits, _MAX_LOG_ODDS, out=logits)
                yield _Softmax(
                    tokens,
                    rows,
                    group_weights,
                    group_states,
                    np.exp(logits, out=logits),
                )

    def _output_gradients(
        self, states: np.ndarray, targets: np.ndarray
    ) -> tuple[Weights, np.ndarray]:
        """Return loss gradients (predicted minus target) for the output layer and hidden states."""
        order = self._by_class(targets)
        output = self.weights["output"]
        states = states.take(order, 0)
        targets = targets[order]
        hidden_size = output.shape[1]
        vocab_size = len(self._classes)
        target_weights = output[:vocab_size] + output[vocab_size + self._classes]
        grad_states = -np.pad(target_weights, ((0, 0), (0, 2))).take(targets, 0)
        grad_weights = np.zeros((len(output), hidden_size + 2), output.dtype)
        for tokens, rows, group_weights, group_states, odds in self._softmaxes(
            states, targets
        ):
            weighted_sums = odds.T @ group_weights
            scale = (
                (1 / weighted_sums[:, -1])
                .repeat(hidden_size + 2)
                .reshape(weighted_sums.shape)
            )
            grad_states[tokens] += weighted_sums * scale
            np.matmul(odds, group_states * scale, out=grad_weights[rows])

        def append_class_sums(per_token: np.ndarray) -> np.ndarray:
            return np.concatenate(
                [per_token, np.add.reduceat(per_token, self._class_bounds[:-1])]
            )

        counts = np.bincount(targets, minlength=vocab_size).astype(output.dtype)
        grads = {
            "output": grad_weights[:, :hidden_size]
            - append_class_sums(scatter_add_rows(targets, states, vocab_size)),
            "bias": grad_weights[:, hidden_size] - append_class_sums(counts),
        }
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return grads, grad_states[:, :hidden_size].take(inverse_order, 0)
