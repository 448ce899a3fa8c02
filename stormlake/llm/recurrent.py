"""A bidirectional gated recurrent unit (GRU) network that classifies each byte of a window.

Array axes are ordered time, gate, direction, window, unit, omitting those that do not apply. The gate
axis holds the update gate (the fraction of the state retained), the reset gate and the candidate state.
"""

from typing import NamedTuple

import numpy as np

from stormlake.llm.columns import run_starts

PADDING = 256
_NUM_SYMBOLS = PADDING + 1
_GATE_SATURATION_BIAS = 50.0

# The beta1, beta2 and epsilon values recommended in the Adam paper.
_MOMENTUM, _VARIANCE, _EPSILON = 0.9, 0.999, 1e-8


class NetworkWeights(NamedTuple):
    """GRU weights. ``inputs`` has a row for each direction and symbol, so it absorbs the gate biases."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray


def init_network(
    hidden_size: int, num_classes: int, rng: np.random.Generator
) -> NetworkWeights:
    """Initialize random weights. Padding leaves the hidden state unchanged, so the recurrence needs no mask."""
    inputs = rng.normal(0, 0.3, (3, 2, _NUM_SYMBOLS, hidden_size))
    inputs[0] += np.linspace(0, 3, hidden_size)
    inputs[0, :, PADDING] = _GATE_SATURATION_BIAS
    weights = (
        inputs.reshape(3, 2 * _NUM_SYMBOLS, hidden_size),
        rng.normal(0, hidden_size**-0.5, (3, 2, hidden_size, hidden_size)),
        rng.normal(0, hidden_size**-0.5, (2, num_classes, hidden_size)),
        np.zeros(num_classes),
    )
    return NetworkWeights(*(param.astype(np.float32) for param in weights))


def predict_byte_probabilities(
    network: NetworkWeights, windows: np.ndarray
) -> np.ndarray:
    """Return probabilities with shape (class, position, window) for padded windows of bytes."""
    return _class_probabilities(
        network, _compute_hidden_states(network, _input_row_indices(windows))
    )


def fit(
    windows: np.ndarray,
    labels: np.ndarray,
    num_classes: int,
    hidden_size: int,
    steps: int,
    batch_size: int,
    learning_rate: float,
) -> NetworkWeights:
    """Train with Adam and a fixed seed, using each window's label as the target for all of its bytes."""
    rng = np.random.default_rng(0)
    network = init_network(hidden_size, num_classes, rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_idx = rng.integers(len(windows), size=batch_size)
        _, grads = loss_and_gradients(network, windows[batch_idx], labels[batch_idx])
        clip_scale = min(
            1.0, 1 / (float(np.sqrt(sum((grad**2).sum() for grad in grads))) + _EPSILON)
        )
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - _VARIANCE**step) ** 0.5
            / (1 - _MOMENTUM**step)
        )
        for param, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += (1 - _MOMENTUM) * (clip_scale * grad - first_moment)
            second_moment += (1 - _VARIANCE) * (
                (clip_scale * grad) ** 2 - second_moment
            )
            param -= step_size * first_moment / (np.sqrt(second_moment) + _EPSILON)
    return network


def loss_and_gradients(
    network: NetworkWeights, windows: np.ndarray, labels: np.ndarray
) -> tuple[float, NetworkWeights]:
    """Compute the mean cross-entropy per byte, and its gradients by backpropagation through time."""
    rows, cache = _input_row_indices(windows), []
    states = _compute_hidden_states(network, rows, cache)
    grad_logits = _class_probabilities(network, states)
    loss_weights = (windows.T != PADDING).astype(grad_logits.dtype)
    loss_weights /= loss_weights.sum()
    target_idx = labels, slice(None), np.arange(len(windows))
    loss = -(np.log(grad_logits[target_idx].T + _EPSILON) * loss_weights).sum()
    grad_logits[target_idx] -= 1
    grad_logits *= loss_weights
    grad_logits = np.stack([grad_logits, grad_logits[:, ::-1]])
    grad_from_outputs = np.einsum(
        "dctw,dcu->tdwu", grad_logits, network.outputs, optimize=True
    )

    grad_gates = np.empty((3, *states.shape), states.dtype)
    grad_recurrent = np.zeros_like(network.recurrent)
    grad_state = np.zeros_like(states[0])
    for t in reversed(range(len(rows))):
        prev_state, (update_gate, reset_gate), candidate, candidate_proj = cache[t]
        grad_state += grad_from_outputs[t]
        grad_candidate = grad_state * (1 - update_gate)
        grad_gates[0, t] = grad_candidate * update_gate * (prev_state - candidate)
        grad_gates[2, t] = grad_candidate * (1 - candidate**2)
        grad_gates[1, t] = (
            grad_gates[2, t] * candidate_proj * reset_gate * (1 - reset_gate)
        )
        grad_hidden_proj = grad_gates[:, t].copy()
        grad_hidden_proj[2] *= reset_gate
        grad_recurrent += prev_state.swapaxes(1, 2) @ grad_hidden_proj
        grad_state = grad_state * update_gate + (
            grad_hidden_proj @ network.recurrent.swapaxes(2, 3)
        ).sum(axis=0)

    grad_outputs = np.einsum("dctw,tdwu->dcu", grad_logits, states, optimize=True)
    grad_inputs = _sum_gradients_by_row(
        grad_gates.reshape(3, rows.size, -1), rows.ravel()
    )
    return float(loss), NetworkWeights(
        grad_inputs, grad_recurrent, grad_outputs, grad_logits[0].sum(axis=(1, 2))
    )


def _input_row_indices(windows: np.ndarray) -> np.ndarray:
    """Return the ``inputs`` row index for each time step and direction; the second direction runs backwards."""
    symbols = windows.T.astype(np.intp)
    return np.stack([symbols, symbols[::-1] + _NUM_SYMBOLS], axis=1)


def _compute_hidden_states(
    network: NetworkWeights, rows: np.ndarray, cache: list | None = None
) -> np.ndarray:
    states = np.empty((*rows.shape, network.inputs.shape[-1]), network.inputs.dtype)
    state = np.zeros_like(states[0])
    for t, step_rows in enumerate(rows):
        gates = network.inputs.take(step_rows, axis=1)
        hidden_proj = state @ network.recurrent
        sigmoid_gates, candidate = gates[:2], gates[2]
        sigmoid_gates += hidden_proj[:2]
        _sigmoid_in_place(sigmoid_gates)
        candidate += sigmoid_gates[1] * hidden_proj[2]
        np.tanh(candidate, out=candidate)
        if cache is not None:
            cache.append((state, sigmoid_gates, candidate, hidden_proj[2]))
        state = np.subtract(state, candidate, out=states[t])
        state *= sigmoid_gates[0]
        state += candidate
    return states


def _class_probabilities(network: NetworkWeights, states: np.ndarray) -> np.ndarray:
    logits = network.outputs @ states.swapaxes(2, 3)
    logits = (logits[:, 0] + logits[::-1, 1] + network.bias[:, None]).swapaxes(0, 1)
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


def _sigmoid_in_place(values: np.ndarray) -> None:
    """Apply the sigmoid in place, computed via tanh to avoid overflow."""
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5


def _sum_gradients_by_row(grads: np.ndarray, rows: np.ndarray) -> np.ndarray:
    order = np.argsort(rows, kind="stable")
    starts = run_starts(rows[order])
    sums = np.zeros((3, 2 * _NUM_SYMBOLS, grads.shape[-1]), grads.dtype)
    sums[:, rows[order[starts]]] = np.add.reduceat(
        grads.take(order, axis=1), starts, axis=1
    )
    return sums
