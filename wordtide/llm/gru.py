"""A bidirectional GRU that predicts class probabilities for every byte of a window.

Windows are the columns of a ``(time, window)`` byte array, padded with ``PAD``.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from wordtide.llm.fitting import softmax

# This byte never occurs in UTF-8. Its update gate is saturated, so padding leaves the hidden state unchanged.
PAD = 255

_DIRECTION_SLICES = (slice(None), slice(None, None, -1))


class _StepCache(NamedTuple):
    previous: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    state: np.ndarray


class Network(NamedTuple):
    """GRU weights. The first axis is the direction, and the gates are ordered update, reset, candidate."""

    inputs: np.ndarray  # direction, gate, byte, unit
    recurrent: np.ndarray  # direction, gate, unit, unit
    outputs: np.ndarray  # direction, class, unit
    bias: np.ndarray  # class, 1

    @classmethod
    def random(cls, units: int, n_classes: int, rng: np.random.Generator) -> "Network":
        shapes = (
            (2, 3, 256, units),
            (2, 3, units, units),
            (2, n_classes, units),
            (n_classes, 1),
        )
        network = cls(
            *(
                rng.normal(0, 0.4 / units**0.5, shape).astype(np.float32)
                for shape in shapes
            )
        )
        network.inputs[:, 0] += 0.5
        network.inputs[:, 0, PAD] = 1000
        return network

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities with shape ``(time, class, window)``."""
        return self._read_out(
            windows, [self._steps(direction, windows) for direction in range(2)]
        )

    def gradients(self, windows: np.ndarray, class_ids: np.ndarray) -> "Network":
        """Compute the gradient of the mean per-byte cross-entropy using backpropagation through time."""
        steps = [list(self._steps(direction, windows)) for direction in range(2)]
        d_logits = self._read_out(windows, steps)
        mask = windows != PAD
        d_logits[:, class_ids, np.arange(len(class_ids))] -= 1
        d_logits *= mask[:, None] / max(mask.sum(), 1)

        grads = Network(*map(np.zeros_like, self))
        grads.bias[:, 0] = d_logits.sum((0, 2))
        for direction, order in enumerate(_DIRECTION_SLICES):
            d_gates = self._back_through_time(
                direction, steps[direction], d_logits[order], grads
            )
            one_hot = (windows[order].ravel() == np.arange(256)[:, None]).astype(
                d_gates.dtype
            )
            grads.inputs[direction] = one_hot @ d_gates.reshape(3, windows.size, -1)
        return grads

    def _steps(self, direction: int, windows: np.ndarray) -> Iterator[_StepCache]:
        inputs = self.inputs[direction]
        recurrent = self.recurrent[direction]
        state = np.zeros((windows.shape[1], inputs.shape[-1]), inputs.dtype)
        for step_bytes in windows[_DIRECTION_SLICES[direction]]:
            gates = inputs.take(step_bytes, axis=1)
            hidden_proj = state @ recurrent
            sigmoid_gates, (update, reset, candidate) = gates[:2], gates
            sigmoid_gates += hidden_proj[:2]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates *= 0.5
            sigmoid_gates += 0.5
            candidate += reset * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            prev_state, state = state, state - candidate
            state *= update
            state += candidate
            yield _StepCache(prev_state, gates, hidden_proj[2], state)

    def _read_out(self, windows: np.ndarray, steps: list) -> np.ndarray:
        logits = np.tile(self.bias, (len(windows), 1, windows.shape[1]))
        for direction, order in enumerate(_DIRECTION_SLICES):
            for step_logits, step in zip(logits[order], steps[direction]):
                step_logits += self.outputs[direction] @ step.state.T
        return softmax(logits, axis=1)

    def _back_through_time(
        self,
        direction: int,
        steps: list[_StepCache],
        d_logits: np.ndarray,
        grads: "Network",
    ) -> np.ndarray:
        """Accumulate one direction's recurrent and output gradients into ``grads``, and return its gate gradients."""
        d_state = np.zeros_like(steps[0].state)
        d_gates = []
        for d_step_logits, (
            prev_state,
            (update, reset, candidate),
            hidden_proj,
            state,
        ) in zip(d_logits[::-1], reversed(steps)):
            grads.outputs[direction] += d_step_logits @ state
            d_state = d_state + d_step_logits.T @ self.outputs[direction]
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_update = d_state * (prev_state - candidate) * 2 * update * (1 - update)
            d_reset = d_candidate * hidden_proj * 2 * reset * (1 - reset)
            d_gates.append(np.stack([d_update, d_reset, d_candidate]))
            d_hidden_proj = np.stack([d_update, d_reset, d_candidate * reset])
            grads.recurrent[direction] += prev_state.T @ d_hidden_proj
            d_state = d_state * update + (
                d_hidden_proj @ self.recurrent[direction].transpose(0, 2, 1)
            ).sum(0)
        return np.stack(d_gates[::-1], axis=1)
