"""Forward and backward passes of a bidirectional GRU with attention pooling.

Inputs have shape (step, feature, window). Both directions are computed in the same array operations,
stacked along a leading axis of size two.
"""

from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize the network weights. Gate weights are stacked in the order update, reset, candidate."""
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size)),
        "recurrent": rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1)),
        "attention": rng.normal(0, 0.1, 2 * hidden_size),
        "output": rng.normal(0, 0.1, 2 * hidden_size),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)


class _StepCache(NamedTuple):
    before: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray


class ForwardPass:
    """A forward pass over a batch of windows. ``mask`` is true for steps that contain a word rather than padding."""

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        mask: np.ndarray,
        for_training: bool = False,
    ):
        self._weights = weights
        self._inputs = _stack_bidirectional(inputs)
        self._steps = []
        hidden_size = weights["recurrent"].shape[-1]
        states = np.zeros(
            (len(inputs) + 1, 2, hidden_size, inputs.shape[-1]), inputs.dtype
        )
        for step, step_mask in enumerate(
            _stack_bidirectional(mask.astype(inputs.dtype))
        ):
            prev_state = states[step]
            input_proj = weights["input"] @ self._inputs[step]
            hidden_proj = weights["recurrent"] @ prev_state
            input_proj += weights["gate_bias"]
            gates = sigmoid(
                input_proj[:, :-hidden_size] + hidden_proj[:, :-hidden_size]
            )
            update = gates[:, :hidden_size] * step_mask[:, None]
            reset = gates[:, hidden_size:]
            candidate = np.tanh(
                input_proj[:, -hidden_size:] + reset * hidden_proj[:, -hidden_size:]
            )
            np.add(prev_state, update * (candidate - prev_state), out=states[step + 1])
            if for_training:
                self._steps.append(
                    _StepCache(
                        prev_state,
                        update,
                        reset,
                        hidden_proj[:, -hidden_size:],
                        candidate,
                    )
                )
        self._states = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)

        attention_scores = np.where(mask, weights["attention"] @ self._states, -np.inf)
        self._attention = np.exp(attention_scores - attention_scores.max(axis=0))
        self._attention /= self._attention.sum(axis=0)
        self._opinions = weights["output"] @ self._states
        self.logits = (self._attention * self._opinions).sum(axis=0) + weights[
            "output_bias"
        ]

    def gradients(self, grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Compute the weight and input gradients by backpropagation through time."""
        weights = self._weights
        grad_step_logits = self._attention * grad_logits
        grad_attention_scores = grad_step_logits * (
            self._opinions - self.logits + weights["output_bias"]
        )
        grad_weights = {name: np.zeros_like(values) for name, values in weights.items()}
        grad_weights["output_bias"] += grad_logits.sum()
        grad_weights["output"] += np.einsum("shw,sw->h", self._states, grad_step_logits)
        grad_weights["attention"] += np.einsum(
            "shw,sw->h", self._states, grad_attention_scores
        )
        grad_states = weights["output"][:, None] * grad_step_logits[:, None]
        grad_states += weights["attention"][:, None] * grad_attention_scores[:, None]
        grad_forward, grad_backward = np.split(grad_states, 2, axis=1)
        grad_states = np.stack([grad_forward, grad_backward[::-1]], axis=1)

        grad_inputs = np.zeros_like(self._inputs)
        grad_carry = 0
        for step, (
            prev_state,
            update,
            reset,
            candidate_hidden_proj,
            candidate,
        ) in reversed(list(enumerate(self._steps))):
            grad_state = grad_states[step] + grad_carry
            grad_candidate = grad_state * update * (1 - candidate**2)
            grad_update = grad_state * (candidate - prev_state) * update * (1 - update)
            grad_reset = grad_candidate * candidate_hidden_proj * reset * (1 - reset)
            grad_input_proj = np.concatenate(
                [grad_update, grad_reset, grad_candidate], axis=1
            )
            grad_hidden_proj = np.concatenate(
                [grad_update, grad_reset, grad_candidate * reset], axis=1
            )
            grad_weights["input"] += grad_input_proj @ self._inputs[step].mT
            grad_weights["recurrent"] += grad_hidden_proj @ prev_state.mT
            grad_weights["gate_bias"] += grad_input_proj.sum(axis=2, keepdims=True)
            grad_inputs[step] = weights["input"].mT @ grad_input_proj
            grad_carry = (
                grad_state * (1 - update) + weights["recurrent"].mT @ grad_hidden_proj
            )
        return grad_weights, grad_inputs[:, 0] + grad_inputs[::-1, 1]


class Adam:
    """Adam optimizer that updates the weights in place."""

    def __init__(self, weights: Weights, betas: tuple[float, float] = (0.9, 0.99)):
        self._weights = weights
        self._decays = betas
        self._steps = 0
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        beta1, beta2 = self._decays
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += (1 - beta1) * (gradient - first_moment)
            second_moment += (1 - beta2) * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - beta2**self._steps)) + 1e-8
            self._weights[name] -= (
                learning_rate * first_moment / (1 - beta1**self._steps) / denominator
            )
