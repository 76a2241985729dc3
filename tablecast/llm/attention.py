"""Gated attention pooling for multiple instance learning, trained on bag-level labels only (Ilse et al., 2018)."""

import numpy as np

from tablecast.llm.arrays import sizes_to_offsets, offsets_to_group_ids, concat_ranges
from tablecast.llm.descent import Parameters, adam, sigmoid
from tablecast.runtime import SEED

HIDDEN_DIM = 32
ATTENTION_DIM = 16
BAGS_PER_STEP = 128


class AttentionPooling:
    """A forward pass that encodes instances, computes attention weights per bag and scores each pooled encoding."""

    def __init__(self, params: Parameters, instances: np.ndarray, offsets: np.ndarray):
        self._parameters = params
        self._instances = instances
        self._bags = offsets_to_group_ids(offsets)
        self._encoded = np.tanh(instances @ params["encoder"] + params["encoder_bias"])
        self._signal = np.tanh(self._encoded @ params["signal"])
        self._gate = sigmoid(self._encoded @ params["gate"])
        attention_logits = (self._signal * self._gate) @ params["attention"]
        exp_logits = np.exp(
            attention_logits
            - np.maximum.reduceat(attention_logits, offsets[:-1])[self._bags]
        )
        self.weights = (
            exp_logits / np.add.reduceat(exp_logits, offsets[:-1])[self._bags]
        )
        self._pooled = np.add.reduceat(
            self.weights[:, None] * self._encoded, offsets[:-1]
        )
        self.scores = sigmoid(self._pooled @ params["output"] + params["output_bias"])

    def gradient(self, labels: np.ndarray) -> Parameters:
        """Compute the gradient of the mean cross-entropy loss over the bags."""
        params, bag_ids = self._parameters, self._bags
        grad_output = (self.scores - labels) / len(labels)
        grad_pooled = np.outer(grad_output, params["output"])[bag_ids]
        grad_attention_logits = self.weights * (
            (self._encoded - self._pooled[bag_ids]) * grad_pooled
        ).sum(axis=1)
        grad_product = np.outer(grad_attention_logits, params["attention"])
        grad_signal = grad_product * self._gate * (1 - self._signal**2)
        grad_gate = grad_product * self._signal * self._gate * (1 - self._gate)
        grad_encoded = self.weights[:, None] * grad_pooled
        grad_encoded += grad_signal @ params["signal"].T + grad_gate @ params["gate"].T
        grad_preactivation = grad_encoded * (1 - self._encoded**2)
        return {
            "encoder": self._instances.T @ grad_preactivation,
            "encoder_bias": grad_preactivation.sum(axis=0),
            "signal": self._encoded.T @ grad_signal,
            "gate": self._encoded.T @ grad_gate,
            "attention": grad_attention_logits @ (self._signal * self._gate),
            "output": grad_output @ self._pooled,
            "output_bias": grad_output.sum(keepdims=True),
        }


def init_parameters(input_dim: int) -> Parameters:
    """Initialize hidden weights randomly and the output layer to zero, so every bag initially scores 0.5."""
    rng = np.random.default_rng(SEED)
    shapes = {
        "encoder": (input_dim, HIDDEN_DIM),
        "signal": (HIDDEN_DIM, ATTENTION_DIM),
        "gate": (HIDDEN_DIM, ATTENTION_DIM),
    }
    random_weights = {
        name: rng.normal(0, shape[0] ** -0.5, shape) for name, shape in shapes.items()
    }
    zero_init_sizes = {
        "encoder_bias": HIDDEN_DIM,
        "attention": ATTENTION_DIM,
        "output": HIDDEN_DIM,
        "output_bias": 1,
    }
    return random_weights | {
        name: np.zeros(size) for name, size in zero_init_sizes.items()
    }


def fit_pooling(
    instances: np.ndarray, offsets: np.ndarray, labels: np.ndarray, num_steps: int = 500
) -> Parameters:
    rng = np.random.default_rng(SEED)
    bag_sizes = np.diff(offsets)

    def compute_gradient(params: Parameters) -> Parameters:
        bag_ids = rng.permutation(len(labels))[:BAGS_PER_STEP]
        batch = instances[concat_ranges(offsets[bag_ids], bag_sizes[bag_ids])].astype(
            float
        )
        return AttentionPooling(
            params, batch, sizes_to_offsets(bag_sizes[bag_ids])
        ).gradient(labels[bag_ids])

    return adam(
        init_parameters(instances.shape[1]),
        compute_gradient,
        num_steps if len(labels) else 0,
        rate=0.01,
        penalty=1e-4,
    )
