"""A small network that classifies bags of instances using gated attention pooling.

Based on Ilse, Tomczak and Welling, "Attention-based deep multiple instance learning", 2018.
Instances are rows of a matrix, and ``offsets`` splits them into non-empty bags.
"""

from typing import NamedTuple

import numpy as np

from musterbook.llm.arrays import (
    lengths_to_offsets,
    expand_ranges,
    offsets_to_row_indices,
)

_ENCODING_WIDTH = 32
_ATTENTION_WIDTH = 16
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.1

# Mini-batch size in bags. A batch has fewer bags if it reaches the instance limit first.
_BAGS_PER_STEP = 48
_INSTANCES_PER_STEP = 1024

# Standard Adam decay rates (beta1, beta2) for the first and second moments of the gradient.
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.999


class AttentionNetwork(NamedTuple):
    encoder: np.ndarray
    encoder_bias: np.ndarray
    value: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class Activations(NamedTuple):
    encoded: np.ndarray
    values: np.ndarray
    gates: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    probability: np.ndarray


def init_network(num_features: int, rng: np.random.Generator) -> AttentionNetwork:
    """Initialize a network with random hidden weights that predicts 0.5 for every bag."""

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape)

    return AttentionNetwork(
        encoder=0.1 * init_weights(num_features, _ENCODING_WIDTH),
        encoder_bias=np.zeros(_ENCODING_WIDTH),
        value=init_weights(_ENCODING_WIDTH, _ATTENTION_WIDTH),
        gate=init_weights(_ENCODING_WIDTH, _ATTENTION_WIDTH),
        attention=init_weights(_ATTENTION_WIDTH),
        output=np.zeros(_ENCODING_WIDTH),
        output_bias=np.zeros(1),
    )


def forward(
    network: AttentionNetwork, instances: np.ndarray, offsets: np.ndarray
) -> Activations:
    """Encode the instances, apply attention pooling within each bag, and score the result."""
    bag_ids = offsets_to_row_indices(offsets)
    bag_starts = offsets[:-1]
    encoded = np.tanh(instances @ network.encoder + network.encoder_bias)
    values = np.tanh(encoded @ network.value)
    gates = _sigmoid(encoded @ network.gate)
    scores = (values * gates) @ network.attention
    exp_scores = np.exp(scores - np.maximum.reduceat(scores, bag_starts)[bag_ids])
    attention = exp_scores / np.add.reduceat(exp_scores, bag_starts)[bag_ids]
    pooled = np.add.reduceat(attention[:, None] * encoded, bag_starts)
    probability = _sigmoid(pooled @ network.output + network.output_bias)
    return Activations(encoded, values, gates, attention, pooled, probability)


def compute_gradient(
    network: AttentionNetwork,
    instances: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
) -> AttentionNetwork:
    """Compute the gradient of the weighted bag-level cross-entropy loss."""
    bag_ids = offsets_to_row_indices(offsets)
    encoded, values, gates, attention, pooled, probability = forward(
        network, instances, offsets
    )
    grad_logit = weights * (probability - labels)
    grad_pooled = np.outer(grad_logit, network.output)[bag_ids]
    grad_scores = attention * ((encoded - pooled[bag_ids]) * grad_pooled).sum(axis=1)
    grad_gated = np.outer(grad_scores, network.attention)
    grad_value = grad_gated * gates * (1 - values**2)
    grad_gate = grad_gated * values * gates * (1 - gates)
    grad_encoded = attention[:, None] * grad_pooled
    grad_encoded += grad_value @ network.value.T + grad_gate @ network.gate.T
    grad_preactivation = grad_encoded * (1 - encoded**2)
    return AttentionNetwork(
        encoder=instances.T @ grad_preactivation,
        encoder_bias=grad_preactivation.sum(axis=0),
        value=encoded.T @ grad_value,
        gate=encoded.T @ grad_gate,
        attention=(values * gates).T @ grad_scores,
        output=pooled.T @ grad_logit,
        output_bias=grad_logit.sum(keepdims=True),
    )


def fit(
    instances: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    num_steps: int,
) -> AttentionNetwork:
    """Train the network on bag-level labels with AdamW. Training is deterministic."""
    rng = np.random.default_rng(0)
    network = init_network(instances.shape[1], rng)
    if not len(labels):
        return network
    first_moments = [np.zeros_like(param) for param in network]
    second_moments = [np.zeros_like(param) for param in network]
    bag_sizes = np.diff(offsets)
    for step in range(1, num_steps + 1):
        bag_ids = rng.choice(
            len(labels), min(_BAGS_PER_STEP, len(labels)), replace=False
        )
        bag_ids = bag_ids[
            lengths_to_offsets(bag_sizes[bag_ids])[:-1] < _INSTANCES_PER_STEP
        ]
        batch = instances[expand_ranges(offsets[bag_ids], bag_sizes[bag_ids])]
        grads = compute_gradient(
            network,
            batch,
            lengths_to_offsets(bag_sizes[bag_ids]),
            labels[bag_ids],
            weights[bag_ids],
        )
        lr = _LEARNING_RATE * (1 - (step - 1) / num_steps)
        for param, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += (1 - _MEAN_DECAY) * (grad - m)
            v += (1 - _SQUARE_DECAY) * (grad**2 - v)
            denom = np.sqrt(v / (1 - _SQUARE_DECAY**step)) + 1e-8
            param -= lr * (m / (1 - _MEAN_DECAY**step) / denom + _WEIGHT_DECAY * param)
    return network


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
