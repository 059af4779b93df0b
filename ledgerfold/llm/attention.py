"""Gated attention pooling for multiple instance learning, based on Ilse, Tomczak and Welling (2018)."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from ledgerfold.llm import ragged
from ledgerfold.llm.descent import Adam, sigmoid

_ENCODING_DIM = 32
_ATTENTION_DIM = 16
_BAGS_PER_STEP = 64
_WEIGHT_DECAY = 1e-3


class ForwardOutput(NamedTuple):
    """Activations from one forward pass. The first four fields are per instance, the last two per bag."""

    encodings: np.ndarray
    contents: np.ndarray
    gates: np.ndarray
    attention: np.ndarray
    bags: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class GatedAttention:
    """A network that learns instance importance from bag-level labels.

    An instance ``x`` is encoded as ``h = tanh(x E + e)``. Its attention is the softmax, within its bag, of
    ``(tanh(h V) * sigmoid(h U)) w``. A bag's score is a logistic function of its attention-weighted mean encoding.
    Instances are the rows of a matrix, and ``offsets`` split them into non-empty bags.
    """

    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, input_dim: int, seed: int) -> GatedAttention:
        """Create a randomly initialised model that scores every bag 0.5."""
        rng = np.random.default_rng(seed)
        return cls(
            {
                "encoder": rng.normal(
                    0, 0.3 * input_dim**-0.5, (input_dim, _ENCODING_DIM)
                ),
                "encoder_bias": np.zeros(_ENCODING_DIM),
                "content": rng.normal(
                    0, _ENCODING_DIM**-0.5, (_ENCODING_DIM, _ATTENTION_DIM)
                ),
                "gate": rng.normal(
                    0, _ENCODING_DIM**-0.5, (_ENCODING_DIM, _ATTENTION_DIM)
                ),
                "attention": rng.normal(0, _ATTENTION_DIM**-0.5, _ATTENTION_DIM),
                "output": np.zeros(_ENCODING_DIM),
                "output_bias": np.zeros(1),
            }
        )

    def forward(self, instances: np.ndarray, offsets: np.ndarray) -> ForwardOutput:
        """Encode the instances, apply attention pooling and score each bag."""
        weights = self.weights
        bag_starts = offsets[:-1]
        bag_ids = ragged.parent_indices(offsets)
        encodings = np.tanh(instances @ weights["encoder"] + weights["encoder_bias"])
        contents = np.tanh(encodings @ weights["content"])
        gates = sigmoid(encodings @ weights["gate"])
        logits = (contents * gates) @ weights["attention"]
        attention = np.exp(logits - np.maximum.reduceat(logits, bag_starts)[bag_ids])
        attention /= np.add.reduceat(attention, bag_starts)[bag_ids]
        bags = np.add.reduceat(attention[:, None] * encodings, bag_starts)
        scores = sigmoid(bags @ weights["output"] + weights["output_bias"])
        return ForwardOutput(encodings, contents, gates, attention, bags, scores)

    def gradients(
        self, instances: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean bag-level cross-entropy loss with respect to each weight."""
        weights = self.weights
        bag_ids = ragged.parent_indices(offsets)
        encodings, contents, gates, attention, bags, scores = self.forward(
            instances, offsets
        )
        d_score = (scores - labels) / len(labels)
        d_instance_score = d_score[bag_ids] * attention
        d_logit = d_instance_score * ((encodings - bags[bag_ids]) @ weights["output"])
        d_gated = np.outer(d_logit, weights["attention"])
        d_content = d_gated * gates * (1 - contents**2)
        d_gate = d_gated * contents * gates * (1 - gates)
        d_via_attention = d_content @ weights["content"].T + d_gate @ weights["gate"].T
        d_encoder = (
            np.outer(d_instance_score, weights["output"]) + d_via_attention
        ) * (1 - encodings**2)
        return {
            "encoder": instances.T @ d_encoder,
            "encoder_bias": d_encoder.sum(axis=0),
            "content": encodings.T @ d_content,
            "gate": encodings.T @ d_gate,
            "attention": d_logit @ (contents * gates),
            "output": d_score @ bags,
            "output_bias": d_score.sum(keepdims=True),
        }

    def train(
        self,
        load_instances: Callable[[np.ndarray], np.ndarray],
        offsets: np.ndarray,
        labels: np.ndarray,
        steps: int,
        seed: int,
    ) -> None:
        """Update the weights in place on random mini-batches of bags. ``load_instances`` loads instances by index."""
        rng = np.random.default_rng(seed)
        optimiser = Adam(self.weights, rate=0.01, steps=steps)
        bag_sizes = np.diff(offsets)
        for _ in range(steps):
            batch = rng.choice(
                len(labels), min(_BAGS_PER_STEP, len(labels)), replace=False
            )
            instances = load_instances(
                ragged.concat_ranges(offsets[batch], bag_sizes[batch])
            )
            gradients = self.gradients(
                instances, ragged.lengths_to_offsets(bag_sizes[batch]), labels[batch]
            )
            gradients["encoder"] += _WEIGHT_DECAY * self.weights["encoder"]
            optimiser.step(gradients)
