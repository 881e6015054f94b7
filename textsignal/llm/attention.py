"""A gated-attention network that classifies bags of passages (Ilse, Tomczak and Welling, 2018)."""

from dataclasses import dataclass

import numpy as np

from textsignal.llm.texts import lengths_to_offsets, expand_ranges

HIDDEN_UNITS = 32
ATTENTION_UNITS = 16
TRAINING_STEPS = 800
BAGS_PER_STEP = 64
LEARNING_RATE = 0.01
PENALTY = 3e-4


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(values / 2)


@dataclass(frozen=True)
class Bags:
    """Passage features grouped into non-empty bags. Bag ``i`` spans rows ``offsets[i]:offsets[i + 1]``."""

    features: np.ndarray
    offsets: np.ndarray

    def take(self, indices: np.ndarray) -> "Bags":
        """Return the bags at the given indices."""
        sizes = np.diff(self.offsets)[indices]
        return Bags(
            self.features[expand_ranges(self.offsets[indices], sizes)],
            lengths_to_offsets(sizes),
        )

    def sum(self, values: np.ndarray) -> np.ndarray:
        """Sum per-passage values within each bag."""
        return np.add.reduceat(values, self.offsets[:-1])

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Repeat each bag's value for every passage in the bag."""
        return np.repeat(values, np.diff(self.offsets), axis=0)


class ForwardPass:
    """A forward pass over a batch of bags that stores the activations needed for backpropagation."""

    def __init__(self, weights: dict[str, np.ndarray], bags: Bags) -> None:
        self.weights, self.bags = weights, bags
        self.features = bags.features.astype(float)
        self.encoded = np.tanh(
            self.features @ weights["encoder"] + weights["encoder_bias"]
        )
        self.content = np.tanh(self.encoded @ weights["content"])
        self.gate = sigmoid(self.encoded @ weights["gate"])
        relevance = (self.content * self.gate) @ weights["relevance"]
        exp_relevance = np.exp(
            relevance - bags.spread(np.maximum.reduceat(relevance, bags.offsets[:-1]))
        )
        self.attention = exp_relevance / bags.spread(bags.sum(exp_relevance))
        self.pooled = bags.sum(self.attention[:, None] * self.encoded)
        self.scores = sigmoid(self.pooled @ weights["output"] + weights["output_bias"])

    def gradients(self, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Return the gradient of the mean cross-entropy over bags with respect to each weight."""
        weights, bags = self.weights, self.bags
        grad_logit = (self.scores - labels) / len(labels)
        grad_passage_logit = self.attention * bags.spread(grad_logit)
        grad_relevance = grad_passage_logit * (
            (self.encoded - bags.spread(self.pooled)) @ weights["output"]
        )
        grad_gated = np.outer(grad_relevance, weights["relevance"]) * self.gate
        grad_content = grad_gated * (1 - self.content**2)
        grad_gate = grad_gated * self.content * (1 - self.gate)
        grad_encoded = np.outer(grad_passage_logit, weights["output"])
        grad_encoded += (
            grad_content @ weights["content"].T + grad_gate @ weights["gate"].T
        )
        grad_preactivation = grad_encoded * (1 - self.encoded**2)
        return {
            "encoder": self.features.T @ grad_preactivation,
            "encoder_bias": grad_preactivation.sum(axis=0),
            "content": self.encoded.T @ grad_content,
            "gate": self.encoded.T @ grad_gate,
            "relevance": grad_relevance @ (self.content * self.gate),
            "output": grad_logit @ self.pooled,
            "output_bias": grad_logit.sum(keepdims=True),
        }


def init_weights(
    n_features: int, labels: np.ndarray, rng: np.random.Generator
) -> dict[str, np.ndarray]:
    """Initialize the weights so that every bag's score equals the smoothed label mean."""
    return {
        "encoder": rng.normal(0, 0.1, (n_features, HIDDEN_UNITS)),
        "encoder_bias": np.zeros(HIDDEN_UNITS),
        "content": rng.normal(0, HIDDEN_UNITS**-0.5, (HIDDEN_UNITS, ATTENTION_UNITS)),
        "gate": rng.normal(0, HIDDEN_UNITS**-0.5, (HIDDEN_UNITS, ATTENTION_UNITS)),
        "relevance": rng.normal(0, ATTENTION_UNITS**-0.5, ATTENTION_UNITS),
        "output": np.zeros(HIDDEN_UNITS),
        "output_bias": np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 1)]),
    }


def fit(bags: Bags, labels: np.ndarray, seed: int) -> dict[str, np.ndarray]:
    """Train all weights on bag-level labels with Adam. Returns the initial weights if either class is missing."""
    rng = np.random.default_rng(seed)
    weights = init_weights(bags.features.shape[1], labels, rng)
    if len(set(labels)) < 2:
        return weights
    first_moments, second_moments = (
        {name: np.zeros_like(value) for name, value in weights.items()}
        for _ in range(2)
    )
    for step in range(1, TRAINING_STEPS + 1):
        batch_indices = rng.integers(len(labels), size=BAGS_PER_STEP)
        step_size = (
            LEARNING_RATE
            * (1 - step / TRAINING_STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for name, gradient in (
            ForwardPass(weights, bags.take(batch_indices))
            .gradients(labels[batch_indices])
            .items()
        ):
            gradient += PENALTY * weights[name]
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.001 * (gradient**2 - second_moments[name])
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return weights
