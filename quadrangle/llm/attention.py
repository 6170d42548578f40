"""A multiple-instance classifier for bags of vectors, trained on bag-level labels.

This is the gated attention pooling of Ilse et al., "Attention-based Deep Multiple Instance
Learning" (2018). For the instances x of a bag:

    h = tanh(x E + e)
    a = softmax((tanh(h V) * sigmoid(h U)) w)
    p = sigmoid(sum(a h) c + b)

Bags are concatenated into one matrix, and ``bag_sizes`` holds their instance counts (at least 1).
"""

from collections.abc import Callable, Sequence

import numpy as np

from quadrangle.llm.texts import lengths_to_offsets

Weights = dict[str, np.ndarray]

_HIDDEN, _GATES = 24, 12
_STEPS, _BAGS_PER_STEP = 600, 64
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 0.001


def encode(weights: Weights, instances: np.ndarray) -> np.ndarray:
    """Compute the hidden representation of each instance."""
    return np.tanh(instances @ weights["E"] + weights["e"])


def classify(
    weights: Weights, hidden: np.ndarray, bag_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each bag's probability of label 1 and each encoded instance's attention weight."""
    *_, attention, pooled = _apply_attention_pooling(weights, hidden, bag_sizes)
    return _sigmoid(pooled @ weights["c"] + weights["b"]), attention


def fit(
    bags: Sequence[np.ndarray],
    labels: np.ndarray,
    preprocess: Callable[[np.ndarray], np.ndarray],
    seed: int = 0,
) -> Weights:
    """Minimize cross-entropy with Adam over a fixed number of random mini-batches.

    ``preprocess`` is applied one batch at a time, so the full dataset is never copied.
    """
    rng = np.random.default_rng(seed)
    weights = init_weights(bags[0].shape[1], rng)
    first_moment = dict.fromkeys(weights, 0.0)
    second_moment = dict.fromkeys(weights, 0.0)
    bag_sizes = np.array([len(bag) for bag in bags])
    for step in range(1, _STEPS + 1):
        batch_idx = rng.choice(len(bags), min(_BAGS_PER_STEP, len(bags)), replace=False)
        instances = preprocess(np.concatenate([bags[i] for i in batch_idx]))
        lr = _LEARNING_RATE * min(1, 2 - 2 * step / _STEPS)
        for name, grad in compute_gradients(
            weights, instances, bag_sizes[batch_idx], labels[batch_idx]
        ).items():
            grad = grad + _WEIGHT_DECAY * weights[name]
            first_moment[name] = 0.9 * first_moment[name] + 0.1 * grad
            second_moment[name] = 0.999 * second_moment[name] + 0.001 * grad**2
            denom = np.sqrt(second_moment[name] / (1 - 0.999**step)) + 1e-8
            weights[name] -= lr * first_moment[name] / (1 - 0.9**step) / denom
    return weights


def init_weights(n_features: int, rng: np.random.Generator) -> Weights:
    """Initialize small random weights and zero biases, named as in the module docstring."""
    shapes = {
        "E": (n_features, _HIDDEN),
        "V": (_HIDDEN, _GATES),
        "U": (_HIDDEN, _GATES),
        "w": (_GATES,),
        "c": (_HIDDEN,),
    }
    weights = {
        name: rng.normal(0, shape[0] ** -0.5, shape) for name, shape in shapes.items()
    }
    return weights | {"e": np.zeros(_HIDDEN), "b": np.zeros(1)}


def compute_gradients(
    weights: Weights, instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradient of the mean cross-entropy loss with respect to each weight."""
    hidden = encode(weights, instances)
    activation, gate, attention, pooled = _apply_attention_pooling(
        weights, hidden, bag_sizes
    )
    d_logit = (_sigmoid(pooled @ weights["c"] + weights["b"]) - labels) / len(labels)

    d_weighted = np.outer(d_logit.repeat(bag_sizes) * attention, weights["c"])
    d_scores = (d_weighted * (hidden - pooled.repeat(bag_sizes, axis=0))).sum(axis=1)
    d_gated = np.outer(d_scores, weights["w"])
    d_activation = d_gated * gate * (1 - activation**2)
    d_gate = d_gated * activation * gate * (1 - gate)
    d_hidden = d_weighted + d_activation @ weights["V"].T + d_gate @ weights["U"].T
    d_encoded = d_hidden * (1 - hidden**2)
    return {
        "E": instances.T @ d_encoded,
        "e": d_encoded.sum(axis=0),
        "V": hidden.T @ d_activation,
        "U": hidden.T @ d_gate,
        "w": (activation * gate).T @ d_scores,
        "c": pooled.T @ d_logit,
        "b": d_logit.sum(keepdims=True),
    }


def _apply_attention_pooling(
    weights: Weights, hidden: np.ndarray, bag_sizes: np.ndarray
) -> tuple[np.ndarray, ...]:
    offsets = lengths_to_offsets(bag_sizes)[:-1]
    activation = np.tanh(hidden @ weights["V"])
    gate = _sigmoid(hidden @ weights["U"])
    scores = (activation * gate) @ weights["w"]
    attention = np.exp(scores - np.maximum.reduceat(scores, offsets).repeat(bag_sizes))
    attention /= np.add.reduceat(attention, offsets).repeat(bag_sizes)
    return (
        activation,
        gate,
        attention,
        np.add.reduceat(attention[:, None] * hidden, offsets),
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
