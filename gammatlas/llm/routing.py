"""Learn a partitioning of a vector space from a sample (Dong et al., 2020).

The sample's nearest-neighbour graph is split into balanced partitions with a small edge cut.
A small neural network is then trained to predict which partitions contain a normalized vector's
neighbours, which extends the partitioning to all vectors.
"""

import math

import numpy as np

Weights = list[np.ndarray]

_MAX_IMBALANCE = 1.1
_REFINEMENT_SWEEPS = 12
_HIDDEN_UNITS = 128
_TRAINING_STEPS = 800
_BATCH_ROWS = 256
_LEARNING_RATE = 0.01

# Adam decay rates for the first and second moments (beta1 and beta2).
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.999


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector to unit length. Vectors must be non-zero."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def balanced_partition(
    points: np.ndarray, neighbours: np.ndarray, n_partitions: int
) -> np.ndarray:
    """Return each point's partition ID, where row i of `neighbours` lists point i's neighbours.

    Recursive bisection along principal axes gives equal-sized initial partitions. Each point then
    moves to the partition it shares the most edges with, as long as no partition exceeds the mean
    size by more than 10%.
    """
    labels = _recursive_bisect(points, n_partitions)
    sizes = np.bincount(labels, minlength=n_partitions)
    capacity = math.ceil(_MAX_IMBALANCE * len(points) / n_partitions)
    point_ids = np.repeat(np.arange(len(points)), neighbours.shape[1])
    src = np.append(point_ids, neighbours)
    dst = np.append(neighbours, point_ids)
    src, dst = src[src != dst], dst[src != dst]
    order = np.argsort(src, kind="stable")
    adjacency = np.split(
        dst[order], np.searchsorted(src[order], np.arange(1, len(points)))
    )
    for _ in range(_REFINEMENT_SWEEPS):
        for point, neighbour_ids in enumerate(adjacency):
            edge_counts = np.bincount(labels[neighbour_ids], minlength=n_partitions)
            current = labels[point]
            best = (edge_counts * (sizes < capacity)).argmax()
            if edge_counts[best] > edge_counts[current] and sizes[best] < capacity:
                sizes[current], sizes[best], labels[point] = (
                    sizes[current] - 1,
                    sizes[best] + 1,
                    best,
                )
    return labels


def train_router(
    points: np.ndarray, neighbour_labels: np.ndarray, n_partitions: int, seed: int
) -> Weights:
    """Train a network with one hidden layer to predict the partitions of each point's neighbours."""
    rng = np.random.default_rng(seed)
    weights = [
        rng.standard_normal((points.shape[1], _HIDDEN_UNITS), np.float32),
        np.zeros(_HIDDEN_UNITS, np.float32),
        np.zeros((_HIDDEN_UNITS, n_partitions), np.float32),
        np.zeros(n_partitions, np.float32),
    ]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, _TRAINING_STEPS + 1):
        batch_indices = rng.integers(len(points), size=min(_BATCH_ROWS, len(points)))
        gradients = _compute_gradients(
            weights, points[batch_indices], neighbour_labels[batch_indices]
        )
        bias_correction = math.sqrt(1 - _SQUARE_DECAY**step) / (1 - _MEAN_DECAY**step)
        step_size = _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * bias_correction
        for param, gradient, first_moment, second_moment in zip(
            weights, gradients, first_moments, second_moments
        ):
            first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return weights


def score_partitions(weights: Weights, vectors: np.ndarray) -> np.ndarray:
    """Return one row of logits per vector, highest for the partition likeliest to hold its neighbours."""
    return _forward_pass(weights, l2_normalize(vectors).astype(np.float64))[1]


def _forward_pass(
    weights: Weights, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(points @ weights[0] + weights[1], 0)
    return hidden, hidden @ weights[2] + weights[3]


def _compute_gradients(
    weights: Weights, points: np.ndarray, neighbour_labels: np.ndarray
) -> Weights:
    """Compute the gradients of the softmax cross-entropy loss against the neighbours' partitions."""
    hidden, logits = _forward_pass(weights, points)
    grad_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    grad_logits /= grad_logits.sum(axis=1, keepdims=True)
    np.add.at(
        grad_logits,
        (np.arange(len(points))[:, None], neighbour_labels),
        -1 / neighbour_labels.shape[1],
    )
    grad_hidden = (grad_logits @ weights[2].T) * (hidden > 0)
    return [
        points.T @ grad_hidden,
        grad_hidden.sum(axis=0),
        hidden.T @ grad_logits,
        grad_logits.sum(axis=0),
    ]


def _recursive_bisect(points: np.ndarray, n_partitions: int) -> np.ndarray:
    labels = np.zeros(len(points), np.int64)
    if n_partitions > 1:
        centred = points - points.mean(axis=0)
        principal_axis = np.linalg.eigh(centred.T @ centred)[1][:, -1]
        n_left = n_partitions // 2
        left, right = np.split(
            np.argsort(centred @ principal_axis), [len(points) * n_left // n_partitions]
        )
        labels[left] = _recursive_bisect(points[left], n_left)
        labels[right] = n_left + _recursive_bisect(points[right], n_partitions - n_left)
    return labels
