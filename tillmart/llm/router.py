"""Learn a partitioning of a vector space from a sample (Dong et al., 2020).

The sample's k-NN graph is split into balanced partitions with a small edge cut. A small neural
network then generalizes to any vector by predicting which partitions contain its neighbours.
"""

from typing import NamedTuple

import numpy as np

_HIDDEN_UNITS = 128
_STEPS, _BATCH, _LEARNING_RATE = 600, 256, 0.01
_SMOOTHING_PASSES, _SHARPENING_PASSES = 40, 10


def balanced_partition(neighbours: np.ndarray, depth: int) -> np.ndarray:
    """Assign each node to one of ``2 ** depth`` partitions whose sizes differ by at most one.

    ``neighbours`` has one row of neighbours per node. This is recursive spectral bisection:
    averaging random values over a partition's internal edges approximates its Fiedler vector, whose
    median gives a good cut. Averaging the side labels in the same way then refines the cut by
    moving each node to the side that contains most of its neighbours.
    """
    n_nodes = len(neighbours)
    rng = np.random.default_rng(0)
    nodes = np.repeat(np.arange(n_nodes), neighbours.shape[1])
    src = np.concatenate([nodes, neighbours.ravel()])
    dst = np.concatenate([neighbours.ravel(), nodes])
    partitions = np.zeros(n_nodes, np.int64)
    for _ in range(depth):
        src, dst = (
            src[partitions[src] == partitions[dst]],
            dst[partitions[src] == partitions[dst]],
        )
        degrees = np.bincount(src, minlength=n_nodes) + 1
        sizes = np.bincount(partitions)
        values = rng.standard_normal(n_nodes)
        for _ in range(_SMOOTHING_PASSES):
            values = (values + np.bincount(src, values[dst], n_nodes)) / degrees
            values -= (np.bincount(partitions, values) / sizes)[partitions]
        for _ in range(_SHARPENING_PASSES):
            sides = _upper_half_mask(partitions, values) - 0.5
            values = values / 2 + np.bincount(src, sides[dst], n_nodes) / degrees
        partitions = 2 * partitions + _upper_half_mask(partitions, values)
    return partitions


def _upper_half_mask(partitions: np.ndarray, values: np.ndarray) -> np.ndarray:
    sizes = np.bincount(partitions)
    ranks = np.argsort(np.lexsort((values, partitions)))
    return ranks >= (sizes.cumsum() - sizes // 2)[partitions]


class Router(NamedTuple):
    """A neural network with one hidden layer that scores each partition for a unit vector."""

    inner: np.ndarray
    inner_bias: np.ndarray
    outer: np.ndarray
    outer_bias: np.ndarray

    @classmethod
    def fit(
        cls, vectors: np.ndarray, neighbour_partitions: np.ndarray, n_partitions: int
    ) -> "Router":
        """Train with Adam, using each vector's ``neighbour_partitions`` distribution as its target."""
        rng = np.random.default_rng(0)
        router = cls(
            rng.standard_normal((vectors.shape[1], _HIDDEN_UNITS), np.float32),
            np.zeros(_HIDDEN_UNITS, np.float32),
            np.zeros((_HIDDEN_UNITS, n_partitions), np.float32),
            np.zeros(n_partitions, np.float32),
        )
        first_moments, second_moments = (
            [np.zeros_like(weights) for weights in router] for _ in range(2)
        )
        for step in range(1, _STEPS + 1 if len(vectors) else 0):
            batch_indices = rng.integers(len(vectors), size=_BATCH)
            lr = (
                _LEARNING_RATE
                * (1 - step / _STEPS)
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            grads = router._slopes(
                vectors[batch_indices], neighbour_partitions[batch_indices]
            )
            for weights, grad, m, v in zip(
                router, grads, first_moments, second_moments, strict=True
            ):
                m += 0.1 * (grad - m)
                v += 0.001 * (grad**2 - v)
                weights -= lr * m / (np.sqrt(v) + 1e-8)
        return router

    def ratings(self, vectors: np.ndarray) -> np.ndarray:
        """Return the logit (unnormalized log probability) for each vector and partition."""
        return self._hidden(vectors) @ self.outer + self.outer_bias

    def ranked_parts(self, vectors: np.ndarray) -> np.ndarray:
        return np.argsort(-self.ratings(vectors), axis=1, kind="stable")

    def _hidden(self, vectors: np.ndarray) -> np.ndarray:
        return np.maximum(vectors @ self.inner + self.inner_bias, 0)

    def _slopes(
        self, vectors: np.ndarray, neighbour_partitions: np.ndarray
    ) -> list[np.ndarray]:
        """Compute the gradient of the cross-entropy loss with respect to each parameter."""
        hidden = self._hidden(vectors)
        logits = self.ratings(vectors)
        logit_grads = np.exp(logits - logits.max(axis=1, keepdims=True))
        logit_grads /= logit_grads.sum(axis=1, keepdims=True)
        targets = np.arange(len(vectors))[:, None], neighbour_partitions
        np.subtract.at(logit_grads, targets, 1 / neighbour_partitions.shape[1])
        hidden_grads = (logit_grads @ self.outer.T) * (hidden > 0)
        return [
            vectors.T @ hidden_grads,
            hidden_grads.sum(0),
            hidden.T @ logit_grads,
            logit_grads.sum(0),
        ]
