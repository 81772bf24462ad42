"""A conditional random field with multiple edge types, using loopy belief propagation for inference.

With edges between adjacent tokens and edges between distant mentions of a word, this is the
skip-chain model of Sutton and McCallum (2004). All edges of a type share one table of potentials,
which scores only label disagreement, so a long chain is not itself biased toward any label.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle
from typing import NamedTuple

import numpy as np

_TOLERANCE = 0.02
_MAX_LOG_ODDS = 200
_INDEX_SLOTS = 2**20
_MIN_BATCHES = 5
_TRAINING_ITERATIONS = 12


class Graph(NamedTuple):
    """Hashed ``features`` and their ``values`` (one column per node), and the endpoints of ``edges`` by edge type."""

    features: np.ndarray
    values: np.ndarray
    edges: list[tuple[np.ndarray, np.ndarray]]


@dataclass
class SkipChain:
    """Log potentials: unary ``weights`` by known feature and label, and pairwise ``pairs`` by edge type and label pair.

    Row 0 of ``weights`` is reserved for unknown features and stays zero.
    """

    features: np.ndarray
    weights: np.ndarray
    pairs: np.ndarray

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[Graph, np.ndarray]],
        n_labels: int,
        disagreement_costs: Sequence[float],
        min_steps: int = 200,
        learning_rate: float = 0.4,
        l2_penalty: float = 0.01,
    ) -> SkipChain:
        """Maximise the L2-regularised likelihood of the labels with Adam, approximating marginals by beliefs.

        ``disagreement_costs`` gives, per edge type, the prior cost of an edge whose endpoints have different labels.
        Only features that occur in several batches are learnt, so that the model does not memorise values.
        """
        batch_features = np.concatenate(
            [np.unique(graph.features) for graph, _ in batches]
        )
        unique_features, counts = np.unique(batch_features, return_counts=True)
        features = np.insert(
            unique_features[counts >= min(_MIN_BATCHES, (len(batches) + 1) // 2)], 0, 0
        )
        priors = np.zeros((len(features), n_labels)), np.multiply.outer(
            disagreement_costs, np.eye(n_labels) - 1
        )
        model = cls(features, *map(np.copy, priors))
        parameters = (model.weights, model.pairs)
        moments = [np.zeros((2, *param.shape)) for param in parameters]
        indexed_batches = [(model._indexed(graph), labels) for graph, labels in batches]
        num_steps = max(min_steps, 5 * len(batches))
        for step, batch in zip(range(num_steps), cycle(indexed_batches)):
            for param, prior, gradient, (mean, mean_square) in zip(
                parameters, priors, model._gradients(*batch), moments
            ):
                gradient += l2_penalty * (param - prior)
                mean += (gradient - mean) / min(step + 1, 5)
                mean_square += (gradient**2 - mean_square) / min(step + 1, 30)
                param -= (
                    learning_rate
                    * (1 - step / num_steps)
                    * mean
                    / np.sqrt(mean_square + 0.1)
                )
        return model

    def labels(self, graph: Graph, max_iterations: int = 60) -> np.ndarray:
        """Predict the label with the highest belief for each node."""
        return self._propagate(self._indexed(graph), max_iterations)[0].argmax(axis=1)

    def _indexed(self, graph: Graph) -> Graph:
        """Return ``graph`` with each feature replaced by its row index in ``weights``."""
        index = np.zeros(_INDEX_SLOTS, np.int32)
        index[self.features & _INDEX_SLOTS - 1] = np.arange(len(self.features))
        rows = index[graph.features & _INDEX_SLOTS - 1]
        return graph._replace(features=rows * (self.features[rows] == graph.features))

    def _propagate(
        self, graph: Graph, max_iterations: int
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return log beliefs and messages by edge type and direction. Only nodes whose belief changed resend."""
        rows, values, edges = graph
        beliefs = np.einsum("fn,fnl->nl", values, self.weights.take(rows, axis=0))
        messages = [
            np.zeros((2, len(sources), beliefs.shape[1])) for sources, _ in edges
        ]
        changed = np.ones(len(beliefs), bool)
        for _ in range(max_iterations):
            senders, changed = changed, np.zeros_like(changed)
            for endpoints, edge_messages, potential in zip(
                edges, messages, np.exp(self.pairs)
            ):
                for direction, table in enumerate((potential, potential.T)):
                    active = np.flatnonzero(senders[endpoints[direction]])
                    source = endpoints[direction][active]
                    target = endpoints[1 - direction][active]
                    message = np.log(
                        _odds(
                            beliefs.take(source, 0)
                            - edge_messages[1 - direction].take(active, 0)
                        )
                        @ table
                    )
                    message = message - message[:, :1]
                    delta = message - edge_messages[direction].take(active, 0)
                    edge_messages[direction, active] = message
                    for belief, label_delta in zip(beliefs.T[1:], delta.T[1:]):
                        np.add.at(belief, target, label_delta)
                    changed[
                        target[np.abs(delta) @ np.ones(len(table)) > _TOLERANCE]
                    ] = True
            if not changed.any():
                break
        return beliefs, messages

    def _gradients(
        self, graph: Graph, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients for ``weights`` and ``pairs``: expected minus observed counts."""
        rows, values, edges = graph
        beliefs, messages = self._propagate(graph, _TRAINING_ITERATIONS)
        one_hot = np.eye(beliefs.shape[1])[labels]
        odds = _odds(beliefs)
        errors = odds / odds.sum(axis=1, keepdims=True) - one_hot
        label_grads = [
            np.bincount(rows.ravel(), (values * error).ravel(), len(self.features))
            for error in errors.T
        ]
        weight_grads = np.stack(label_grads, axis=1, dtype=np.float64)
        weight_grads[0] = 0

        pair_grads = []
        for (source, target), edge_messages, potential in zip(
            edges, messages, np.exp(self.pairs)
        ):
            left = _odds(beliefs[source] - edge_messages[1])
            right = _odds(beliefs[target] - edge_messages[0])
            left /= (left @ potential * right).sum(axis=1, keepdims=True)
            pair_grads.append(
                left.T @ right * potential - one_hot[source].T @ one_hot[target]
            )
        return weight_grads, np.array(pair_grads) * (1 - np.eye(beliefs.shape[1]))


def _odds(log_beliefs: np.ndarray) -> np.ndarray:
    """Return the odds of each label relative to label 0."""
    return np.exp(np.minimum(log_beliefs - log_beliefs[:, :1], _MAX_LOG_ODDS))
