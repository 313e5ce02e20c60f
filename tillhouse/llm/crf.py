"""A pairwise conditional random field (CRF) over an arbitrary graph, using loopy belief propagation.

See Sutton and McCallum, "Collective Segmentation and Labeling of Distant Entities in Information Extraction" (2004).
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

INFERENCE_ITERATIONS = 12
DAMPING = 0.3

_TRAINING_ITERATIONS = 3
_UNARY_LOSS_WEIGHT = 3
_LEARNING_RATE = 0.4


@dataclass(frozen=True)
class Indicators:
    """A sparse indicator matrix in coordinate (COO) format, with a one at each ``(rows[i], columns[i])``."""

    rows: np.ndarray
    columns: np.ndarray
    shape: tuple[int, int]

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        return _sum_by_node(
            self.rows, (row.take(self.columns) for row in dense.T.copy()), self.shape[0]
        ).T

    def transpose(self) -> "Indicators":
        return Indicators(self.columns, self.rows, self.shape[::-1])


@dataclass(frozen=True)
class Graph:
    """A graph with one ``features`` row per node and one ``edges`` row (source, target, edge type) per edge."""

    features: np.ndarray | Indicators
    edges: np.ndarray


@dataclass(frozen=True)
class Field:
    """CRF log-potentials: ``unary`` is indexed by feature and label, ``pairwise`` by edge type and endpoint labels."""

    unary: np.ndarray
    pairwise: np.ndarray

    def marginals(
        self, graph: Graph, n_iterations: int = INFERENCE_ITERATIONS
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the marginal probabilities of each node's labels and each edge's label pairs.

        The iteration count is fixed, so a node's result does not depend on unrelated parts of the batch.
        """
        scores = graph.features @ self.unary
        edge_types = graph.edges[:, 2]
        potentials = np.exp(self.pairwise)
        # Most nodes are isolated and skip message passing, which uses one contiguous row per label.
        connected_nodes, endpoints = np.unique(
            graph.edges[:, :2].T, return_inverse=True
        )
        (src, dst), scores = endpoints.reshape(2, -1), np.ascontiguousarray(scores.T)
        unary_scores = scores[:, connected_nodes]
        edges_by_type = [
            np.flatnonzero(edge_types == type_id) for type_id in range(len(potentials))
        ]
        forward = backward = np.zeros((len(unary_scores), len(edge_types)))
        for iteration in range(n_iterations + 1):
            beliefs = (
                unary_scores
                + _sum_by_node(dst, forward, len(connected_nodes))
                + _sum_by_node(src, backward, len(connected_nodes))
            )
            # The message to a neighbor excludes the incoming message from that neighbor.
            src_beliefs = _softmax(beliefs.take(src, 1) - backward)
            dst_beliefs = _softmax(beliefs.take(dst, 1) - forward)
            if iteration < n_iterations:
                forward = DAMPING * forward + (1 - DAMPING) * _compute_messages(
                    src_beliefs, potentials.transpose(0, 2, 1), edges_by_type
                )
                backward = DAMPING * backward + (1 - DAMPING) * _compute_messages(
                    dst_beliefs, potentials, edges_by_type
                )
        scores[:, connected_nodes] = beliefs
        edge_beliefs = (
            src_beliefs[:, None]
            * potentials.transpose(1, 2, 0).take(edge_types, 2)
            * dst_beliefs
        )
        return _softmax(scores).T, (
            edge_beliefs / edge_beliefs.sum(axis=(0, 1))
        ).transpose(2, 0, 1)

    @classmethod
    def fit(
        cls,
        graph: Graph,
        labels: np.ndarray,
        n_labels: int,
        n_edge_types: int,
        n_steps: int = 60,
        l2_penalty: float = 1.5,
    ) -> "Field":
        """Maximize the L2-regularized log-likelihood with Adam. The gradient is observed minus expected counts.

        The objective includes a unary-only likelihood term for each node. Without it, one unambiguous mention would
        remove the training signal from all its repeats. The weights for matching labels (the pairwise diagonal) are
        tied, so repetition alone does not favor any label.
        """
        model = cls(
            np.zeros((graph.features.shape[1], n_labels)),
            np.zeros((n_edge_types, n_labels, n_labels)),
        )
        src, dst, edge_types = graph.edges.T
        node_targets = np.eye(n_labels)[labels]
        edge_targets = node_targets[src][:, :, None] * node_targets[dst][:, None, :]
        moments = [
            np.zeros((2, *weights.shape)) for weights in (model.unary, model.pairwise)
        ]
        for step in range(n_steps):
            node_marginals, edge_marginals = model.marginals(
                graph, _TRAINING_ITERATIONS
            )
            pairwise_grad = np.tensordot(
                np.eye(n_edge_types)[edge_types].T, edge_targets - edge_marginals, 1
            )
            np.einsum("kaa->ka", pairwise_grad)[:] = np.einsum("kaa->k", pairwise_grad)[
                :, None
            ]
            unary_probs = _softmax((graph.features @ model.unary).T).T
            likelihood_grads = (
                graph.features.transpose()
                @ (
                    node_targets
                    - node_marginals
                    + _UNARY_LOSS_WEIGHT * (node_targets - unary_probs)
                ),
                pairwise_grad,
            )
            for weights, likelihood_grad, (first_moment, second_moment) in zip(
                (model.unary, model.pairwise), likelihood_grads, moments, strict=True
            ):
                gradient = likelihood_grad - l2_penalty * weights
                first_moment += 0.3 * (gradient - first_moment)
                second_moment += 0.2 * (gradient**2 - second_moment)
                weights += (
                    _LEARNING_RATE
                    * (1 - step / n_steps)
                    * first_moment
                    / np.sqrt(second_moment + 1)
                )
        return model


def _compute_messages(
    beliefs: np.ndarray, potentials: np.ndarray, edges_by_type: list[np.ndarray]
) -> np.ndarray:
    messages = np.empty_like(beliefs)
    for matrix, edges in zip(potentials, edges_by_type, strict=True):
        messages[:, edges] = matrix @ beliefs.take(edges, 1)
    return np.log(messages)


def _sum_by_node(
    nodes: np.ndarray, messages: Iterable[np.ndarray], n_nodes: int
) -> np.ndarray:
    return np.array([np.bincount(nodes, row, n_nodes) for row in messages], float)


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)
