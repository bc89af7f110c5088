"""A skip-chain conditional random field (Sutton and McCallum, 2004), with inference by loopy belief propagation.

Tokens have features, adjacent tokens share a chain potential, and similar distant tokens share a skip potential.
Documents are batched as disconnected components of one graph so that inference is vectorized across all of them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_PROPAGATION_ITERATIONS = 8
_DAMPING = 0.25


@dataclass(frozen=True)
class Graph:
    """One row of binary ``features`` per token, with chain and skip edges as (earlier, later) token index pairs."""

    features: np.ndarray
    chain: np.ndarray
    skips: np.ndarray


@dataclass(frozen=True)
class SkipChainCrf:
    """Log-potentials for each (feature, label) pair and for each label pair on chain and skip edges."""

    unary: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    @classmethod
    def fit(
        cls,
        graph: Graph,
        labels: np.ndarray,
        label_count: int,
        steps: int = 80,
        l2_penalty: float = 0.1,
    ):
        """Maximise the conditional likelihood with Adam, using beliefs to approximate the exact marginals."""
        one_hot = np.eye(label_count)[labels]
        observed = [
            graph.features.T @ one_hot,
            *(one_hot[src].T @ one_hot[dst] for src, dst in _edge_endpoints(graph)),
        ]
        weights, moments1, moments2 = (
            [np.zeros_like(counts) for counts in observed] for _ in range(3)
        )
        for step in range(1, steps + 1):
            beliefs, pair_totals = cls(*weights)._propagate(graph)
            expected = [graph.features.T @ beliefs, *pair_totals]
            for weight, moment1, moment2, obs, exp in zip(
                weights, moments1, moments2, observed, expected, strict=True
            ):
                gradient = obs - exp - l2_penalty * weight
                moment1 += 0.2 * (gradient - moment1)
                moment2 += 0.1 * (gradient**2 - moment2)
                weight += (
                    0.25
                    * (1 - step / (steps + 1))
                    * moment1
                    / (np.sqrt(moment2) + 1e-8)
                )
        return cls(*weights)

    def beliefs(self, graph: Graph) -> np.ndarray:
        """Return each token's label probabilities. A document's beliefs are independent of others in the graph."""
        return self._propagate(graph)[0]

    def _propagate(self, graph: Graph) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return token beliefs and pairwise beliefs summed by edge type, after a fixed number of iterations."""
        unary_scores = graph.features @ self.unary
        potentials = [np.exp(self.chain), np.exp(self.skip)]
        edge_sets = []
        for (src, dst), potential in zip(
            _edge_endpoints(graph), potentials, strict=True
        ):
            edge_sets += [(src, dst, potential), (dst, src, potential.T)]
        messages = [
            np.zeros((len(sender), unary_scores.shape[1])) for sender, _, _ in edge_sets
        ]
        log_beliefs = unary_scores

        def compute_cavity_beliefs(index: int) -> np.ndarray:
            return _softmax(log_beliefs[edge_sets[index][0]] - messages[index ^ 1])

        for _ in range(_PROPAGATION_ITERATIONS):
            updates = [
                np.log(compute_cavity_beliefs(i) @ potential)
                for i, (_, _, potential) in enumerate(edge_sets)
            ]
            messages = [
                _DAMPING * old + (1 - _DAMPING) * new
                for old, new in zip(messages, updates, strict=True)
            ]
            log_beliefs = unary_scores.copy()
            for (_, receiver, _), message in zip(edge_sets, messages, strict=True):
                np.add.at(log_beliefs, receiver, message)

        pair_totals = []
        for edge_type, potential in enumerate(potentials):
            src_beliefs = compute_cavity_beliefs(2 * edge_type)
            dst_beliefs = compute_cavity_beliefs(2 * edge_type + 1)
            normalizer = ((src_beliefs @ potential) * dst_beliefs).sum(
                axis=1, keepdims=True
            )
            pair_totals.append(potential * ((src_beliefs / normalizer).T @ dst_beliefs))
        return _softmax(log_beliefs), pair_totals


def _edge_endpoints(graph: Graph) -> list[np.ndarray]:
    return [graph.chain.T, graph.skips.T]


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)
