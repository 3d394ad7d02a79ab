"""A linear-chain conditional random field (Lafferty et al., 2001) with two labels and named binary features."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from logloom.llm.optimize import minimise


@dataclass(frozen=True)
class Chain:
    """An input sequence: each position's features and the type (a small integer) of its incoming transition."""

    features: Sequence[Sequence[str]]
    steps: Sequence[int]


@dataclass(frozen=True)
class Crf:
    """A CRF with feature weights for the True label and ``transitions[transition type, previous label, label]``."""

    weights: Mapping[str, float]
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        chains: Sequence[Chain],
        labels: Sequence[Sequence[bool]],
        step_kinds: int,
        l2_penalty: float = 0.5,
    ) -> "Crf":
        """Maximise the conditional log-likelihood of ``labels`` minus ``l2_penalty`` times half the squared L2 norm."""
        training_set = _TrainingSet(chains, labels, step_kinds)
        parameters = minimise(
            lambda x: training_set.gradient(x) + l2_penalty * x,
            training_set.size,
            steps=120,
            rate=0.3,
        )
        weights, transitions = training_set.unpack(parameters)
        return cls(dict(zip(training_set.names, weights.tolist())), transitions)

    def decode(self, chain: Chain) -> list[bool]:
        """Return the most probable labels using Viterbi decoding. Unknown features are ignored; ties resolve to False."""
        transitions = self.transitions.tolist()
        backpointers = []
        false_score = true_score = 0.0
        for features, transition_type in zip(chain.features, chain.steps):
            (false_false, false_true), (true_false, true_true) = (
                transitions[transition_type] if backpointers else ((0, 0), (0, 0))
            )
            to_false = (false_score + false_false, true_score + true_false)
            to_true = (false_score + false_true, true_score + true_true)
            backpointers.append((to_false[1] > to_false[0], to_true[1] > to_true[0]))
            false_score = max(to_false)
            true_score = max(to_true) + sum(
                self.weights.get(name, 0.0) for name in features
            )

        labels, label = [], true_score > false_score
        for backpointer in reversed(backpointers):
            labels.append(label)
            label = backpointer[label]
        return labels[::-1]


class _TrainingSet:
    """Concatenated training chains. The forward-backward passes are vectorised across chains at each position."""

    def __init__(
        self, chains: Sequence[Chain], labels: Sequence[Sequence[bool]], step_kinds: int
    ):
        feature_rows = [features for chain in chains for features in chain.features]
        self.names = sorted({name for features in feature_rows for name in features})
        self.size = len(self.names) + 4 * step_kinds
        feature_indices = {name: index for index, name in enumerate(self.names)}
        self._columns = np.array(
            [feature_indices[name] for features in feature_rows for name in features],
            np.int64,
        )
        self._rows = np.array(
            [row for row, features in enumerate(feature_rows) for _ in features],
            np.int64,
        )
        self._steps = np.array(
            [transition_type for chain in chains for transition_type in chain.steps],
            np.int64,
        )
        self._labels = np.array(
            [label for chain_labels in labels for label in chain_labels], np.int64
        )

        positions = np.array(
            [position for chain in chains for position in range(len(chain.steps))],
            np.int64,
        )
        self._later = np.flatnonzero(positions)
        self._levels = np.split(
            np.argsort(positions, kind="stable"), np.cumsum(np.bincount(positions))
        )[1:-1]

    def unpack(self, parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return parameters[: len(self.names)], parameters[len(self.names) :].reshape(
            -1, 2, 2
        )

    def gradient(self, parameters: np.ndarray) -> np.ndarray:
        """Return the gradient of the negative log-likelihood: expected counts minus observed counts."""
        weights, transitions = self.unpack(parameters)
        emission_scores = np.outer(
            np.bincount(self._rows, weights[self._columns], len(self._labels)), [0, 1]
        )
        edge_scores = transitions[self._steps] + emission_scores[:, None, :]

        forward = emission_scores.astype(float)
        backward = np.zeros(emission_scores.shape)
        for rows in self._levels:
            forward[rows] = np.logaddexp.reduce(
                forward[rows - 1, :, None] + edge_scores[rows], axis=1
            )
        for rows in reversed(self._levels):
            backward[rows - 1] = np.logaddexp.reduce(
                edge_scores[rows] + backward[rows, None, :], axis=2
            )
        log_z = np.logaddexp.reduce(forward + backward, axis=1)
        edge_rows = self._later

        residuals = np.exp(forward[:, 1] + backward[:, 1] - log_z) - self._labels
        edge_residuals = np.exp(
            forward[edge_rows - 1, :, None]
            + edge_scores[edge_rows]
            + backward[edge_rows, None, :]
            - log_z[edge_rows, None, None]
        )
        edge_residuals[
            np.arange(len(edge_rows)),
            self._labels[edge_rows - 1],
            self._labels[edge_rows],
        ] -= 1
        transition_gradient = np.eye(len(transitions))[
            self._steps[edge_rows]
        ].T @ edge_residuals.reshape(-1, 4)
        return np.append(
            np.bincount(self._columns, residuals[self._rows], len(weights)),
            transition_gradient,
        )
