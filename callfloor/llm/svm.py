"""One-versus-one linear support vector machines over sparse examples."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations
from math import tanh

import numpy as np

from callfloor.llm.hashing import hash_combine

Example = tuple[np.ndarray, np.ndarray]
"""The indices and values of an example's nonzero features."""

_MAX_PASSES = 30
_TOLERANCE = 0.05


@dataclass(frozen=True)
class Duels:
    """One-versus-one classifier with a binary SVM per pair of classes. Predicts the class with the most votes."""

    classes: list[str]
    weights: np.ndarray

    @classmethod
    def fit(
        cls, examples: Mapping[str, Sequence[Example]], features: int, cost: float
    ) -> "Duels":
        """Train a binary SVM on the examples of each pair of classes."""
        classes = sorted(examples)
        weights = [
            train_linear_svm(examples[pos], examples[neg], features, cost)
            for pos, neg in combinations(classes, 2)
        ]
        return cls(classes, np.array(weights, np.float32).reshape(-1, features))

    def choose(self, features: np.ndarray) -> tuple[str, float]:
        """Return the predicted class and a confidence from 0 to 1 that increases with its minimum pairwise margin.

        Ties in vote count are broken by the largest minimum margin, then by class name.
        """
        margins: dict[str, list[float]] = {label: [np.inf] for label in self.classes}
        for (pos, neg), margin in zip(
            combinations(self.classes, 2), (self.weights @ features).tolist()
        ):
            margins[pos].append(margin)
            margins[neg].append(-margin)
        prediction = max(
            margins,
            key=lambda label: (
                sum(margin > 0 for margin in margins[label]),
                min(margins[label]),
            ),
        )
        return prediction, (1 + tanh(2 * min(margins[prediction]))) / 2


def train_linear_svm(
    positive: Sequence[Example], negative: Sequence[Example], features: int, cost: float
) -> np.ndarray:
    """Return the weights that minimize ``|w|**2 / 2 + cost * sum(hinge loss**2)``.

    Uses dual coordinate descent (Hsieh et al., ICML 2008).
    """
    examples = [*positive, *negative]
    labels = [1.0] * len(positive) + [-1.0] * len(negative)
    ridge = 1 / (2 * cost)
    hessian_diag = [float(values @ values) + ridge for _, values in examples]
    weights = np.zeros(features, np.float32)
    duals = [0.0] * len(examples)
    for epoch in range(_MAX_PASSES):
        max_step = 0.0
        for row in np.argsort(hash_combine(np.arange(len(examples)), epoch)).tolist():
            indices, values = examples[row]
            gradient = (
                labels[row] * float(weights.take(indices) @ values)
                - 1
                + ridge * duals[row]
            )
            if step := max(-gradient / hessian_diag[row], -duals[row]):
                duals[row] += step
                weights[indices] += step * labels[row] * values
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return weights
