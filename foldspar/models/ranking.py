"""A neural network that ranks censored outcomes by directly minimising a pairwise margin loss.

Each mini-batch is a random sample of rows, so its pairs are an unbiased sample of all pairs.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from foldspar.models.networks import Network
from foldspar.operators.stages import State


@dataclass(frozen=True, kw_only=True)
class RankingNetwork(Network):
    """Predicts a risk score that is higher for earlier events. ``label`` must be ``array(time, event)``."""

    def describe(self, examples: DataFrame) -> State:
        return {"scalar": True}

    @staticmethod
    def loss(outputs: np.ndarray, labels: np.ndarray) -> tuple[float, int, np.ndarray]:
        """Return the total loss, the event count and the gradient.

        Each event contributes its mean hinge loss, with a margin of 1, against all rows with a later time.
        """
        risks, (times, events) = outputs[:, 0], labels.T
        is_comparable = (events[:, None] == 1) & (times[:, None] < times)
        violations = 1 - (risks[:, None] - risks)
        weights = (
            is_comparable
            * (violations > 0)
            / np.maximum(is_comparable.sum(axis=1, keepdims=True), 1)
        )
        gradient = weights.sum(axis=0) - weights.sum(axis=1)
        return (
            float((weights * violations).sum()),
            int((events == 1).sum()),
            gradient[:, None],
        )
