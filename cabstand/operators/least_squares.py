"""Single-pass linear least squares.

Spark computes the Gram matrix, the sums of all pairwise products of the inputs. This small matrix is
sufficient to fit weights for any L2 penalty and to evaluate any weights. Matrices of disjoint row sets
are additive, so a full cross-validation needs only one scan.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An input is collinear if earlier inputs explain all but this fraction of its sum of squares.
_COLLINEARITY_TOLERANCE = 1e-10
# Treat a squared error as zero if it is at most this fraction of the magnitude of the cancelling terms.
_ROUNDING_TOLERANCE = 1e-14


@dataclass(frozen=True)
class Moments:
    """Sums of pairwise products of the inputs and the target (last). The first input is the constant 1."""

    products: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        return Moments(self.products + other.products)

    @property
    def rows(self) -> float:
        return float(self.products[0, 0])

    def without(self, index: int) -> Moments:
        """Return the moments with the input at ``index`` removed."""
        return Moments(
            np.delete(np.delete(self.products, index, axis=0), index, axis=1)
        )

    def fit(self, penalty: float = 0.0) -> np.ndarray:
        """Fit ridge regression: minimise MSE plus ``penalty`` times the squared non-intercept weights.

        With no penalty, an input that is a linear combination of earlier inputs gets a weight of 0.
        """
        gram = self.products[:-1, :-1]
        rhs = self.products[:-1, -1]
        gram = gram + np.diag([0.0] + [penalty * self.rows] * (len(gram) - 1))
        pivots = _find_independent_inputs(gram)
        weights = np.zeros(len(gram))
        weights[pivots] = np.linalg.solve(gram[np.ix_(pivots, pivots)], rhs[pivots])
        return weights

    def squared_error(self, weights: np.ndarray) -> float:
        """Return the sum of squared errors for the given weights on these rows."""
        coefficients = np.append(weights, -1.0)
        sse = float(coefficients @ self.products @ coefficients)
        magnitude = abs(coefficients) @ abs(self.products) @ abs(coefficients)
        return sse if sse > _ROUNDING_TOLERANCE * magnitude else 0.0

    def rmse(self, weights: np.ndarray) -> float:
        return math.sqrt(self.squared_error(weights) / self.rows)


def _find_independent_inputs(gram: np.ndarray) -> list[int]:
    """Return the indices of linearly independent inputs, using Gaussian elimination in input order."""
    reduced_gram, pivots = gram.copy(), []
    for index in range(len(gram)):
        if reduced_gram[index, index] > _COLLINEARITY_TOLERANCE * gram[index, index]:
            pivots.append(index)
            reduced_gram -= (
                np.outer(reduced_gram[index], reduced_gram[index])
                / reduced_gram[index, index]
            )
    return pivots


def moments_by_fold(
    df: DataFrame, inputs: Sequence[Column], target: Column, fold: Column
) -> dict[int, Moments]:
    """Compute the moments of each non-empty fold. ``fold`` must have low cardinality."""
    size = len(inputs) + 1
    features_df = df.select(
        fold.alias("fold"),
        *(
            column.cast("double").alias(f"x{i}")
            for i, column in enumerate([*inputs, target])
        ),
    )
    upper_indices = np.triu_indices(size)
    sums = features_df.groupBy("fold").agg(
        *(F.expr(f"sum(x{i} * x{j})") for i, j in zip(*upper_indices))
    )
    moments = {}
    for fold_id, *upper_triangle in sums.collect():
        products = np.zeros((size, size))
        products[upper_indices] = products.T[upper_indices] = upper_triangle
        moments[fold_id] = Moments(products)
    return moments
