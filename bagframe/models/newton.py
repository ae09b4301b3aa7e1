"""Multinomial logistic regression using Newton's method, which reaches Spark ML's optimum in a few passes, not dozens.

All fits share the same passes over the data, which is cached once in single precision.
"""

import operator
import sys
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark import RDD, cloudpickle
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from bagframe.models.blocks import Block, FitSpec, to_cached_blocks

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The three classes' coefficients sum to zero at the optimum, so they are parameterised by two orthonormal contrasts.
CONTRASTS = np.array([[1, 1], [-1, 1], [0, -2]]) / np.sqrt([2, 6])

# A fit has converged once a step is expected to reduce the mean loss by less than this.
TOLERANCE = 1e-7


def can_solve(settings: Mapping[str, object], class_sizes: Sequence[int]) -> bool:
    """Return whether this solver supports all the settings and the problem has a unique optimum."""
    is_supported = (
        settings.keys() <= {"family", "regParam", "maxIter"}
        and settings.get("family") == "multinomial"
    )
    return is_supported and settings.get("regParam", 0) > 0 and all(class_sizes)


@dataclass(frozen=True)
class RegressionState:
    """Regression parameters: an intercept and the coefficients of the standardised features for each contrast."""

    fit: FitSpec
    means: np.ndarray
    scales: np.ndarray
    coefficients: np.ndarray

    def inputs(self, features: np.ndarray) -> np.ndarray:
        return features

    def design(self, features: np.ndarray) -> np.ndarray:
        design = np.ones((len(features), 1 + len(self.means)))
        np.subtract(features, self.means, out=design[:, 1:])
        design[:, 1:] *= self.scales
        return design

    def log_probabilities(self, design: np.ndarray) -> np.ndarray:
        """Return the log probabilities with shape ``(n_classes, n_rows)``."""
        logits = CONTRASTS @ self.coefficients @ design.T
        logits -= logits.max(axis=0)
        return logits - np.log(np.exp(logits).sum(axis=0))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return np.exp(self.log_probabilities(self.design(features))).T

    def as_spark_model(self, spark: SparkSession) -> LogisticRegressionModel:
        """Convert to a Spark ML model by fitting with equal lower and upper bounds.

        Spark ML only accepts coefficients as bounds, so they cannot be set directly.
        """
        class_coefficients = CONTRASTS @ self.coefficients
        slopes = class_coefficients[:, 1:] * self.scales
        intercepts = DenseVector(class_coefficients[:, 0] - slopes @ self.means)
        coefficient_matrix = DenseMatrix(*slopes.shape, slopes.ravel("F"))
        estimator = LogisticRegression(
            family="multinomial",
            lowerBoundsOnCoefficients=coefficient_matrix,
            upperBoundsOnCoefficients=coefficient_matrix,
            lowerBoundsOnIntercepts=intercepts,
            upperBoundsOnIntercepts=intercepts,
        )
        features = array_to_vector(
            expr(f"array_repeat(double(id), {len(self.means)})")
        ).alias("features")
        return estimator.fit(
            spark.range(len(slopes), numPartitions=1).select(
                features, col("id").alias("label")
            )
        )


def _get_training_rows(
    block: Block, fit: FitSpec
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows = fit.rows(block)
    return (
        block[fit.features].take(rows, axis=0),
        block["y"].take(rows),
        block[fit.weight].take(rows).astype(float),
    )


def _moments(block: Block, fit: FitSpec) -> tuple:
    """Return the sums of weights and squared weights, and each feature's weighted mean and M2 (squared deviations)."""
    features, _, weights = _get_training_rows(block, fit)
    means = weights @ features / (weights.sum() or 1)
    return weights.sum(), weights @ weights, means, weights @ (features - means) ** 2


def _merge_moments(first: tuple, second: tuple) -> tuple:
    weights, sq_weights, means, m2s = zip(first, second)
    delta = means[1] - means[0]
    fraction = weights[1] / (sum(weights) or 1)
    return (
        sum(weights),
        sum(sq_weights),
        means[0] + fraction * delta,
        sum(m2s) + weights[0] * fraction * delta**2,
    )


def _init_model(
    fit: FitSpec,
    weight_sum: float,
    sq_weight_sum: float,
    means: np.ndarray,
    m2: np.ndarray,
) -> RegressionState:
    """Initialise a model with zero coefficients. Constant features get a scale of 0, so theirs stay zero."""
    stds = np.sqrt(m2 / (weight_sum - sq_weight_sum / weight_sum))
    scales = np.divide(
        1, stds, out=np.zeros_like(stds), where=stds > 1e-12 * np.abs(means)
    )
    return RegressionState(fit, means, scales, np.zeros((2, 1 + len(means))))


def _derivatives(block: Block, model: RegressionState) -> np.ndarray:
    """Return the block's total weight, loss, gradient and Hessian as one flat array.

    The Hessian is computed in single precision, which does not affect the optimum.
    """
    features, y, weights = _get_training_rows(block, model.fit)
    design = model.design(features)
    one_hot = y == np.arange(len(CONTRASTS))[:, None]
    log_probs = model.log_probabilities(design)
    probs = np.exp(log_probs)
    gradient = CONTRASTS.T @ (probs - one_hot) * weights @ design
    design_f32 = design.astype(np.float32)
    expected = CONTRASTS.T @ probs

    def compute_hessian_block(first: int, second: int) -> np.ndarray:
        covariance = (
            CONTRASTS[:, first] * CONTRASTS[:, second] @ probs
            - expected[first] * expected[second]
        )
        return design_f32.T @ (
            design_f32 * (weights * covariance).astype(np.float32)[:, None]
        )

    off_diagonal = compute_hessian_block(0, 1)
    hessian = np.block(
        [
            [compute_hessian_block(0, 0), off_diagonal],
            [off_diagonal.T, compute_hessian_block(1, 1)],
        ]
    )
    return np.concatenate(
        [
            [weights.sum(), -(log_probs * one_hot).sum(axis=0) @ weights],
            gradient.ravel(),
            hessian.ravel(),
        ]
    )


def _all_derivatives(models: Sequence[RegressionState], block: Block) -> np.ndarray:
    return np.array([_derivatives(block, model) for model in models])


def _newton_step(
    model: RegressionState, sums: np.ndarray
) -> tuple[float, float, np.ndarray]:
    """Return the regularised mean loss, its expected decrease after a Newton step, and the updated coefficients."""
    penalties = np.full_like(model.coefficients, model.fit.settings["regParam"])
    penalties[:, 0] = 0
    penalties = penalties.ravel()
    coefs = model.coefficients.ravel()
    (loss,), gradient, hessian = np.split(sums[1:] / sums[0], [1, 1 + len(coefs)])
    gradient = gradient + penalties * coefs
    step = np.linalg.solve(
        hessian.reshape(len(coefs), -1) + np.diag(penalties), gradient
    )
    return (
        loss + penalties @ coefs**2 / 2,
        gradient @ step / 2,
        (coefs - step).reshape(model.coefficients.shape),
    )


def _solve(
    blocks: RDD, initial_models: Sequence[RegressionState]
) -> list[RegressionState]:
    """Iterate until every model converges or reaches ``maxIter``, halving any step that increases the loss."""
    models = list(initial_models)
    pending = list(range(len(initial_models)))
    best = {}
    n_passes = 0
    while pending:
        sums = blocks.map(
            partial(_all_derivatives, [models[index] for index in pending])
        ).treeReduce(operator.add)
        n_passes += 1
        for index, model_sums in zip(list(pending), sums):
            model = models[index]
            loss, expected_decrease, coefficients = _newton_step(model, model_sums)
            if index in best and loss > best[index][0]:
                expected_decrease = np.inf
                coefficients = (best[index][1] + model.coefficients) / 2
            else:
                best[index] = loss, model.coefficients
            models[index] = replace(model, coefficients=coefficients)
            if expected_decrease < TOLERANCE:
                pending.remove(index)
            elif n_passes >= model.fit.settings["maxIter"]:
                warnings.warn(
                    "The logistic regression ran out of iterations before it converged",
                    stacklevel=2,
                )
                pending.remove(index)
    return models


def train(df: DataFrame, fits: Sequence[FitSpec]) -> list[RegressionState]:
    """Fit one regression per spec. ``df`` must contain ``y`` and the columns that the specs refer to."""
    blocks = to_cached_blocks(df)
    try:
        block_moments = blocks.map(lambda block: [_moments(block, fit) for fit in fits])
        moments = block_moments.treeReduce(
            lambda first, second: list(map(_merge_moments, first, second))
        )
        return _solve(
            blocks,
            [_init_model(fit, *fit_moments) for fit, fit_moments in zip(fits, moments)],
        )
    finally:
        blocks.unpersist()
