"""Linear models fitted from sufficient statistics: one aggregation, then a small matrix solve on the driver."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from deedlake.functions.logic import quoted

# Relative tolerances below which a variance or an eigenvalue is treated as rounding error.
_CONSTANT_TOLERANCE = 1e-13
_COLLINEARITY_TOLERANCE = 1e-10


@dataclass(frozen=True)
class Moments:
    """The row count, means and covariance matrix of a set of columns."""

    count: int
    means: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "Moments":
        """Compute the moments of finite, non-null double columns in a single pass."""
        quoted_cols = [quoted(name) for name in columns]
        upper_indices = np.triu_indices(len(columns))
        terms = quoted_cols + [
            f"{quoted_cols[i]} * {quoted_cols[j]}"
            for i, j in zip(*upper_indices, strict=True)
        ]
        sums_sql = ", ".join(f"coalesce(sum({term}), 0)" for term in terms)
        count, totals = df.selectExpr("count(*)", f"array({sums_sql})").first()

        averages = np.array(totals) / max(count, 1)
        means = averages[: len(columns)]
        second_moments = np.zeros((len(columns), len(columns)))
        second_moments[upper_indices] = second_moments.T[upper_indices] = averages[
            len(columns) :
        ]
        with np.errstate(over="ignore", invalid="ignore"):
            covariance = second_moments - np.outer(means, means)
            has_variance = np.diag(covariance) > _CONSTANT_TOLERANCE * np.diag(
                second_moments
            )
            return cls(count, means, covariance * np.outer(has_variance, has_variance))


def compute_max_abs_scales(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return each column's maximum absolute value (1 if zero or null). Scaled values can be squared without overflow."""
    max_abs = df.agg(*[F.max(F.abs(name)) for name in columns]).first()
    return {name: value or 1.0 for name, value in zip(columns, max_abs, strict=True)}


def inverse_covariance(covariance: np.ndarray) -> np.ndarray:
    """Compute the pseudo-inverse, scaling to unit variance so that constant and collinear columns drop out cleanly."""
    stddevs = np.sqrt(np.diag(covariance))
    scales = np.outer(*[np.where(stddevs > 0, stddevs, 1.0)] * 2)
    return (
        np.linalg.pinv(
            covariance / scales, rcond=_COLLINEARITY_TOLERANCE, hermitian=True
        )
        / scales
    )


def weighted_sum(
    columns: Sequence[str], weights: Sequence[float], intercept: float = 0.0
) -> Column:
    """Return an expression for `intercept` plus the weighted sum of `columns`."""
    terms = [
        f"{float(weight)!r}D * {quoted(name)}"
        for name, weight in zip(columns, weights, strict=True)
    ]
    return expr(" + ".join([f"{float(intercept)!r}D", *terms]))


@dataclass(frozen=True)
class LinearModel:
    """A fitted ordinary least squares model."""

    intercept: float
    coefficients: dict[str, float]
    n_rows: int

    @classmethod
    def fit(
        cls, df: DataFrame, feature_cols: Sequence[str], target: str
    ) -> "LinearModel":
        """Regress `target` on `feature_cols`. If the solution is not unique, return one of the equivalent fits."""
        columns = [*feature_cols, target]
        moments, scales = Moments.of(df, columns), dict.fromkeys(columns, 1.0)
        if not np.isfinite(moments.covariance).all():
            # Squaring overflowed, so rescale and recompute. This is rare, so two extra passes are acceptable.
            scales = compute_max_abs_scales(df, columns)
            moments = Moments.of(
                df.withColumns({name: col(name) / scales[name] for name in columns}),
                columns,
            )
        slopes = (
            inverse_covariance(moments.covariance[:-1, :-1])
            @ moments.covariance[:-1, -1]
        )
        intercept = (
            float(moments.means[-1] - slopes @ moments.means[:-1]) * scales[target]
        )
        coefficients = {
            name: float(slopes[i]) * scales[target] / scales[name]
            for i, name in enumerate(feature_cols)
        }
        return cls(intercept, coefficients, moments.count)

    def prediction(self) -> Column:
        """Return the prediction as an expression over the feature columns used for fitting."""
        return weighted_sum(
            list(self.coefficients), list(self.coefficients.values()), self.intercept
        )
