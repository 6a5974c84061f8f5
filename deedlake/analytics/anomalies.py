"""Anomaly scoring for sales, to catch errors that fixed validation rules miss.

Price, size, age and location are compared with the sale's zipcode baseline. The score is the Mahalanobis
distance of those deviations, so it also detects unusual combinations of individually normal values,
such as a small house at the price of a large one. Most sales score below 4; above 6, an error is likely.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    hypot,
    isnull,
    lit,
    log,
    log1p,
    percentile_approx,
    sqrt,
    struct,
    when,
)

from deedlake.analytics.measures import sale_year
from deedlake.functions.logic import all_of, all_not_null
from deedlake.functions.numbers import finite_or_null, is_finite
from deedlake.operators.linear import Moments, inverse_covariance, weighted_sum
from deedlake.operators.phases import filter_without_pushdown
from deedlake.operators.quantiles import Quantile, exact_quantiles, lower_median
from deedlake.operators.skew import lookup_join
from deedlake.workspace import materialize

_OUTPUT_COLUMNS = ["id", "date", "zipcode", "price"]
_FEATURES = ["price", "size", "lot", "age", "location", "time"]
_DEVIATION_COLUMNS = [f"_{feature}" for feature in _FEATURES]

# Lower bound on the extent of a zipcode area, about one kilometre.
_MIN_AREA_DEGREES = 0.01
# Number of times to refit the moments, excluding sales scoring above `_INLIER_SCORE`, which inflate the covariance.
_REFITS = 2
_INLIER_SCORE = 5.0
# Number of standard deviations assigned to an invalid value, such as a negative price.
_INVALID_DEVIATION = 50.0


def anomaly_scores(sales: DataFrame) -> DataFrame:
    """Return each sale with its anomaly `score`, `main_cause` and number of missing features."""
    deviations = materialize(_compute_deviations(sales), "deviations")
    complete_cases = deviations.where(
        all_of(is_finite(col(name)) for name in _DEVIATION_COLUMNS)
    )
    moments = Moments.of(complete_cases, _DEVIATION_COLUMNS)
    for _ in range(_REFITS):
        moments = Moments.of(
            filter_without_pushdown(
                _score_deviations(complete_cases, moments),
                col("score") <= _INLIER_SCORE,
            ),
            _DEVIATION_COLUMNS,
        )
    n_missing = sum(isnull(name).cast("int") for name in _DEVIATION_COLUMNS)
    return _score_deviations(deviations, moments).select(
        *_OUTPUT_COLUMNS, "score", "main_cause", n_missing.alias("n_missing")
    )


def _log_or_nan(column: str) -> Column:
    """Return the natural log of a column: null for missing values and NaN for non-positive ones."""
    return when(all_not_null(column), coalesce(log(column), lit(np.nan)))


def _compute_deviations(sales: DataFrame) -> DataFrame:
    features = {
        "_price": _log_or_nan("price"),
        "_size": _log_or_nan("sqft_living"),
        "_lot": _log_or_nan("sqft_lot"),
        "_age": sale_year() - col("yr_built").cast("double"),
        "_time": sale_year().cast("double"),
    }
    coordinates = {"_lat": col("lat"), "_long": col("long")}
    features_df = sales.withColumns(features | coordinates).select(
        *_OUTPUT_COLUMNS, *features, *coordinates
    )
    finite_df = features_df.withColumns(
        {name: finite_or_null(col(name)) for name in features | coordinates}
    )
    quantiles = {f"_usual{name}": lower_median(name) for name in features | coordinates}
    quantiles |= {
        f"_{percent}{name}": Quantile(name, percent)
        for name in coordinates
        for percent in (20, 81)
    }
    area_stats = exact_quantiles(
        finite_df.where(all_not_null("zipcode")),
        ["zipcode"],
        quantiles,
        count("*").alias("_sales"),
    )
    joined = lookup_join(features_df, area_stats, ["zipcode"]).withColumn(
        "_others", coalesce(col("_sales") - 1, lit(0))
    )

    distance = hypot(*(col(name) - col(f"_usual{name}") for name in coordinates))
    area_width = (
        hypot(*(col(f"_81{name}") - col(f"_20{name}") for name in coordinates))
        + _MIN_AREA_DEGREES
    )
    # The log scale keeps a wrong hemisphere from dominating other features. Null if the zipcode has no other sales.
    location_deviation = when(col("_others") > 0, log1p(4 * distance / area_width))
    deviations = _standardize_by_area(joined, list(features)) | {
        "_location": location_deviation
    }
    return joined.withColumns(deviations).select(*_OUTPUT_COLUMNS, *_DEVIATION_COLUMNS)


def _standardize_by_area(df: DataFrame, columns: list[str]) -> dict[str, Column]:
    """Centre each feature on its area's baseline and rescale it to match the spread within a large area.

    The baseline is the area median, shrunk toward the typical area's median when the area has few other sales.
    Uncertainty in the baseline widens the expected range, so small areas do not produce extra false positives.
    """

    def approx_medians(exprs: list[Column]) -> list[float]:
        valid_exprs = (when(col("_others") > 0, finite_or_null(expr)) for expr in exprs)
        return [
            median or 0.0
            for median in df.agg(
                *(percentile_approx(expr, 0.5) for expr in valid_exprs)
            ).first()
        ]

    features = [col(name) for name in columns]
    area_medians = [col(f"_usual{name}") for name in columns]
    stats = approx_medians(
        area_medians
        + [
            F.abs(feature - area_median)
            for feature, area_median in zip(features, area_medians, strict=True)
        ]
    )
    priors = stats[: len(columns)]
    within_mads = stats[len(columns) :]
    between_mads = approx_medians(
        [
            F.abs(area_median - prior)
            for area_median, prior in zip(area_medians, priors, strict=True)
        ]
    )
    deviations = {}
    for name, area_median, prior, within_mad, between_mad in zip(
        columns, area_medians, priors, within_mads, between_mads, strict=True
    ):
        # Clamp the ratio of between-area to within-area median absolute deviation (MAD) to [1, 100] before squaring.
        variance_ratio = (
            (between_mad / max(within_mad, between_mad / 100)) ** 2
            if between_mad > within_mad
            else 1.0
        )
        shrinkage = 1 / (1 + col("_others") * variance_ratio)
        baseline = shrinkage * prior + (1 - shrinkage) * coalesce(
            area_median, lit(prior)
        )
        deviations[name] = (col(name) - baseline) / sqrt(1 + shrinkage * variance_ratio)
    return deviations


def _score_deviations(deviations: DataFrame, moments: Moments) -> DataFrame:
    """Add the Mahalanobis `score` and `main_cause`, the feature least explained by the rest. Nulls are mean-imputed."""
    precision = inverse_covariance(moments.covariance)
    stddevs = np.sqrt(np.diag(moments.covariance))
    centred = {
        f"_centred{name}": when(isnull(name), 0.0)
        .when(is_finite(col(name)), col(name) - float(mean))
        .otherwise(_INVALID_DEVIATION * float(stddev))
        for name, mean, stddev in zip(
            _DEVIATION_COLUMNS, moments.means, stddevs, strict=True
        )
    }
    projections = [weighted_sum(list(centred), weights) for weights in precision]
    squared_distance = sum(
        projection * col(name)
        for projection, name in zip(projections, centred, strict=True)
    )
    conditional_z_scores = [
        struct(
            (F.abs(projection) / float(np.sqrt(weight) or 1.0)).alias("size"),
            lit(feature).alias("aspect"),
        )
        for feature, projection, weight in zip(
            _FEATURES, projections, np.abs(np.diag(precision)), strict=True
        )
    ]
    return deviations.withColumns(centred).withColumns(
        {
            "score": sqrt(greatest(squared_distance, lit(0.0))),
            "main_cause": greatest(*conditional_z_scores)["aspect"],
        }
    )
