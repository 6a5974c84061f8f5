"""Models trained on sales to explain prices, value new sales and impute missing grades and zipcodes."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    max_by,
    shiftrightunsigned,
    struct,
    transform,
    unix_seconds,
    when,
    xxhash64,
)

from deedlake.analytics.measures import has_valid_coordinates, has_price, grid_cell
from deedlake.functions.dates import SECONDS_PER_DAY
from deedlake.functions.logic import all_of, all_not_null
from deedlake.functions.numbers import (
    finite_or_null,
    is_finite,
    is_positive_finite,
    is_true,
)
from deedlake.functions.text import matches
from deedlake.operators.clustering import standardise_columns, with_clusters
from deedlake.operators.linear import LinearModel
from deedlake.operators.neighbours import nearest_neighbours
from deedlake.operators.ordered import with_nearest_value
from deedlake.operators.phases import add_optimizer_barrier
from deedlake.operators.skew import LookupTable, lookup_join
from deedlake.sales.schema import AGE, BASEMENT, RENOVATED
from deedlake.sources.tables import create_local_dataframe
from deedlake.workspace import materialize

# Pseudo-count that shrinks each location effect toward zero.
_PRIOR_SALES = 5
# Features are clipped to within this many interquartile ranges of their median.
_MAX_SPREADS = 10
_GRID_CELLS_PER_DEGREE = 64
_NUM_NEIGHBOURS = 9


class EmptyTrainingSetError(ValueError):
    """Raised when there are rows to predict but the training set is empty."""


def price_effects(silver: DataFrame) -> DataFrame:
    """Fit an OLS regression of log price on size, quality, age, renovation and basement, and return its coefficients."""
    linear_columns = [
        "bedrooms",
        "bathrooms",
        "view",
        "condition",
        "grade",
        AGE,
        "waterfront",
        RENOVATED,
        BASEMENT,
    ]
    terms = {"log_sqft_living": log("sqft_living"), "log_sqft_lot": log("sqft_lot")}
    terms |= {name: col(name).cast("double") for name in linear_columns}
    required_columns = ["price", "sqft_living", "sqft_lot", "condition", "grade"]
    valid_sales = silver.where(
        all_of(is_finite(col(name)) for name in required_columns)
    )
    model = LinearModel.fit(
        valid_sales.withColumns({**terms, "log_price": log("price")}),
        list(terms),
        "log_price",
    )
    coefficients = {"intercept": model.intercept, **model.coefficients}
    rows = [
        (term, coefficient, model.n_rows) for term, coefficient in coefficients.items()
    ]
    return create_local_dataframe(
        silver.sparkSession, rows, "term string, coefficient double, n_rows bigint"
    )


def predict_prices(sales: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict prices for sales on or after `cutoff` with a hedonic log-price model trained on earlier sales."""
    valid_sales = sales.where(all_not_null("date") & has_price())
    is_training = col("date") < lit(cutoff)
    predictions = _with_estimate(
        valid_sales.where(is_training),
        valid_sales.where(~is_training),
        log("price"),
        _feature_columns(),
    )
    return predictions.select(
        "id", "date", "zipcode", "price", exp("estimate").alias("predicted_price")
    )


def predict_grades(sales: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on graded sales before `cutoff` and predict the grade of all other sales.

    Each estimate is rounded to the nearest grade in the training set.
    """
    is_training = is_true(is_finite(col("grade")) & (col("date") < lit(cutoff)))
    train_df = sales.where(is_training)
    features = {
        name: expr for name, expr in _feature_columns().items() if name != "grade"
    }
    predictions = _with_estimate(
        train_df,
        sales.where(~is_training),
        col("grade"),
        features | {"price": log("price")},
    )
    predictions = predictions.select("id", "date", "grade", "estimate")
    return with_nearest_value(
        predictions, "estimate", train_df.select("grade"), "predicted_grade"
    ).drop("estimate")


def predict_zipcodes(sales: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict zipcodes from coordinates alone, using a weighted k-nearest-neighbours vote.

    Sales before `cutoff` with a five-digit zipcode form the training set; all other sales get a prediction.
    """
    coordinates = ["lat", "long"]
    valid_sales = sales.where(has_valid_coordinates())
    is_training = is_true(
        matches(col("zipcode"), r"\d{5}") & (col("date") < lit(cutoff))
    )
    label_counts = (
        valid_sales.where(is_training).groupBy(*coordinates, "zipcode").count()
    )
    train_points = label_counts.groupBy(*coordinates).agg(
        max_by("zipcode", struct("count", "zipcode")).alias("zipcode")
    )
    inference_df = valid_sales.where(~is_training).select(
        "id", "date", *coordinates, "zipcode"
    )
    _require_training_data(valid_sales.where(is_training), inference_df)

    # Query ids never match training ids, so a training point at the query's exact coordinates can also vote.
    neighbours = nearest_neighbours(
        inference_df.select(*coordinates).distinct().withColumn("id", lit(-1)),
        train_points.withColumn("id", shiftrightunsigned(xxhash64(*coordinates), 1)),
        _NUM_NEIGHBOURS,
        ["zipcode"],
    )
    predictions = neighbours.select(
        *coordinates,
        _weighted_vote(col("neighbours.zipcode")).alias("predicted_zipcode"),
    )
    return lookup_join(inference_df, predictions, coordinates)


def market_segments(properties: DataFrame, count: int = 8, seed: int = 0) -> DataFrame:
    """Cluster properties into segments by price, size, grade and age. Expects one row per id."""
    required_columns = ["price", "sqft_living", "sqft_lot", "grade"]
    is_valid = all_of(is_positive_finite(col(name)) for name in required_columns) & (
        col("yr_built") >= 1000
    )
    features = {name: log(name) for name in ("price", "sqft_living", "sqft_lot")}
    features |= {"grade": col("grade"), "yr_built": col("yr_built").cast("double")}
    features_df = materialize(
        properties.where(is_valid).withColumns(features).select("id", *features),
        "features",
    )
    clustered = with_clusters(
        standardise_columns(features_df, list(features)), list(features), count, seed
    )
    return clustered.select("id", col("cluster").alias("segment"))


def _feature_columns() -> dict[str, Column]:
    """Return feature expressions, transformed so that their effects are approximately linear."""
    centred_year_built = when(col("yr_built") >= 1000, col("yr_built") - 2000)
    area_columns = [
        "sqft_living",
        "sqft_lot",
        "sqft_above",
        "sqft_living15",
        "sqft_lot15",
    ]
    linear_columns = [
        "bedrooms",
        "bathrooms",
        "floors",
        "waterfront",
        "view",
        "condition",
        "grade",
    ]
    return {
        **{name: log(name) for name in area_columns},
        **{name: col(name) for name in linear_columns},
        "built": centred_year_built,
        "renovated": col("yr_renovated") > 0,
        "basement": col("sqft_basement") > 0,
        "years": unix_seconds("date") / (365.25 * SECONDS_PER_DAY),
    }


def _require_training_data(train_df: DataFrame, inference_df: DataFrame) -> None:
    if train_df.isEmpty() and not inference_df.isEmpty():
        raise EmptyTrainingSetError("No sale before the cutoff is fit for training.")


def _with_estimate(
    train_df: DataFrame,
    inference_df: DataFrame,
    target: Column,
    features: Mapping[str, Column],
) -> DataFrame:
    """Add a finite `estimate` of `target` to `inference_df`, using a linear model plus location effects.

    Missing features are imputed with the training median, and outliers are clipped. Location effects are the
    smoothed mean residuals, fitted first per zipcode and then per grid cell on the remaining residuals.
    """
    _require_training_data(train_df, inference_df)
    terms = {
        f"_{name}": finite_or_null(expr.cast("double"))
        for name, expr in features.items()
    }
    cell = when(has_valid_coordinates(), struct(*grid_cell(_GRID_CELLS_PER_DEGREE)))
    train_df = train_df.withColumns({**terms, "_target": target, "_cell": cell})
    train_df = materialize(
        train_df.select(*terms, "_target", "zipcode", "_cell"), "training"
    )

    preprocessed = _impute_and_clip(train_df, [*terms, "_target"])
    train_df = train_df.withColumns(preprocessed)
    model = LinearModel.fit(train_df, list(terms), "_target")
    train_df = train_df.select(
        "zipcode", "_cell", "_target", model.prediction().alias("estimate")
    )
    inference_df = add_optimizer_barrier(
        inference_df.withColumns({**terms, "_cell": cell})
    )
    inference_df = inference_df.withColumns(
        {name: preprocessed[name] for name in terms}
    ).withColumn("estimate", model.prediction())

    location_effect = F.sum(col("_target") - col("estimate")) / (
        F.count("*") + _PRIOR_SALES
    )
    adjusted_estimate = col("estimate") + coalesce("_effect", lit(0.0))
    for location_key in ("zipcode", "_cell"):
        effects = LookupTable.of(
            train_df.groupBy(location_key).agg(location_effect.alias("_effect")),
            [location_key],
        )
        train_df = (
            effects.attach(train_df)
            .withColumn("estimate", adjusted_estimate)
            .drop("_effect")
        )
        inference_df = (
            effects.attach(inference_df)
            .withColumn("estimate", adjusted_estimate)
            .drop("_effect")
        )
    return inference_df.drop(*terms, "_cell")


def _impute_and_clip(train_df: DataFrame, columns: list[str]) -> dict[str, Column]:
    """Build expressions that impute nulls with the training median and clip outliers using training quantiles."""
    exprs = {}
    quantiles = train_df.approxQuantile(columns, [0.002, 0.25, 0.5, 0.75, 0.998], 0.001)
    for name, column_quantiles in zip(columns, quantiles, strict=True):
        lower_tail, q1, median, q3, upper_tail = column_quantiles or [0.0] * 5
        max_deviation = _MAX_SPREADS * max(q3 - q1, 1.0)
        lower_bound = max(lower_tail, median - max_deviation)
        upper_bound = min(upper_tail, median + max_deviation)
        exprs[name] = least(
            greatest(coalesce(name, lit(median)), lit(lower_bound)), lit(upper_bound)
        )
    return exprs


def _weighted_vote(labels: Column) -> Column:
    """Return the label with the highest total weight, where the array element at 1-based rank n weighs 1 / (n + 1)."""

    def sum_weights(candidate: Column) -> Column:
        weights = transform(
            labels,
            lambda label, index: when(label == candidate, 1 / (index + 2)).otherwise(0),
        )
        return aggregate(weights, lit(0.0), lambda acc, x: acc + x)

    return array_max(
        transform(
            labels, lambda label: struct(sum_weights(label), label.alias("choice"))
        )
    )["choice"]
