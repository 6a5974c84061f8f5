"""Regression, classification and clustering models trained on the sales data."""

from pyspark.sql import DataFrame, SparkSession

from deedlake.analytics import models
from deedlake.analytics.properties import latest_sales
from deedlake.plans.common import TRAINING_CUTOFF, build_silver_sales, typed_sales


def price_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price effects of size, quality, age, renovation and a basement across all silver sales."""
    return models.price_effects(build_silver_sales(spark, data_dir))


def price_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict prices for recent holdout sales with a model trained on earlier sales."""
    return models.predict_prices(typed_sales(spark, data_dir), TRAINING_CUTOFF)


def grade_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the construction grade for sales missing one, and for recent holdout sales used for evaluation."""
    return models.predict_grades(typed_sales(spark, data_dir), TRAINING_CUTOFF)


def zipcode_from_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the ZIP code from coordinates for sales without a valid one, and for recent holdout sales."""
    return models.predict_zipcodes(typed_sales(spark, data_dir), TRAINING_CUTOFF)


def market_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster properties into eight segments by price, size, grade and age."""
    return models.market_segments(latest_sales(typed_sales(spark, data_dir)))
