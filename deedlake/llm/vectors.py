"""Shared helpers for the vector operators: validation, deduplication by id and normalization."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exists, forall, lit, struct


def is_valid_vector(vector: Column) -> Column:
    """Check that all of a vector's components are finite and at least one is non-zero."""
    all_finite = forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return coalesce(all_finite & exists(vector, lambda value: value != 0), lit(False))


def select_valid_vectors(df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Return one valid `embedding` per `vec_id` with its `extra_columns`, keeping the smallest for duplicate ids."""
    valid_df = df.where(col("vec_id").isNotNull() & is_valid_vector(col("embedding")))
    packed_df = valid_df.select(
        col("vec_id").cast("bigint"),
        struct("embedding", *extra_columns).alias("vector"),
    )
    return (
        packed_df.groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
        .select("vec_id", "vector.*")
    )


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision, rescaling first to avoid overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
