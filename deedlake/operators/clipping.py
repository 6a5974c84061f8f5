"""Per-group sigma clipping: iteratively remove outliers until none remain."""

import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    greatest,
    least,
    lit,
    log,
    sqrt,
    try_divide,
    when,
)

from deedlake.operators.skew import LookupTable, lookup_join, max_group_rows
from deedlake.workspace import materialize

_CLIP_STATS_SCHEMA = "n_rows bigint, n_kept bigint, passes int, low double, high double"


def clip_log_outliers(
    df: DataFrame, key: str, value_col: str, n_sigma: float
) -> DataFrame:
    """Clip positive values on the log scale at `n_sigma` sample standard deviations, per non-null key.

    Returns the row counts before and after, the number of `passes` that removed outliers, and the remaining range
    (`low`, `high`). Groups that fit in one task are clipped in memory; larger ones need a Spark job per pass.
    """
    # Clamp ratios that overflowed or underflowed, since clipping needs a finite logarithm.
    clamped = least(
        greatest(value_col, lit(sys.float_info.min)), lit(sys.float_info.max)
    )
    counts_df = materialize(df.groupBy(key, clamped.alias("value")).count(), "clipping")
    sizes_df = counts_df.groupBy(key).agg(
        count("*").alias("distinct"), F.sum("count").alias("n_rows")
    )
    large_df = sizes_df.where(col("distinct") > max_group_rows(df.sparkSession)).drop(
        "distinct"
    )
    if large_df.isEmpty():
        return _clip_in_memory(counts_df, key, n_sigma)
    small_df = lookup_join(counts_df, large_df, [key], "left_anti")
    return _clip_in_memory(small_df, key, n_sigma).unionByName(
        _clip_distributed(counts_df, large_df, key, n_sigma)
    )


def _clip_in_memory(counts_df: DataFrame, key: str, n_sigma: float) -> DataFrame:
    def clip(group: pa.Table) -> pa.Table:
        values = group["value"].to_numpy()
        weights = group["count"].to_numpy()
        n_rows, passes = weights.sum(), 0
        while np.ptp(log_values := np.log(values)) > 0:
            deviations = log_values - np.average(log_values, weights=weights)
            is_outlier = np.abs(deviations) > n_sigma * np.sqrt(
                weights @ deviations**2 / (weights.sum() - 1)
            )
            if not is_outlier.any():
                break
            values = values[~is_outlier]
            weights = weights[~is_outlier]
            passes = passes + 1
        return pa.table(
            {
                key: group[key][:1],
                "n_rows": [n_rows],
                "n_kept": [weights.sum()],
                "passes": pa.array([passes], pa.int32()),
                "low": [values.min()],
                "high": [values.max()],
            }
        )

    return counts_df.groupBy(key).applyInArrow(
        clip, f"{counts_df.select(key).schema.toDDL()}, {_CLIP_STATS_SCHEMA}"
    )


def _clip_distributed(
    counts_df: DataFrame, groups_df: DataFrame, key: str, n_sigma: float
) -> DataFrame:
    """Clip large groups by updating only their bounds each pass. Values are materialised once and never shuffled."""
    values_df = lookup_join(counts_df, groups_df, [key], "left_semi").withColumn(
        "log", log("value")
    )
    values_df = materialize(values_df, "hot-values")
    initial_state = {
        "passes": lit(0),
        "mean": lit(0.0),
        "floor": lit(-np.inf),
        "ceiling": lit(np.inf),
    }
    bounds = LookupTable.of(groups_df.withColumns(initial_state), [key])
    while True:
        inliers_df = bounds.attach(values_df, "inner").where(
            col("log").between(col("floor"), col("ceiling"))
        )
        bounds = LookupTable.of(
            inliers_df.groupBy(key).agg(*_next_bounds_aggregates(n_sigma)), [key]
        )
        if bounds.table.where("has_far_out").isEmpty():
            return bounds.table.select(key, "n_rows", "n_kept", "passes", "low", "high")


def _next_bounds_aggregates(n_sigma: float) -> list[Column]:
    """Build the aggregates for one pass. Centring on the previous mean keeps the variance numerically stable."""
    deviation = col("log") - col("mean")
    weight = col("count")
    n_kept = F.sum("count")
    mean_delta = F.sum(weight * deviation) / n_kept
    sum_squares = greatest(
        F.sum(weight * deviation * deviation) - n_kept * mean_delta * mean_delta, lit(0)
    )
    mean = first("mean") + mean_delta
    threshold = n_sigma * sqrt(try_divide(sum_squares, n_kept - 1))
    min_log, max_log = F.min("log"), F.max("log")
    has_outliers = (
        (min_log < max_log)
        & (threshold > 0)
        & ((min_log < mean - threshold) | (max_log > mean + threshold))
    )
    return [
        first("n_rows").alias("n_rows"),
        n_kept.alias("n_kept"),
        (first("passes") + has_outliers.cast("int")).alias("passes"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        mean.alias("mean"),
        greatest(min_log, when(has_outliers, mean - threshold)).alias("floor"),
        least(max_log, when(has_outliers, mean + threshold)).alias("ceiling"),
        has_outliers.alias("has_far_out"),
    ]
