"""Exact rank statistics over whole tables, computed from counts of distinct values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    explode,
    get,
    lit,
    posexplode,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from deedlake.functions.numbers import is_finite
from deedlake.operators.ordered import OrderedGroups, group_sum, running_sum
from deedlake.operators.skew import lookup_join
from deedlake.sources.tables import create_local_dataframe
from deedlake.workspace import materialize


def correlations(
    df: DataFrame, target_col: str, attributes: Sequence[str]
) -> DataFrame:
    """Compute each attribute's Pearson and Spearman correlation with the target over the `n` rows where it is finite.

    Ties get their average rank. Both correlations are null if either side is constant. Only the target's
    ranks are joined back to the rows; attributes are ranked after aggregating by distinct value.
    """
    ranked_df = lookup_join(
        df, _target_ranks(df, target_col, attributes), [target_col], "inner"
    )
    target_rank = get("_ranks", col("_place"))
    value_stats = (
        _unpivot_finite_values(ranked_df, attributes, target_col, "_ranks")
        .groupBy("_place", "_value")
        .agg(
            F.count("*").alias("count"),
            avg(target_col).alias("target_mean"),
            var_pop(target_col).alias("target_variance"),
            F.sum(target_rank).alias("rank_sum"),
            F.sum(target_rank * target_rank).alias("rank_squares"),
        )
    )
    count = col("count")
    cumulative = OrderedGroups.of(
        materialize(value_stats, "attribute-values"), ["_place"], ["_value"]
    ).calculate(
        up_to=running_sum(count),
        n=group_sum(count),
        value_sum=group_sum(count * col("_value")),
        target_sum=group_sum(count * col("target_mean")),
    )
    rank = _centred_rank(count, col("up_to"), col("n"))
    deviation = col("_value") - col("value_sum") / col("n")
    target_deviation = col("target_mean") - col("target_sum") / col("n")
    target_squares = count * (target_deviation**2 + col("target_variance"))
    pearson = _cosine_similarity(
        count * deviation * target_deviation, count * deviation**2, target_squares
    )
    # A constant column's centred ranks are exactly 0, so they detect it reliably, unlike its deviations from the mean.
    spearman = _cosine_similarity(
        rank * col("rank_sum"), count * rank**2, col("rank_squares")
    )
    coefficients = (
        cumulative.result()
        .groupBy("_place", "n")
        .agg(
            when(spearman.isNotNull(), pearson).alias("pearson"),
            spearman.alias("spearman"),
        )
    )
    attributes_df = create_local_dataframe(
        df.sparkSession, enumerate(attributes), "_place int, attribute string"
    )
    return (
        attributes_df.join(coefficients, "_place", "left")
        .fillna({"n": 0})
        .drop("_place")
    )


def distribution_drift(
    df: DataFrame, period_col: str, columns: Sequence[str]
) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance `max_gap` to the previous period, per column and integer period.

    This is the largest absolute difference between the empirical CDFs of the two periods' finite values.
    """
    counts = (
        _unpivot_finite_values(df, columns, period_col)
        .groupBy("_place", period_col, "_value")
        .count()
    )
    is_previous = col("_shift") == 1
    paired_counts = (
        counts.withColumn("_shift", explode(lit([0, 1])))
        .groupBy(
            "_place", (col(period_col) + col("_shift")).alias(period_col), "_value"
        )
        .agg(
            F.sum(when(~is_previous, col("count")).otherwise(0)).alias("_own"),
            F.sum(when(is_previous, col("count")).otherwise(0)).alias("_previous"),
        )
    )
    cumulative = OrderedGroups.of(
        materialize(paired_counts, "drift"), ["_place", period_col], ["_value"]
    ).calculate(
        _own_up_to=running_sum(col("_own")),
        _previous_up_to=running_sum(col("_previous")),
        n=group_sum(col("_own")),
        n_previous=group_sum(col("_previous")),
    )
    cdf_diff = F.abs(
        try_divide("_own_up_to", "n") - try_divide("_previous_up_to", "n_previous")
    )
    return (
        cumulative.where((col("n") > 0) & (col("n_previous") > 0))
        .result()
        .groupBy(
            get(lit(list(columns)), col("_place")).alias("column_name"),
            period_col,
            "n",
            "n_previous",
        )
        .agg(F.max(cdf_diff).alias("max_gap"))
    )


def _unpivot_finite_values(
    df: DataFrame, columns: Sequence[str], *id_cols: str
) -> DataFrame:
    unpivoted = posexplode(
        array(*[col(name).cast("double") for name in columns])
    ).alias("_place", "_value")
    return df.select(*id_cols, unpivoted).where(is_finite(col("_value")))


def _target_ranks(
    df: DataFrame, target_col: str, attributes: Sequence[str]
) -> DataFrame:
    """Return each distinct target's centred `_ranks`: one per attribute, over rows where that attribute is finite."""
    counts = df.groupBy(target_col).agg(
        *[count_if(is_finite(col(name))).alias(name) for name in attributes]
    )
    cumulative = OrderedGroups.of(
        materialize(counts, "target-values"), [], [target_col]
    ).calculate(
        **{f"{name}_up_to": running_sum(col(name)) for name in attributes},
        **{f"{name}_total": group_sum(col(name)) for name in attributes},
    )
    ranks = [
        _centred_rank(col(name), col(f"{name}_up_to"), col(f"{name}_total"))
        for name in attributes
    ]
    return cumulative.result().select(target_col, array(*ranks).alias("_ranks"))


def _centred_rank(count: Column, cumulative_count: Column, total: Column) -> Column:
    """Return the average rank of `count` tied values ending at rank `cumulative_count`, minus the overall mean rank."""
    return cumulative_count - (count + total) / 2


def _cosine_similarity(
    products: Column, x_squares: Column, y_squares: Column
) -> Column:
    return try_divide(F.sum(products), sqrt(F.sum(x_squares)) * sqrt(F.sum(y_squares)))
