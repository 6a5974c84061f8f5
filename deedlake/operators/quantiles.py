"""Exact medians and percentiles per group, for groups of any size.

Spark's built-in `median` collects a group's values in one task. This module does that only for groups measured
to fit in a task. For larger groups, an approximate quantile sketch first gives lower and upper bounds. Clamping
values to those bounds preserves the quantile and reduces cardinality enough to find it cheaply from cumulative
counts.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    collect_list,
    get,
    lit,
    percentile_approx,
    posexplode,
    size,
    sort_array,
    when,
)

from deedlake.operators.ordered import cumulative_counts
from deedlake.operators.skew import LookupTable, group_key, find_oversized_groups

# The sketch's relative rank error is at most 1 / `_ACCURACY`, and the bounds allow for four times that.
_ACCURACY = 10_000
_RANK_ERROR_MARGIN = 4 / _ACCURACY


@dataclass(frozen=True)
class Quantile:
    """A nearest-rank percentile: the value at rank `ceil(n * percent / 100)` of a column's non-null values."""

    column: str
    percent: int
    averaged: bool = False

    @property
    def values(self) -> Column:
        """The column cast to double."""
        return col(self.column).cast("double")

    def bracket(self) -> Column:
        """Return an aggregate expression for tight lower and upper bounds guaranteed to contain the quantile."""
        fraction = self.percent / 100
        return percentile_approx(
            self.values,
            [
                max(fraction - _RANK_ERROR_MARGIN, 0.0),
                min(fraction + _RANK_ERROR_MARGIN, 1.0),
            ],
            _ACCURACY,
        )

    def pick(self, count: Column, value_at_rank: Callable[[Column], Column]) -> Column:
        """Return the quantile, given the number of values and a function that looks one up by 1-based rank."""
        scaled_rank = count.cast("long") * self.percent
        lower = value_at_rank(call_function("div", scaled_rank + 99, lit(100)))
        if not self.averaged:
            return lower
        upper = value_at_rank(call_function("div", scaled_rank, lit(100)) + 1)
        return lower / 2 + upper / 2


Quantiles = Mapping[str, Quantile]


def median(column: str) -> Quantile:
    """Define a median that averages the two middle values when the count is even."""
    return Quantile(column, 50, averaged=True)


def lower_median(column: str) -> Quantile:
    """Define a median that takes the lower middle value when the count is even, so it is an observed value."""
    return Quantile(column, 50)


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], quantiles: Quantiles, *aggregates: Column
) -> DataFrame:
    """Return one row per group with the keys, any extra `aggregates`, then each named quantile as a double.

    `df` is scanned several times, so it should be cheap to read.
    """
    keyed_df = df.withColumn("_group", group_key(keys))
    oversized_groups = find_oversized_groups(df, keys)
    if oversized_groups is None:
        return _quantiles_by_sorting(df, keys, quantiles, aggregates)
    small_group_quantiles = _quantiles_by_sorting(
        oversized_groups.attach(keyed_df, "left_anti"), keys, quantiles, aggregates
    )
    return small_group_quantiles.unionByName(
        _quantiles_by_bracketing(
            oversized_groups.attach(keyed_df, "left_semi"), keys, quantiles, aggregates
        )
    )


def overall_quantiles(df: DataFrame, quantiles: Quantiles) -> dict[str, float | None]:
    """Return each named quantile over the whole DataFrame, or None where there are no values."""
    row = _quantiles_by_bracketing(
        df.withColumn("_group", lit("all")), [], quantiles, []
    ).first()
    return row.asDict() if row else dict.fromkeys(quantiles)


def _quantiles_by_sorting(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Quantiles,
    aggregates: Sequence[Column],
) -> DataFrame:
    sorted_arrays = {
        f"_sorted_{quantile.column}": sort_array(collect_list(quantile.values))
        for quantile in quantiles.values()
    }
    groups = df.groupBy(*keys).agg(
        *aggregates, *[values.alias(name) for name, values in sorted_arrays.items()]
    )

    def compute_quantile(quantile: Quantile) -> Column:
        values = col(f"_sorted_{quantile.column}")
        return quantile.pick(
            size(values), lambda rank: get(values, (rank - 1).cast("int"))
        )

    return groups.withColumns(
        {name: compute_quantile(quantile) for name, quantile in quantiles.items()}
    ).drop(*sorted_arrays)


def _quantiles_by_bracketing(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Quantiles,
    aggregates: Sequence[Column],
) -> DataFrame:
    brackets = array(*[quantile.bracket() for quantile in quantiles.values()]).alias(
        "_brackets"
    )
    groups = LookupTable.of(
        df.groupBy("_group", *keys).agg(brackets, *aggregates), ["_group"]
    )

    def clamp_values(index: int, quantile: Quantile) -> Column:
        low = col("_brackets")[index][0]
        high = col("_brackets")[index][1]
        return (
            when(quantile.values < low, low)
            .when(quantile.values > high, high)
            .otherwise(quantile.values)
        )

    def compute_quantile(index: int, quantile: Quantile) -> Column:
        value = when(col("_number") == index, col("_value"))
        return quantile.pick(
            col("total"), lambda rank: F.min(when(col("up_to") >= rank, value))
        )

    indexed_quantiles = dict(zip(quantiles, enumerate(quantiles.values()), strict=True))
    exploded = posexplode(
        array(*[clamp_values(*entry) for entry in indexed_quantiles.values()])
    ).alias("_number", "_value")
    clamped_df = (
        groups.only("_brackets")
        .attach(df)
        .select("_group", exploded)
        .where(col("_value").isNotNull())
    )
    quantiles_df = (
        cumulative_counts(clamped_df, ["_group", "_number"], "_value")
        .groupBy("_group")
        .agg(
            *[
                compute_quantile(*entry).alias(name)
                for name, entry in indexed_quantiles.items()
            ]
        )
    )
    return groups.table.join(quantiles_df, "_group", "left").drop("_group", "_brackets")
