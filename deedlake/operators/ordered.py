"""Window calculations over ordered groups of any size.

A Spark window sends each group to one task. When a group is too large for that, the rows are range-partitioned
by sort order into slices of roughly equal size. The window then runs per slice, and each slice's results are
corrected using one-row summaries of the group's other slices.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from deedlake.operators.skew import (
    group_key,
    group_sizes,
    all_groups_fit_in_task,
    lookup_join,
    max_group_rows,
)
from deedlake.session import parquet_codec, shuffle_partitions
from deedlake.workspace import materialize

SLICE = "_slice"

_ROWS_PER_SLICE = 2_000_000


@dataclass(frozen=True)
class WindowCalculation:
    """A window calculation that can be computed per slice and then merged."""

    within_slice: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> WindowCalculation:
    """Compute the sum of `value` up to and including the current row."""
    return WindowCalculation(
        within_slice=lambda window: F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=lambda _: F.sum(value),
        across_slices=lambda sums, window: F.sum(sums).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        combine=lambda local_sum, preceding_sum: local_sum
        + coalesce(preceding_sum, lit(0)),
    )


def running_max(value: Column) -> WindowCalculation:
    """Compute the maximum non-null `value` up to and including the current row."""
    return WindowCalculation(
        within_slice=lambda window: F.max(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=lambda _: F.max(value),
        across_slices=lambda maxima, window: F.max(maxima).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        combine=greatest,
    )


def group_sum(value: Column) -> WindowCalculation:
    """Compute the sum of `value` over the whole group."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return WindowCalculation(
        within_slice=lambda window: F.sum(value).over(
            window.rowsBetween(*unbounded_frame)
        ),
        summary=lambda _: F.sum(value),
        across_slices=lambda sums, window: F.sum(sums).over(
            window.rowsBetween(*unbounded_frame)
        ),
        combine=lambda local_sum, total_sum: coalesce(total_sum, local_sum),
    )


def lag(value: Column) -> WindowCalculation:
    """Get `value` from the previous row, or null on a group's first row. `value` must not be null."""
    return WindowCalculation(
        within_slice=F.lag(value).over,
        summary=lambda sort_key: max_by(value, sort_key),
        across_slices=lambda last_values, window: F.lag(last_values).over(window),
        combine=coalesce,
    )


def lead(value: Column) -> WindowCalculation:
    """Get `value` from the next row, or null on a group's last row. `value` must not be null."""
    return WindowCalculation(
        within_slice=F.lead(value).over,
        summary=lambda sort_key: min_by(value, sort_key),
        across_slices=lambda first_values, window: F.lead(first_values).over(window),
        combine=coalesce,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys`, sorted ascending by `order` and split into slices identified by `SLICE`."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    is_sliced: bool

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Measure group sizes and range-partition the rows if any group is too large or `keys` is empty.

        `order` must be unique within a group.
        """
        spark = df.sparkSession
        sizes = group_sizes(df, keys)
        if keys and sizes.largest <= max_group_rows(spark):
            return cls(df.withColumn(SLICE, lit(0)), keys, order, is_sliced=False)
        n_slices = max(
            shuffle_partitions(spark), math.ceil(sizes.total / _ROWS_PER_SLICE)
        )
        sliced_df = df.repartitionByRange(n_slices, *keys, *order).withColumn(
            SLICE, spark_partition_id()
        )
        # Range bounds come from a random sample, so materialize the slices to keep them stable across reads.
        return cls(materialize(sliced_df, "slices"), keys, order, is_sliced=True)

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter the rows, preserving their slice assignments."""
        return replace(self, rows=self.rows.where(condition))

    def calculate(self, **calculations: WindowCalculation) -> "OrderedGroups":
        """Add a column per calculation."""
        slice_window = Window.partitionBy(*self.keys, SLICE).orderBy(*self.order)
        local_cols = {
            name: calculation.within_slice(slice_window)
            for name, calculation in calculations.items()
        }
        df = self.rows.withColumns(local_cols)
        if self.is_sliced:
            carry_calculations = {
                f"_carried_{name}": calculation
                for name, calculation in calculations.items()
            }
            corrected_cols = {
                name: calculation.combine(col(name), col(f"_carried_{name}"))
                for name, calculation in calculations.items()
            }
            join_key = group_key([*self.keys, SLICE])
            corrections = self._corrections(carry_calculations).select(
                join_key.alias("_part"), *carry_calculations
            )
            df = lookup_join(df.withColumn("_part", join_key), corrections, ["_part"])
            df = df.withColumns(corrected_cols).drop("_part", *carry_calculations)
        return replace(self, rows=df)

    def result(self) -> DataFrame:
        """Return the DataFrame with all calculated columns and without the slice id."""
        return self.rows.drop(SLICE)

    def _corrections(self, calculations: dict[str, WindowCalculation]) -> DataFrame:
        """Return a row per slice of each group that spans slices. A slice has at most two such groups."""
        sort_key = struct(*self.order)
        summaries = self.rows.groupBy(*self.keys, SLICE).agg(
            *[
                calculation.summary(sort_key).alias(name)
                for name, calculation in calculations.items()
            ]
        )
        group_window = Window.partitionBy(*self.keys)
        corrections = {
            name: calculation.across_slices(col(name), group_window.orderBy(SLICE))
            for name, calculation in calculations.items()
        }
        spans_slices = F.count("*").over(group_window) > 1
        return (
            summaries.withColumns({**corrections, "_is_cut": spans_slices})
            .where("_is_cut")
            .drop("_is_cut")
        )


def with_global_row_number(
    df: DataFrame, order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based global row number as `output_col`, sorted ascending by `order`, which must be unique.

    The rows are shuffled once. Each slice is numbered locally, then offset by the number of preceding rows.
    """
    id_cols = {SLICE: spark_partition_id(), output_col: monotonically_increasing_id()}
    # Range bounds come from a random sample, so materialize the slices to keep them stable across reads.
    numbered_df = materialize(
        df.orderBy(*order).withColumns(id_cols),
        "slices",
        parquet_codec(df.sparkSession),
    )
    slice_stats = numbered_df.groupBy(SLICE).agg(
        F.count("*").alias("_rows"), F.max(output_col).alias("_last")
    )
    offset = F.sum("_rows").over(Window.orderBy(SLICE)) - col("_last")
    joined_df = lookup_join(
        numbered_df, slice_stats.select(SLICE, offset.alias("_shift")), [SLICE]
    )
    return joined_df.withColumn(output_col, col(output_col) + col("_shift")).drop(
        SLICE, "_shift"
    )


def cumulative_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the count `n`, inclusive running count `up_to` and group `total` per group and distinct value."""
    counts = materialize(
        df.groupBy(*keys, value_col).agg(F.count("*").alias("n")), "value-counts"
    )
    weight = col("n")
    groups = OrderedGroups.of(counts, keys, [value_col])
    return groups.calculate(up_to=running_sum(weight), total=group_sum(weight)).result()


def with_cume_dist(
    df: DataFrame, value_col: str, groupings: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add a column per named grouping with the fraction of the group's rows at or below this row's value.

    Keys and values must not be null. Large groups are ranked by distinct value, so a hot value becomes one row.
    """
    result_df = df
    for name, keys in groupings.items():
        if all_groups_fit_in_task(df, keys):
            result_df = result_df.withColumn(
                name, F.cume_dist().over(Window.partitionBy(*keys).orderBy(value_col))
            )
        else:
            cume_dist = (col("up_to") / col("total")).alias(name)
            cume_dist_df = cumulative_counts(df, keys, value_col).select(
                *keys, value_col, cume_dist
            )
            result_df = lookup_join(result_df, cume_dist_df, [*keys, value_col])
    return result_df


def with_nearest_value(
    df: DataFrame, value_col: str, candidates: DataFrame, output_col: str
) -> DataFrame:
    """Add the candidate nearest to `value_col` as `output_col`, breaking ties by the lower value.

    `candidates` is a single numeric column of any length. The midpoints between consecutive candidates are sorted
    together with the input rows, and each candidate is forward-filled from the midpoint below it.
    """
    candidate = col(output_col)
    sorted_candidates = OrderedGroups.of(
        materialize(candidates.toDF(output_col).distinct(), "choices"), [], [output_col]
    )
    lower_bound = coalesce(col("_below") / 2 + candidate / 2, lit(-math.inf))
    bounds_df = (
        sorted_candidates.calculate(_below=lag(candidate))
        .result()
        .select(lower_bound.alias(value_col), output_col)
    )
    combined_df = df.unionByName(bounds_df, allowMissingColumns=True).withColumn(
        "_is_border", candidate.isNotNull()
    )
    combined_df = combined_df.withColumn("_serial", monotonically_increasing_id())
    sorted_rows = OrderedGroups.of(
        materialize(combined_df, "borders"), [], [value_col, "_is_border", "_serial"]
    )
    filled_df = sorted_rows.calculate(**{output_col: running_max(candidate)}).result()
    return filled_df.where(~col("_is_border")).drop("_is_border", "_serial")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], count: int
) -> DataFrame:
    """Return the first `count` rows of each group, with a 1-based `rank`.

    Spark applies the limit in every map task before the shuffle, so skewed groups need no slicing here.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).where(col("rank") <= count)
