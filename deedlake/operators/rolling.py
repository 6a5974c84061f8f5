"""Exact rolling medians over a trailing window of days, for groups of any size.

Each group is range-partitioned into slices by value, not by time, because even one window of a skewed group may
be too large for a task. Counts per slice and day identify which slice holds each day's middle values, and their
ranks within it. Each slice then looks up those ranks. Rows are not replicated across overlapping windows.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    date_from_unix_date,
    explode,
    sequence,
    shiftright,
    unix_date,
)

from deedlake.operators.ordered import SLICE, OrderedGroups
from deedlake.session import shuffle_partitions
from deedlake.workspace import materialize


def trailing_median(
    df: DataFrame, keys: Sequence[str], date_col: str, value_col: str, window_days: int
) -> DataFrame:
    """Return the count `n` and `median` over the `window_days` days ending on each date present in each group.

    The key, date and value columns must not contain nulls.
    """
    counts = df.groupBy(
        *keys, unix_date(date_col).alias("_day"), col(value_col).alias("_value")
    ).count()
    sliced = OrderedGroups.of(
        materialize(counts, "daily-values"), keys, ["_value", "_day"]
    )
    median_ranks = materialize(
        _locate_median_ranks(sliced, window_days), "middle-places"
    )

    def lookup_ranks(rank_table: pa.Table, value_table: pa.Table) -> pa.Table:
        value_table = value_table.sort_by("_day")
        value_days = value_table["_day"].to_numpy()
        window_ends = rank_table["_day"].to_numpy()
        kth_values = range_kth_smallest(
            value_table["_value"].to_numpy(),
            value_table["count"].to_numpy(),
            starts=np.searchsorted(value_days, window_ends - window_days, side="right"),
            stops=np.searchsorted(value_days, window_ends, side="right"),
            places=rank_table["_place"].to_numpy(),
        )
        return rank_table.append_column("_found", pa.array(kth_values, pa.float64()))

    cogrouped = median_ranks.groupBy(*keys, SLICE).cogroup(
        sliced.rows.groupBy(*keys, SLICE)
    )
    middle_values = cogrouped.applyInArrow(
        lookup_ranks, f"{median_ranks.schema.toDDL()}, _found double"
    )
    return middle_values.groupBy(
        *keys, date_from_unix_date("_day").alias(date_col), "n"
    ).agg((F.min("_found") / 2 + F.max("_found") / 2).alias("median"))


def _locate_median_ranks(sliced: OrderedGroups, window_days: int) -> DataFrame:
    """Find the slice and within-slice rank of the window's one or two middle values, per group and day."""
    keys = list(sliced.keys)
    daily_counts = sliced.rows.groupBy(*keys, SLICE, "_day").agg(
        F.sum("count").alias("count")
    )
    if sliced.is_sliced:
        # Densify the counts: a slice also contributes on days when only other slices of its group have rows.
        slice_bounds = daily_counts.groupBy(*keys).agg(
            F.min(SLICE).alias("_first"), F.max(SLICE).alias("_last")
        )
        grid = daily_counts.select(*keys, "_day").distinct().join(slice_bounds, keys)
        grid = grid.repartition(shuffle_partitions(grid.sparkSession), *keys, "_day")
        grid = grid.select(
            *keys, explode(sequence("_first", "_last")).alias(SLICE), "_day"
        )
        daily_counts = grid.join(daily_counts, [*keys, SLICE, "_day"], "left").fillna(
            {"count": 0}
        )

    trailing_window = (
        Window.partitionBy(*keys, SLICE)
        .orderBy("_day")
        .rangeBetween(1 - window_days, 0)
    )
    by_day = Window.partitionBy(*keys, "_day")
    n_slice = col("_held")
    n_below = col("_below")
    n_total = col("n")
    middle_ranks = array_distinct(
        array(shiftright(n_total + 1, 1), shiftright(n_total, 1) + 1)
    )
    return (
        daily_counts.withColumn("_held", F.sum("count").over(trailing_window))
        .withColumns(
            {
                "_below": F.sum(n_slice).over(by_day.orderBy(SLICE)) - n_slice,
                "n": F.sum(n_slice).over(by_day),
            }
        )
        .withColumn("_middle", explode(middle_ranks))
        .withColumn("_place", col("_middle") - n_below)
        .where(col("_place").between(1, n_slice))
        .select(*keys, SLICE, "_day", "n", "_place")
    )


def range_kth_smallest(
    values: np.ndarray,
    counts: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    places: np.ndarray,
) -> np.ndarray:
    """Return the k-th smallest value in each range `values[start:stop]`, weighted by `counts`.

    `places` holds the 1-based k for each range. All ranges are processed together, one bit of the value's rank
    at a time, as in a wavelet matrix.
    """
    distinct_values, ranks = np.unique(values, return_inverse=True)
    result_ranks = np.zeros(len(places), dtype=np.int64)
    for bit in reversed(range(len(distinct_values).bit_length())):
        is_low = (ranks >> bit) & 1 == 0
        low_prefix = np.concatenate([[0], np.cumsum(is_low)])
        weight_prefix = np.concatenate([[0], np.cumsum(counts * is_low)])
        low_weight = weight_prefix[stops] - weight_prefix[starts]
        is_high = places > low_weight
        result_ranks += is_high.astype(np.int64) << bit
        places = places - low_weight * is_high
        # Stably partition the low values to the front, and remap each range to the half that holds its result.
        starts = np.where(
            is_high, low_prefix[-1] + starts - low_prefix[starts], low_prefix[starts]
        )
        stops = np.where(
            is_high, low_prefix[-1] + stops - low_prefix[stops], low_prefix[stops]
        )
        order = np.argsort(~is_low, kind="stable")
        ranks, counts = ranks[order], counts[order]
    return distinct_values[result_ranks]
