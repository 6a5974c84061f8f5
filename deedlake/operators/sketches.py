"""Approximate profiling. Tasks shuffle bounded-size sketches instead of raw values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
    xxhash64,
)

from deedlake.functions.logic import column
from deedlake.operators.profiling import aggregate_per_column

# 2 ** 14 registers give a standard error of 0.8%, in at most 16 kB.
_LOG2_REGISTERS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000


def distinct_sketch(col: Column | str) -> Column:
    """Aggregate an integer column into a HyperLogLog sketch of its distinct values."""
    return hll_sketch_agg(col, _LOG2_REGISTERS)


def estimate_merged_cardinality(sketches: Column | str) -> Column:
    """Aggregate HyperLogLog sketches into their union and estimate its distinct count."""
    return hll_sketch_estimate(hll_union_agg(sketches))


def distinct_profile(df: DataFrame) -> DataFrame:
    """Return the non-null count and approximate distinct count per column, and for whole rows under the name `*`."""
    cols = [column(name) for name in df.columns]
    hashes = [when(col.isNotNull(), xxhash64(col)) for col in cols]
    hashed_df = df.select(*hashes).toDF(*df.columns)
    # xxhash64 skips nulls, so replace them with a sentinel to preserve the positions of the other fields.
    row_hash = xxhash64(*[coalesce(col, lit(0)) for col in cols])
    return aggregate_per_column(
        hashed_df.withColumn("_whole_row", row_hash),
        lambda col: {
            "n_values": count(col),
            "approx_distinct": hll_sketch_estimate(distinct_sketch(col)),
        },
    ).replace("_whole_row", "*", "column_name")


def frequent_values(text_df: DataFrame, share: float) -> DataFrame:
    """Find heavy hitters per column: every value in at least `share` of the rows, and none below half that share."""
    top_k = round(2 / share) + 1
    # The sketch's frequency error is below 3.5 / `max_tracked`, well within the `share` / 4 tolerance used here.
    max_tracked = 8 * top_k
    summaries = aggregate_per_column(
        text_df,
        lambda col: {
            "n_rows": count("*"),
            "top": call_function("approx_top_k", col, lit(top_k), lit(max_tracked)),
        },
    )
    return (
        summaries.select(
            "column_name", "n_rows", inline("top").alias("value", "approx_count")
        )
        .where(
            F.col("value").isNotNull()
            & (F.col("approx_count") >= 0.75 * share * F.col("n_rows"))
        )
        .drop("n_rows")
    )


def quantiles_with_total(
    df: DataFrame, key_col: str, value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Return an `estimate` of each percentile per non-null key, plus a rollup of all rows under a null key."""
    estimates = percentile_approx(
        value_col, [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    rollup_df = df.rollup(key_col).agg(
        count("*").alias("n"), estimates.alias("estimates")
    )
    pairs = explode(map_from_arrays(lit(list(percents)), "estimates")).alias(
        "percent", "estimate"
    )
    return rollup_df.select(key_col, "n", pairs)
