"""Deterministic sampling that depends on row content and the seed, not on partitioning or row order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    transform,
    when,
    xxhash64,
)

from deedlake.functions.fingerprint import row_digest
from deedlake.operators.ordered import top_per_group
from deedlake.operators.skew import lookup_join


def stratified_sample(
    df: DataFrame, stratum_col: str, sample_size: int, seed: int
) -> DataFrame:
    """Sample `sample_size` rows without replacement per non-null stratum, keeping all rows of smaller strata.

    Adds `pick`, the 1-based sample index, and `n_rows`, the size of the stratum. Each row gets an exponential
    random draw derived from its content, and the smallest draws are selected. Duplicate rows are counted rather
    than numbered, and only digests are shuffled; a second scan fetches the few sampled rows.
    """
    hashed_df = df.withColumn(
        "_digest", row_digest([name for name in df.columns if name != stratum_col])
    )
    digest_counts = hashed_df.groupBy(stratum_col, "_digest").agg(
        count("*").alias("_copies")
    )
    sizes = digest_counts.groupBy(stratum_col).agg(F.sum("_copies").alias("n_rows"))
    draws = digest_counts.withColumn(
        "_wait", explode(_smallest_exponential_draws(stratum_col, sample_size, seed))
    )
    selected = top_per_group(
        draws, [stratum_col], [col("_wait"), col("_digest")], sample_size
    )
    picks = (
        selected.groupBy(stratum_col, "_digest")
        .agg(collect_list("rank").alias("_picks"))
        .join(sizes, stratum_col)
    )
    sampled_df = lookup_join(
        hashed_df.drop(stratum_col), picks, ["_digest"], "inner"
    ).distinct()
    return sampled_df.withColumn("pick", explode("_picks")).drop("_digest", "_picks")


def _smallest_exponential_draws(
    stratum_col: str, sample_size: int, seed: int
) -> Column:
    """Generate the `sample_size` smallest exponential draws among a row's copies, without generating the rest.

    With m draws remaining, the spacing to the next order statistic is itself exponential, with mean 1 / m.
    """

    def draw_spacing(index: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(lit(seed), stratum_col, "_digest", index), 11)
            + 1
        ) / 2.0**53
        return -log(uniform) / (col("_copies") - index)

    def sum_spacings(rank: Column) -> Column:
        return aggregate(
            sequence(lit(0), rank - 1),
            lit(0.0),
            lambda acc, index: acc + draw_spacing(index),
        )

    ranks = sequence(lit(1), least(col("_copies"), lit(sample_size)).cast("int"))
    return when(col("_copies") == 1, array(draw_spacing(lit(0)))).otherwise(
        transform(ranks, sum_spacings)
    )
