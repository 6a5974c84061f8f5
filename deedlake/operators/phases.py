"""Optimizer barriers for wide, expensive projections.

Catalyst collapses adjacent projections and pushes filters below them. With a regular expression or a cast in each
of twenty columns, this causes two problems: predicates recompute the values they test, and the generated Java
method exceeds the JVM's 8,000-byte JIT compilation limit, which makes it about three times slower. A generator
that yields each row at most once blocks both optimizations at negligible cost.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, lit, spark_partition_id, when


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on computed columns without computing them twice."""
    # Catalyst treats the partition id as non-deterministic, so it does not push later filters past it.
    barrier = explode(when(condition, array(spark_partition_id())))
    return df.withColumn("_kept", barrier).drop("_kept")


def add_optimizer_barrier(df: DataFrame) -> DataFrame:
    """Return the same rows, with each column evaluated once before any downstream operation."""
    return filter_without_pushdown(df, lit(True))
