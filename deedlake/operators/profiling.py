"""Exact data profiling for tables of any schema. Each profile covers all columns in a single scan."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    asc_nulls_last,
    avg,
    count_if,
    desc,
    get,
    inline,
    isnull,
    lit,
    octet_length,
    posexplode,
    sha2,
    size,
    stddev_samp,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    FloatType,
    StringType,
    StructField,
    TimestampType,
)

from deedlake.functions.logic import any_of, column
from deedlake.functions.numbers import is_finite
from deedlake.functions.parsing import as_double
from deedlake.functions.text import (
    all_match,
    is_missing,
    mask,
    matches,
    join_matching_names,
    pack_key,
    unpack_key,
)
from deedlake.operators.cleaning import get_string_columns
from deedlake.operators.ordered import OrderedGroups, running_sum, top_per_group
from deedlake.operators.phases import add_optimizer_barrier, filter_without_pushdown
from deedlake.sources.tables import create_local_dataframe
from deedlake.workspace import materialize

_DIGEST_LENGTH = 64


def describe_schema(df: DataFrame) -> DataFrame:
    """Return one row per column with its 1-based position, name, type and nullability."""
    fields = [
        (position, field.name, field.dataType.simpleString(), field.nullable)
        for position, field in enumerate(df.schema, start=1)
    ]
    schema = "position int, column_name string, data_type string, nullable boolean"
    return create_local_dataframe(df.sparkSession, fields, schema)


def preview(df: DataFrame, count: int) -> DataFrame:
    """Return the first `count` rows sorted by all columns, nulls last, regardless of storage order."""
    return df.orderBy(*[column(name).asc_nulls_last() for name in df.columns]).limit(
        count
    )


def aggregate_per_column(
    df: DataFrame, build_aggregates: Callable[[Column], Mapping[str, Column]]
) -> DataFrame:
    """Return one row per column with the named aggregates from `build_aggregates`, even if `df` is empty."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            *[
                aggregate.alias(label)
                for label, aggregate in build_aggregates(column(name)).items()
            ],
        )
        for name in df.columns
    ]
    return df.agg(array(*column_stats).alias("reports")).select(inline("reports"))


def unpivot_columns(df: DataFrame) -> DataFrame:
    """Unpivot to one row per cell, with its 0-based column index in `place` and its `value`."""
    return df.select(
        posexplode(array(*map(column, df.columns))).alias("place", "value")
    )


def missing_counts(df: DataFrame) -> DataFrame:
    """Count the nulls and empty strings in each string column."""
    return aggregate_per_column(
        df,
        lambda col: {"n_null": count_if(col.isNull()), "n_empty": count_if(col == "")},
    )


def missing_patterns(df: DataFrame) -> DataFrame:
    """Count rows by their combination of null or blank string columns."""
    missing = {name: is_missing(column(name)) for name in df.columns}
    flags = F.col("_missing")
    has_null = any_of(column(name).isNull() for name in df.columns)
    return (
        df.groupBy(array(*missing.values()).alias("_missing"))
        .agg(F.count("*").alias("n_rows"), count_if(has_null).alias("n_with_null"))
        .select(
            join_matching_names(
                {name: flags[index] for index, name in enumerate(missing)}
            ).alias("pattern"),
            size(array_remove(flags, False)).alias("n_columns"),
            "n_rows",
            "n_with_null",
        )
    )


def numeric_summary(df: DataFrame) -> DataFrame:
    """Return the count, mean, sample standard deviation, min and max of each string column's finite numbers."""
    parsed_df = add_optimizer_barrier(
        unpivot_columns(df).withColumn("value", as_double(F.col("value")))
    )
    stats_df = (
        parsed_df.where(is_finite(F.col("value")))
        .groupBy("place")
        .agg(
            F.count("*").alias("n"),
            avg("value").alias("mean"),
            stddev_samp("value").alias("stddev"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
        )
    )
    names_df = create_local_dataframe(
        df.sparkSession, enumerate(df.columns), "place int, column_name string"
    )
    return names_df.join(stats_df, "place", "left").fillna({"n": 0}).drop("place")


def value_counts(df: DataFrame) -> DataFrame:
    """Return the row count `n` for each string column and distinct `value`, including null."""
    counts = unpivot_columns(df).groupBy("place", "value").agg(F.count("*").alias("n"))
    return counts.select(
        get(lit(df.columns), F.col("place")).alias("column_name"), "value", "n"
    )


def top_values(df: DataFrame, count: int) -> DataFrame:
    """Return each string column's most frequent values and its exact count of distinct non-null values."""
    counts = value_counts(df)
    distinct_counts = counts.groupBy("column_name").agg(
        # Referencing `n` keeps both subplans for `counts` identical, so Spark computes and shuffles it once.
        count_if(F.col("value").isNotNull() & (F.col("n") > 0)).alias("n_distinct")
    )
    top_df = top_per_group(
        counts, ["column_name"], [desc("n"), asc_nulls_last("value")], count
    )
    return top_df.join(distinct_counts, "column_name").select(
        "column_name", "rank", "value", "n", "n_distinct"
    )


def mask_frequencies(df: DataFrame) -> DataFrame:
    """Return every format mask in each string column, ranked by frequency.

    Free text has about as many masks as rows, so the ranking must not assume low cardinality.
    """
    counts = value_counts(
        df.select(*[mask(column(name)).alias(name) for name in df.columns])
    )
    sortable_df = materialize(counts, "masks").withColumns(
        {"_rarity": -F.col("n"), "_null": isnull("value")}
    )
    mask_groups = OrderedGroups.of(
        sortable_df, ["column_name"], ["_rarity", "_null", "value"]
    )
    ranked_df = mask_groups.calculate(rank=running_sum(lit(1))).result()
    return ranked_df.select("column_name", F.col("value").alias("mask"), "n", "rank")


def invalid_values(
    df: DataFrame, invalid_conditions: Mapping[str, Column]
) -> DataFrame:
    """Return the distinct values of each named column for which its condition is true, with row counts."""
    cells = [
        when(
            condition,
            struct(lit(name).alias("column_name"), column(name).alias("value")),
        )
        for name, condition in invalid_conditions.items()
    ]
    invalid_df = df.select(inline(array(*cells))).where(
        F.col("column_name").isNotNull()
    )
    return invalid_df.groupBy("column_name", "value").agg(F.count("*").alias("n"))


def audit_formats(
    df: DataFrame, columns: Sequence[str], pattern: str, *passthrough_cols: str
) -> DataFrame:
    """Return rows where any of `columns` fails to match `pattern`, with a nullable match flag per column."""
    candidates = filter_without_pushdown(
        df, ~all_match([column(name) for name in columns], pattern)
    )
    flags_df = candidates.select(
        *passthrough_cols,
        *[matches(column(name), pattern).alias(name) for name in columns],
    )
    return filter_without_pushdown(flags_df, any_of(~column(name) for name in columns))


def duplicate_rows(stripped_df: DataFrame) -> DataFrame:
    """Return duplicated rows with `n_copies`, treating nulls as equal. Values must be whitespace-free strings.

    Each row is shuffled as one packed string, a fraction of the size of its separate fields.
    """
    counts = stripped_df.groupBy(
        pack_key(map(column, stripped_df.columns)).alias("row")
    ).count()
    duplicates_df = counts.where(F.col("count") > 1).withColumn(
        "row", unpack_key(F.col("row"))
    )
    fields = [
        F.col("row")[index].alias(name)
        for index, name in enumerate(stripped_df.columns)
    ]
    return duplicates_df.select(*fields, F.col("count").alias("n_copies"))


def count_duplicate_groups(stripped_df: DataFrame) -> DataFrame:
    """Return the number `n` of distinct duplicated rows, counting each group once regardless of its size."""
    return duplicate_rows(stripped_df).agg(F.count("*").alias("n"))


def column_profile(df: DataFrame) -> DataFrame:
    """Count rows, nulls, empty strings, distinct values and duplicated values per column of any non-nested type."""
    counts = value_counts(
        df.select(*[_to_comparison_key(field).alias(field.name) for field in df.schema])
    )
    placeholder_rows = [(name, None, 0) for name in df.columns]
    counts = counts.unionByName(
        create_local_dataframe(df.sparkSession, placeholder_rows, counts.schema.toDDL())
    )
    value, n = F.col("value"), F.col("n")
    is_empty_string = F.col("column_name").isin(get_string_columns(df)) & (value == "")
    return counts.groupBy("column_name").agg(
        F.sum(n).alias("n_rows"),
        F.sum(when(value.isNull(), n).otherwise(0)).alias("n_null"),
        F.sum(when(is_empty_string, n).otherwise(0)).alias("n_empty"),
        F.count(value).alias("n_distinct"),
        count_if(value.isNotNull() & (n > 1)).alias("n_repeated"),
    )


def _to_comparison_key(field: StructField) -> Column:
    """Return a string key that matches only for equal values. Long strings are shuffled as their SHA-256 hash."""
    value = column(field.name)
    match field.dataType:
        case StringType():
            return when(octet_length(value) < _DIGEST_LENGTH, value).otherwise(
                sha2(value, 256)
            )
        case BinaryType():
            return sha2(value, 256)
        case TimestampType():
            return unix_micros(value).cast("string")
        case DoubleType() | FloatType():
            return when(value == 0, "0").otherwise(value.cast("string"))
        case _:
            return value.cast("string")
