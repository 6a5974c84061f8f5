"""Shared helpers for text operators: document keys, result joins and labels.

A document is keyed by `doc_id` and `variant`, a hash of its text. Duplicate rows therefore count as one document
and get the same result, while rows that share an id but differ in text are processed independently.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    row_number,
    struct,
    xxhash64,
)

from deedlake.llm.arrays import SLICE_BYTES, text_slices


def document_key() -> list[Column]:
    """Return the document key columns, `doc_id` and `variant`."""
    return [
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(sanitized_text()).alias("variant"),
    ]


def sanitized_text() -> Column:
    """Return the `text` column with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return make_valid_utf8(coalesce(col("text"), lit("")))


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select only `doc_id`, `variant` and `text`, to avoid name collisions with an operator's own columns."""
    return documents.select(*document_key(), sanitized_text().alias("text"))


def map_text_batches(
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `kernel` to the `text` column as an Arrow UDF, one slice of whole texts at a time."""

    @arrow_udf(result_type)
    def apply_kernel(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[row_slice]) for row_slice in text_slices(texts, slice_bytes)]
        )

    return apply_kernel(sanitized_text())


def with_document_results(
    documents: DataFrame,
    results_df: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join `results_df` on the document key, then add or replace the columns returned by `build_columns`.

    `build_columns` receives the matching result row as a struct, which is null for unmatched documents.
    """
    temp_name = _unused_name(documents)
    result = col(temp_name)
    join_condition = struct(*document_key()) == struct(
        result["doc_id"], result["variant"]
    )
    joined = documents.join(
        results_df.select(struct("*").alias(temp_name)), join_condition, "left"
    )
    return joined.withColumns(build_columns(result)).drop(temp_name)


def select_documents(documents: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` and `variant` appear in `keys_df`, deduplicated on that key."""
    temp_name = _unused_name(documents)
    # Matching key types on both sides avoids a cast in the join, so the window can reuse its shuffle.
    keyed = documents.withColumn(
        temp_name,
        struct(*document_key()).cast("struct<doc_id: bigint, variant: bigint>"),
    )
    matched = keyed.join(
        keys_df.select(struct("doc_id", "variant").alias(temp_name)),
        temp_name,
        "left_semi",
    )
    numbered = matched.withColumn(
        temp_name, row_number().over(Window.partitionBy(temp_name).orderBy(temp_name))
    )
    return numbered.where(col(temp_name) == 1).drop(temp_name)


def _unused_name(df: DataFrame) -> str:
    name = "_found"
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def in_fold(fold: int, folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `folds`, equals `fold`. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(fold)


def binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one `label` of 0 or 1 per `doc_id`, dropping null ids, other values and ids with conflicting labels."""
    valid_labels = labels.select(
        col("doc_id").cast("bigint"), col(column).cast("int").alias("label")
    )
    valid_labels = valid_labels.where(
        col("doc_id").isNotNull() & col("label").isin(0, 1)
    )
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("greatest")
    )
    return label_ranges.where(col("label") == col("greatest")).drop("greatest")
