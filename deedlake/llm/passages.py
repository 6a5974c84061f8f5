"""Shared helpers for both passage deduplication methods: word position lookup and span removal.

Positions are zero-based word indices within a document, and a span is the half-open word range `[start, end)`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, collect_set, struct

from deedlake.llm.arrays import (
    binary_array,
    coverage_mask,
    list_array,
    list_lengths,
    group_indices,
    text_batches,
    text_slices,
)
from deedlake.llm.corpus import select_keyed_texts, with_document_results
from deedlake.llm.staging import stage
from deedlake.llm.words import Words

POSITION_SCHEMA = "doc_id bigint, variant bigint, position int"
SPAN_COLUMNS = ["doc_id", "variant", "start", "end"]
HASHED_WINDOW_SCHEMA = (
    "doc_id bigint, variant bigint, start int, end int, key_high bigint, key_low bigint"
)

_REMOVAL_RESULT_SCHEMA = "text string, n_words bigint, n_removed bigint, removed_spans array<struct<start: bigint, end: bigint>>"


def texts_with_ids(documents: DataFrame) -> DataFrame:
    """Select the keyed texts with a non-null `doc_id`, which is required to order documents."""
    return select_keyed_texts(documents).where(col("doc_id").isNotNull())


def position_columns(
    batch: pa.RecordBatch, words: Words, word_indices: np.ndarray
) -> dict[str, pa.Array | np.ndarray]:
    """Build the `POSITION_SCHEMA` columns for the given word indices in a batch of texts."""
    row_idx, positions = words.locate(word_indices)
    return {
        "doc_id": batch["doc_id"].take(row_idx),
        "variant": batch["variant"].take(row_idx),
        "position": positions,
    }


def texts_with_positions(texts: DataFrame, positions: DataFrame) -> DataFrame:
    """Inner join `texts` to the requested word positions, collected into a deduplicated `positions` array."""
    positions_by_doc = positions.groupBy("doc_id", "variant").agg(
        collect_set("position").alias("positions")
    )
    return texts.join(stage(positions_by_doc, "positions"), ["doc_id", "variant"])


def iter_position_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Words, np.ndarray, np.ndarray]]:
    """Yield each slice of `texts_with_positions` output, its words, and the row and word index of each position."""
    for batch in text_batches(batches):
        words = Words.of(batch["text"])
        row_idx = group_indices(list_lengths(batch["positions"]))
        yield batch, words, row_idx, words.bounds[row_idx] + batch[
            "positions"
        ].flatten().to_numpy()


def remove_passages(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove word spans from `documents`. Spans may overlap or extend beyond the text.

    Each word is removed with its trailing whitespace, and all other bytes are preserved. Adds or replaces `text`,
    `n_words` (before removal), `n_removed` and `removed_spans` (merged and sorted).
    """
    spans_by_doc = spans.groupBy("doc_id", "variant").agg(
        collect_set(struct("start", "end")).alias("spans")
    )

    @arrow_udf(_REMOVAL_RESULT_SCHEMA)
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_remove_spans(texts[rows], spans[rows]) for rows in text_slices(texts)]
        )

    def build_columns(matched: Column) -> dict[str, Column]:
        result = remove_spans_udf(col("text").cast("string"), matched["spans"])
        return {
            name: result[name]
            for name in ("text", "n_words", "n_removed", "removed_spans")
        }

    return with_document_results(documents, stage(spans_by_doc, "cuts"), build_columns)


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    words, row_idx = Words.of(texts), group_indices(list_lengths(spans))
    span_bounds = (
        field.to_numpy().clip(0, words.counts[row_idx])
        for field in spans.flatten().flatten()
    )
    is_removed = coverage_mask(
        *(words.bounds[row_idx] + bound for bound in span_bounds), len(words)
    )

    extends_span = np.zeros(len(words) + 1, bool)
    extends_span[1:-1] = is_removed[:-1] & is_removed[1:]
    extends_span[words.bounds] = False
    first = np.flatnonzero(is_removed & ~extends_span[:-1])
    last = np.flatnonzero(is_removed & ~extends_span[1:])
    row_idx, starts = words.locate(first)
    lengths = last + 1 - first

    byte_starts = words.starts[first]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[last + 1],
        words.text_offsets[row_idx + 1],
    )
    run_lengths = np.diff(
        np.column_stack([byte_starts, byte_ends]).ravel(),
        prepend=0,
        append=len(words.data),
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    offset_shifts = np.bincount(
        row_idx + 1, byte_ends - byte_starts, len(texts) + 1
    ).cumsum()
    cleaned_texts = binary_array(
        words.data[keep_mask], words.text_offsets - offset_shifts
    ).view(pa.string())

    merged_spans = pa.StructArray.from_arrays(
        [starts.astype(np.int64), starts + lengths], ["start", "end"]
    )
    columns = {
        "text": pc.if_else(texts.is_valid(), cleaned_texts, None),
        "n_words": words.counts,
        "n_removed": np.bincount(row_idx, lengths, len(texts)).astype(np.int64),
        "removed_spans": list_array(
            np.bincount(row_idx, minlength=len(texts)), merged_spans
        ),
    }
    return pa.record_batch(columns).to_struct_array()
