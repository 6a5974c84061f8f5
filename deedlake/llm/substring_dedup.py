"""Substring deduplication using difference-cover anchors.

A difference cover is a set of residues modulo a period such that any two positions can be advanced by the same
number of words (fewer than the period) to both fall in the set. If only the short sequences at those positions are
hashed, two occurrences of a long passage still share such an anchor at the same offset in the passage, regardless
of their alignment. For 50-word windows, this shuffles 6 rows per 31 words instead of 31.

1. Range-partition and sort the anchors by hash, so that a hot anchor is split across as many tasks as it needs.
2. Extend each shared anchor to its full context (`reach`) on both sides. If an earlier document matches all of it,
   the span is a confirmed duplicate. This covers the interior of every long match.
3. Where an anchor's contexts differ, extend it word by word: hash and compare only the windows that contain such
   anchors to find the exact match boundaries.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from deedlake.llm.arrays import coverage_mask, concat_ranges, run_starts, text_batches
from deedlake.llm.passages import (
    HASHED_WINDOW_SCHEMA,
    POSITION_SCHEMA,
    SPAN_COLUMNS,
    texts_with_ids,
    remove_passages,
    position_columns,
    iter_position_batches,
    texts_with_positions,
)
from deedlake.llm.staging import salted_join, stage
from deedlake.llm.words import SequenceHasher, Words

# Perfect difference sets by period: every non-zero difference occurs exactly once, so these covers are minimal.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
    91: (0, 1, 3, 9, 27, 49, 56, 61, 77, 81),
}


def remove_repeated_substrings(
    documents: DataFrame, window_words: int = 50
) -> DataFrame:
    """Remove every sequence of `window_words` words that also occurs in a document with a smaller `doc_id`.

    Words are split on ASCII whitespace and compared without normalization, using two 64-bit hashes per match.
    Windows are matched against the original input, and repeats within a document are kept. Returns all rows and
    columns, with `text` deduplicated and `n_words`, `n_removed` and `removed_spans` added or overwritten.

    A null text stays null and has no words. Rows with a null id are excluded from matching, and rows that share an
    id, identical or not, are never matched against each other. Texts are not truncated. Empty input returns no rows.
    """
    anchoring = _Anchoring.for_window(window_words)
    texts_df = texts_with_ids(documents)
    anchors_df = texts_df.mapInArrow(
        anchoring.anchors, f"{POSITION_SCHEMA}, anchor bigint, reach bigint"
    )
    sort_keys = ["anchor", "reach", "doc_id"]
    sorted_df = anchors_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    shared_df = stage(
        sorted_df.mapInArrow(_shared_anchors, f"{POSITION_SCHEMA}, settled boolean"),
        "shared-anchors",
    )

    position = col("position")
    span_bounds = {"start": position - anchoring.reach, "end": position + window_words}
    confirmed_df = (
        shared_df.where("settled").withColumns(span_bounds).select(*SPAN_COLUMNS)
    )
    candidates_df = texts_with_positions(texts_df, shared_df.where(~col("settled")))
    windows_df = stage(
        candidates_df.mapInArrow(
            anchoring.windows_through_anchors, HASHED_WINDOW_SCHEMA
        ),
        "windows",
    )
    return remove_passages(
        documents, confirmed_df.unionByName(_duplicate_spans(windows_df))
    )


@dataclass(frozen=True)
class _Anchoring:
    """Selects anchors of `window - reach` words, so any anchor starting in a window's first period fits inside it."""

    window: int
    period: int

    @classmethod
    def for_window(cls, window: int) -> "_Anchoring":
        """Choose the sparsest cover whose anchors span at least a third of a window, so chance matches are rare."""
        if window < 1:
            raise ValueError("A window needs at least one word.")
        return cls(
            window,
            max(
                period for period in DIFFERENCE_COVERS if 3 * (period - 1) <= 2 * window
            ),
        )

    @property
    def reach(self) -> int:
        return self.period - 1

    def anchors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each anchor's position, hash and context hash. The context spans all windows containing the anchor."""
        anchor_length = self.window - self.reach
        in_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        for batch in text_batches(batches):
            words = Words.of(batch["text"])
            n_starts = np.where(
                words.counts >= self.window, words.counts - anchor_length + 1, 0
            )
            starts = concat_ranges(words.bounds[:-1], n_starts)[
                in_cover[concat_ranges(0, n_starts) % self.period]
            ]
            hasher = SequenceHasher(words.hashes())
            context_bounds = self._around(words, words.locate(starts)[0], starts)
            hashes = {
                "anchor": hasher(starts, starts + anchor_length),
                "reach": hasher(*context_bounds),
            }
            yield pa.record_batch(position_columns(batch, words, starts) | hashes)

    def windows_through_anchors(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield one hashed row for each window that contains any of a text's listed anchors."""
        for batch, words, text_indices, anchor_starts in iter_position_batches(batches):
            context_starts, context_ends = self._around(
                words, text_indices, anchor_starts
            )
            starts = np.flatnonzero(
                coverage_mask(
                    context_starts, context_ends - self.window + 1, len(words)
                )
            )
            word_hashes = words.hashes()
            key_high, key_low = (
                SequenceHasher(word_hashes, seed)(starts, starts + self.window)
                for seed in (2, 3)
            )
            columns = position_columns(batch, words, starts)
            start = columns.pop("position")
            window_columns = {
                "start": start,
                "end": start + self.window,
                "key_high": key_high,
                "key_low": key_low,
            }
            yield pa.record_batch(columns | window_columns)

    def _around(
        self, words: Words, text_indices: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        context_starts = np.maximum(starts - self.reach, words.bounds[text_indices])
        return context_starts, np.minimum(
            starts + self.window, words.bounds[text_indices + 1]
        )


def _shared_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Filter anchors sorted by hash, reach and document to confirmed duplicates and candidates to extend word by word.

    A batch's first and last anchor groups may continue in another batch or task, so they are always treated as shared.
    """
    for batch in batches:
        anchor_hash, context_hash, doc_id = (
            batch[name].to_numpy() for name in ("anchor", "reach", "doc_id")
        )
        is_new_anchor = run_starts(anchor_hash)
        is_new_context = run_starts(anchor_hash, context_hash)
        is_confirmed = doc_id > doc_id[is_new_context][np.cumsum(is_new_context) - 1]
        group_ids = np.cumsum(is_new_anchor) - 1
        is_candidate = np.bincount(group_ids, is_new_context) > 1
        is_candidate[[0, -1]] = True
        flagged_batch = batch.select(["doc_id", "variant", "position"]).append_column(
            "settled", pa.array(is_confirmed)
        )
        yield flagged_batch.filter(is_confirmed | is_candidate[group_ids])


def _duplicate_spans(windows_df: DataFrame) -> DataFrame:
    """Return the spans of staged `HASHED_WINDOW_SCHEMA` rows whose key also occurs in a document with a smaller id.

    The minimum `doc_id` per key is pre-aggregated, and the join is salted to handle skew from very common windows.
    """
    keys = ["key_high", "key_low"]
    stats_df = windows_df.groupBy(*keys).agg(
        F.min("doc_id").alias("earliest"), count("*").alias("n_rows")
    )
    shared_df = salted_join(
        windows_df,
        stage(stats_df.where("n_rows > 1"), "shared-windows"),
        keys,
        col("doc_id"),
    )
    return shared_df.where(col("doc_id") > col("earliest")).select(*SPAN_COLUMNS)
