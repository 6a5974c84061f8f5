"""Passage deduplication using a sparse suffix array.

Every window of a text selects the suffix that starts at its minimizer: the half-window seed with the smallest hash.
The choice depends only on the window's words, so all occurrences of a passage select the same suffix in it,
while for 50-word windows only about one suffix in fourteen is retained.

1. Sort the retained suffixes by seed. A suffix with a unique seed cannot be part of a long match.
2. Sort suffixes with a shared seed by the words that follow. Both sorts are range-partitioned to split hot seeds.
3. Compute the longest common prefix (LCP) of adjacent suffixes to find the runs that match to the right. Within
   each run, extend matches to the left until they span a full window.
4. Resolve seeds that span several batches by comparing the earliest documents from each batch.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from deedlake.llm.arrays import (
    binary_array,
    bytes_and_offsets,
    mix64,
    run_starts,
    text_batches,
)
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
from deedlake.llm.staging import stage
from deedlake.llm.words import SequenceHasher, Words
from deedlake.session import shuffle_partitions

_PADDING_CODE = 0
_SUFFIXES_PER_BATCH = 20_000


def remove_repeated_passages(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove every passage of at least `min_words` words that also occurs in a document with a smaller `doc_id`.

    Words are split on ASCII whitespace and compared without normalization, using 64-bit hashes for seeds and a
    32-bit hash for each word that extends a match. There are no false negatives, and repeats within a document are
    kept. Returns all rows and columns, with `text` deduplicated and `n_words`, `n_removed` and `removed_spans`
    added or overwritten.

    A null text stays null and has no words. Rows with a null id are excluded from matching, and rows that share an
    id, identical or not, are never matched against each other. Texts are not truncated. Empty input returns no rows.
    """
    if min_words < 2:
        raise ValueError("A passage needs at least two words.")
    suffixes = _SparseSuffixes(min_words)
    texts_df = texts_with_ids(documents)
    seeds_df = texts_df.mapInArrow(
        suffixes.at_minimisers, f"{POSITION_SCHEMA}, seed bigint"
    )
    sorted_seeds_df = seeds_df.repartitionByRange(
        "seed", "doc_id"
    ).sortWithinPartitions("seed", "doc_id")
    shared_df = texts_with_positions(
        texts_df, sorted_seeds_df.mapInArrow(_filter_shared_seeds, POSITION_SCHEMA)
    )

    context_df = shared_df.mapInArrow(
        suffixes.with_context,
        f"{POSITION_SCHEMA}, seed bigint, before binary, after binary",
    )
    suffix_array_df = context_df.repartitionByRange(
        "seed", "doc_id"
    ).sortWithinPartitions("seed", "after")
    matches_df = stage(
        suffix_array_df.mapInArrow(suffixes.matches, HASHED_WINDOW_SCHEMA), "matches"
    )

    is_confirmed = col("key_high").isNull()
    confirmed_df = matches_df.where(is_confirmed).select(*SPAN_COLUMNS)
    return remove_passages(
        documents,
        confirmed_df.unionByName(_duplicate_spans(matches_df.where(~is_confirmed))),
    )


def sliding_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each window of `width` 64-bit hashes by their upper 32 bits, taking the first on ties."""
    keys = hashes.view(np.uint64) >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        keys = np.minimum(keys[:-step], keys[step:])
        current_width = current_width + step
    return (keys & 0xFFFFFFFF).astype(np.int64)


@dataclass(frozen=True)
class _SparseSuffixes:
    """Selects and matches suffixes. A window is a seed plus `reach` context words, split in any way around it."""

    window: int

    @property
    def reach(self) -> int:
        return self.window // 2

    @property
    def seed(self) -> int:
        return self.window - self.reach

    def at_minimisers(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the position and seed hash of each suffix that starts at a window's minimizer."""
        for batch in text_batches(batches):
            words = Words.of(batch["text"])
            starts = np.arange(len(words) - self.seed + 1)
            seed_hashes = SequenceHasher(words.hashes())(starts, starts + self.seed)
            minimizers = sliding_minima(seed_hashes, self.reach + 1)[
                words.sequence_starts(self.window)
            ]
            suffix_starts = minimizers[run_starts(minimizers)]
            yield pa.record_batch(
                position_columns(batch, words, suffix_starts)
                | {"seed": seed_hashes[suffix_starts]}
            )

    def with_context(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the listed suffixes with the hash codes of the words before and after their seed, nearest first."""
        steps = np.arange(self.reach)
        for batch, words, all_text_indices, all_starts in iter_position_batches(
            batches
        ):
            hashes = words.hashes()
            hasher = SequenceHasher(hashes)
            codes = np.maximum(hashes.astype(np.uint32), _PADDING_CODE + 1)
            for chunk_start in range(0, len(all_starts), _SUFFIXES_PER_BATCH):
                chunk = slice(chunk_start, chunk_start + _SUFFIXES_PER_BATCH)
                text_indices = all_text_indices[chunk, None]
                starts = all_starts[chunk]
                columns = position_columns(batch, words, starts) | {
                    "seed": hasher(starts, starts + self.seed)
                }
                for side, offsets in (
                    ("before", -1 - steps),
                    ("after", self.seed + steps),
                ):
                    positions = starts[:, None] + offsets
                    in_bounds = (positions >= words.bounds[text_indices]) & (
                        positions < words.bounds[text_indices + 1]
                    )
                    context = np.where(
                        in_bounds, codes.take(positions, mode="clip"), _PADDING_CODE
                    )
                    columns[side] = binary_array(
                        context, np.arange(len(starts) + 1) * 4 * self.reach
                    )
                yield pa.record_batch(columns)

    def matches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Scan sorted suffixes, yielding duplicate spans with null keys and keyed windows for cross-batch matching."""
        for batch in batches:
            seed, doc_id, position = (
                batch[name].to_numpy() for name in ("seed", "doc_id", "position")
            )
            before, after = (self._codes(batch[side]) for side in ("before", "after"))
            left_keys = _prefix_hashes(before)
            right_keys = _prefix_hashes(after)[:, ::-1]

            # Column `n` of these matrices is the window with `n` words before the seed.
            offsets = np.arange(self.reach + 1)
            in_bounds = (offsets <= _unpadded_lengths(before)[:, None]) & (
                self.reach - offsets <= _unpadded_lengths(after)[:, None]
            )
            is_duplicate = np.zeros_like(in_bounds)
            lcp = _common_prefix_lengths(seed, after)
            for offset in offsets:
                rows = np.flatnonzero(in_bounds[:, offset])
                run_ids = np.cumsum(lcp < self.reach - offset)[rows]
                is_duplicate[rows, offset] = _has_earlier_duplicate(
                    mix64(run_ids) ^ left_keys[rows, offset], doc_id[rows]
                )

            rows = np.flatnonzero(is_duplicate.any(axis=1))
            max_offset = self.reach - is_duplicate[rows, ::-1].argmax(axis=1)
            end = position[rows] - is_duplicate[rows].argmax(axis=1) + self.window
            null_keys = pa.nulls(len(rows), pa.int64())
            yield _build_window_batch(
                batch, rows, position[rows] - max_offset, end, null_keys, null_keys
            )

            is_boundary_seed = (seed == seed[0]) | (seed == seed[-1])
            rows, offset = np.nonzero(
                in_bounds & ~is_duplicate & is_boundary_seed[:, None]
            )
            key = (mix64(left_keys[rows, offset]) + right_keys[rows, offset]).view(
                np.int64
            )
            yield _build_window_batch(
                batch,
                rows,
                position[rows] - offset,
                position[rows] - offset + self.window,
                seed[rows],
                key,
            )

    def _codes(self, contexts: pa.Array) -> np.ndarray:
        return bytes_and_offsets(contexts)[0].view(np.uint32).reshape(-1, self.reach)


def _filter_shared_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Filter sorted suffixes to those whose seed occurs in multiple documents or may continue in another batch."""
    for batch in batches:
        seed = batch["seed"].to_numpy()
        doc_id = batch["doc_id"].to_numpy()
        group_ids = np.cumsum(run_starts(seed)) - 1
        is_shared = np.bincount(group_ids, run_starts(seed, doc_id)) > 1
        is_shared[[0, -1]] = True
        yield batch.drop_columns("seed").filter(is_shared[group_ids])


def _duplicate_spans(windows_df: DataFrame) -> DataFrame:
    """Return the spans of `HASHED_WINDOW_SCHEMA` rows whose key also occurs in a document with a smaller id.

    Each key is first salted by `doc_id`. Only the earliest document in each salt bucket is then compared across
    buckets, so even a window that occurs in most documents does not overload a task.
    """
    partition_keys = ["key_high", "key_low", "group"]
    doc_id = col("doc_id")
    min_doc_id = F.min("earliest").over(Window.partitionBy(*partition_keys))
    salt = pmod(F.hash(doc_id), lit(shuffle_partitions(windows_df.sparkSession)))
    salted_df = windows_df.withColumns({"group": salt, "earliest": doc_id}).withColumn(
        "earliest", min_doc_id
    )
    regrouped_df = salted_df.withColumn(
        "group", when(doc_id > col("earliest"), col("group"))
    )
    return (
        regrouped_df.withColumn("earliest", min_doc_id)
        .where(doc_id > col("earliest"))
        .select(*SPAN_COLUMNS)
    )


def _unpadded_lengths(codes: np.ndarray) -> np.ndarray:
    return (codes != _PADDING_CODE).sum(axis=1)


def _common_prefix_lengths(seed: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP with its predecessor, in words after the seed, or -1 if their seeds differ."""
    prefix_matches = np.logical_and.accumulate(
        after == np.roll(after, 1, axis=0), axis=1
    )
    return np.where(run_starts(seed), -1, prefix_matches.sum(axis=1))


def _prefix_hashes(codes: np.ndarray) -> np.ndarray:
    """Return a matrix whose column `n` is a hash of each row's first `n` codes."""
    indexed_codes = codes | np.arange(1, codes.shape[1] + 1, dtype=np.uint64) << 32
    return np.pad(np.cumsum(mix64(indexed_codes), axis=1), ((0, 0), (1, 0)))


def _has_earlier_duplicate(keys: np.ndarray, doc_id: np.ndarray) -> np.ndarray:
    """Return a mask of the rows whose key also occurs with a smaller `doc_id`."""
    group_ids = pa.array(keys).dictionary_encode().indices.to_numpy()
    min_doc_id = np.full(len(keys), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_id, group_ids, doc_id)
    return doc_id > min_doc_id[group_ids]


def _build_window_batch(
    batch: pa.RecordBatch,
    row_indices: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    key_high: np.ndarray | pa.Array,
    key_low: np.ndarray | pa.Array,
) -> pa.RecordBatch:
    id_columns = {name: batch[name].take(row_indices) for name in ("doc_id", "variant")}
    span_bounds = {"start": start.astype(np.int32), "end": end.astype(np.int32)}
    return pa.record_batch(
        id_columns | span_bounds | {"key_high": key_high, "key_low": key_low}
    )
