"""Document-level text quality features for any language with whitespace-delimited words."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from deedlake.llm.arrays import list_array, group_indices, run_starts
from deedlake.llm.corpus import map_text_batches
from deedlake.llm.words import SequenceHasher, Words, build_byte_mask

STATISTICS = (
    "log_words",
    "log_word_length",
    "log_line_length",
    "letters",
    "capitals",
    "digits",
    "stops",
    "symbols",
    "short_words",
    "long_words",
    "odd_words",
    "echoed_words",
    "repeated_words",
    "repeated_phrases",
    "repeated_lines",
    "unfinished_lines",
)

_LETTERS = build_byte_mask(string.ascii_letters.encode() + bytes(range(128, 256)))
_CAPITALS = build_byte_mask(string.ascii_uppercase.encode())
_DIGITS = build_byte_mask(string.digits.encode())
_PUNCTUATION = build_byte_mask(b".,;:!?")
_SYMBOLS = build_byte_mask(string.punctuation.encode()) & ~_PUNCTUATION
_SHORT_WORD_BYTES = 3
_LONG_WORD_BYTES = 16
_PHRASE_WORDS = 4


def text_statistics() -> Column:
    """Return the `STATISTICS` of `text` as an array column. All values are zero for a null or empty text.

    Features without the `log_` prefix are fractions of the text's non-whitespace bytes, words, phrases or lines.
    They are square-root transformed to spread out the small values, where most of the signal is.
    """
    return map_text_batches(_compute_statistics, "array<float>")


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    lines = Words.of(texts, b"\r\n")
    n_texts = len(texts)
    text_indices = words.owners()
    word_lengths = words.ends - words.starts
    word_hashes = words.hashes()
    byte_bins = 256 * group_indices(np.diff(words.text_offsets)) + words.data
    byte_counts = np.bincount(byte_bins, minlength=256 * n_texts).reshape(n_texts, 256)
    n_word_bytes = np.bincount(text_indices, word_lengths, n_texts)
    ngram_starts = words.sequence_starts(_PHRASE_WORDS)

    def byte_ratio(byte_mask: np.ndarray) -> np.ndarray:
        return byte_counts[:, byte_mask].sum(axis=1) / n_word_bytes.clip(1)

    def item_ratio(group_ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
        return np.bincount(group_ids, mask, n_texts) / np.bincount(
            group_ids, minlength=n_texts
        ).clip(1)

    def duplicate_ratio(group_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        keys = np.sort(group_ids.astype(np.uint64) << 40 | hashes.view(np.uint64) >> 24)
        return item_ratio(group_ids, ~run_starts(keys))

    length_features = [
        words.counts,
        n_word_bytes / words.counts.clip(1),
        words.counts / lines.counts.clip(1),
    ]
    ratio_features = [
        *map(byte_ratio, (_LETTERS, _CAPITALS, _DIGITS, _PUNCTUATION, _SYMBOLS)),
        item_ratio(text_indices, word_lengths <= _SHORT_WORD_BYTES),
        item_ratio(text_indices, word_lengths >= _LONG_WORD_BYTES),
        item_ratio(text_indices, ~_LETTERS[words.data[words.starts]]),
        item_ratio(text_indices, ~run_starts(word_hashes, text_indices)),
        duplicate_ratio(text_indices, word_hashes),
        duplicate_ratio(
            text_indices[ngram_starts],
            SequenceHasher(word_hashes)(ngram_starts, ngram_starts + _PHRASE_WORDS),
        ),
        duplicate_ratio(lines.owners(), lines.hashes()),
        item_ratio(lines.owners(), ~_PUNCTUATION[lines.data[lines.ends - 1]]),
    ]
    features = np.column_stack(
        [*np.log1p(length_features), *np.sqrt(ratio_features)]
    ).astype(np.float32)
    return list_array(np.full(n_texts, len(STATISTICS)), features.ravel())
