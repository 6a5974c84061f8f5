"""Word-level and character-level input features for the toxicity network.

Each level has a trained embedding and a fixed evidence score, which measures how strongly the word, or its most
predictive character 5-gram, is associated with the label in the training data. Count-based features let a small
network learn from few labels, and character features generalize to unseen spellings and inflections.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from deedlake.llm.arrays import (
    bytes_and_offsets,
    dictionary_encode,
    mix64,
    offsets_of,
    group_indices,
    concat_ranges,
    run_starts,
    slice_by_size,
    text_slices,
)
from deedlake.llm.words import Words, pack_bytes

_SEPARATORS = bytes(
    set(range(128)) - set((string.ascii_letters + string.digits).encode())
)
_NGRAM_BYTES = 5
_WORDS_PER_BATCH = 2**16

# Evidence is the log-likelihood ratio of a subword's texts being positive at this rate versus at the base rate.
_DISCRIMINATIVE_THRESHOLD = 0.95
_EVIDENCE_SATURATION = 16
_MIN_POSITIVE_TEXTS = 2


@dataclass(frozen=True)
class SubwordHashes:
    """Subword hashes for each vocabulary word. The hashes of word `w` are `keys[bounds[w]:bounds[w + 1]]`."""

    keys: np.ndarray
    bounds: np.ndarray

    def of_words(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated indices into `keys` for the given words, and the subword count of each word."""
        counts = self.bounds[words + 1] - self.bounds[words]
        return concat_ranges(self.bounds[words], counts), counts


@dataclass(frozen=True)
class Tokens:
    """Texts split into alphanumeric tokens. The vocabulary ids of text `t` are `words[bounds[t]:bounds[t + 1]]`."""

    words: np.ndarray
    bounds: np.ndarray
    whole: SubwordHashes
    grams: SubwordHashes

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Tokenize one or more texts."""
        chunks = (Words.of(texts[rows], _SEPARATORS) for rows in text_slices(texts))
        strings, counts = zip(
            *((chunk.strings(), chunk.counts) for chunk in chunks), strict=True
        )
        encoded = dictionary_encode(strings)
        del strings
        vocab = encoded.dictionary.view(pa.string())
        vocab_chunks = (
            vocab[i : i + _WORDS_PER_BATCH]
            for i in range(0, len(vocab) + 1, _WORDS_PER_BATCH)
        )
        hashes, ngrams, ngram_counts = map(
            np.concatenate, zip(*map(_hash_subwords, vocab_chunks), strict=True)
        )
        subword_sets = SubwordHashes(hashes, np.arange(len(hashes) + 1)), SubwordHashes(
            ngrams, offsets_of(ngram_counts)
        )
        return cls(
            encoded.indices.to_numpy(),
            offsets_of(np.concatenate(counts)),
            *subword_sets
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def slices(self) -> list[tuple[slice, np.ndarray]]:
        """Return slices of `words` aligned to text boundaries, each paired with the text index of every word."""
        chunks = slice_by_size(self.counts, _WORDS_PER_BATCH)
        return [
            (
                slice(*self.bounds[[chunk.start, chunk.stop]]),
                (chunk.start + group_indices(self.counts[chunk])).astype(np.int32),
            )
            for chunk in chunks
        ]


@dataclass(frozen=True)
class Evidence:
    """Lookup table of subword evidence scores, from 0 to 1. Only non-zero scores are stored."""

    keys: np.ndarray
    values: np.ndarray

    def of_words(self, subwords: SubwordHashes) -> np.ndarray:
        """Return the maximum subword evidence score for each vocabulary word."""
        indices = (
            pc.index_in(subwords.keys, pa.array(self.keys))
            .fill_null(len(self.keys))
            .to_numpy()
        )
        return np.maximum.reduceat(
            np.append(self.values, np.float32(0))[indices], subwords.bounds[:-1]
        )


def compute_evidence_scores(
    tokens: Tokens, subwords: SubwordHashes, labels: np.ndarray
) -> tuple[Evidence, np.ndarray]:
    """Return an evidence table for inference and per-token training scores, from document frequencies by label.

    Training scores are leave-one-out: each token's own text is excluded from the counts to match inference.
    """
    encoded = dictionary_encode([pa.array(subwords.keys)])
    subword_ids = encoded.indices.to_numpy()
    n_subwords = len(encoded.dictionary)
    doc_freqs = np.zeros(2 * n_subwords, np.int32)
    for chunk, text_indices in tokens.slices():
        subword_indices, counts = subwords.of_words(tokens.words[chunk])
        pairs = np.sort(
            np.repeat(text_indices.astype(np.int64), counts) << 32
            | subword_ids[subword_indices]
        )
        pairs = pairs[run_starts(pairs)]
        np.add.at(
            doc_freqs,
            labels[pairs >> 32] * n_subwords + (pairs & 0xFFFFFFFF),
            np.int32(1),
        )
    n_negative, n_positive = doc_freqs.reshape(2, n_subwords)
    base_rate = min(labels.mean(), 0.5)

    def score_counts(n_positive: np.ndarray, n_negative: np.ndarray) -> np.ndarray:
        llr = n_positive * np.log(_DISCRIMINATIVE_THRESHOLD / base_rate)
        llr += n_negative * np.log((1 - _DISCRIMINATIVE_THRESHOLD) / (1 - base_rate))
        # Squaring suppresses the weak evidence that some of a long text's many subwords have by chance.
        return (
            (llr / _EVIDENCE_SATURATION).clip(0, 1) ** 2
            * (n_positive >= _MIN_POSITIVE_TEXTS)
        ).astype(np.float32)

    leave_one_out = score_counts(n_positive, n_negative - 1), score_counts(
        n_positive - 1, n_negative
    )
    word_scores = np.stack(
        [
            np.maximum.reduceat(scores[subword_ids], subwords.bounds[:-1])
            for scores in leave_one_out
        ]
    )
    scores = score_counts(n_positive, n_negative)
    evidence_table = Evidence(
        encoded.dictionary.to_numpy()[scores > 0], scores[scores > 0]
    )
    return (
        evidence_table,
        word_scores[np.repeat(labels.astype(np.int8), tokens.counts), tokens.words],
    )


def embed(table: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Look up `keys` as columns of a hashed embedding table and mean-pool each word's `counts` consecutive keys."""
    sums = np.add.reduceat(
        table.take(_bucket_indices(table, keys), axis=1),
        offsets_of(counts)[:-1],
        axis=1,
    )
    return (sums / counts.astype(np.float32)).T


def update_embeddings(
    table: np.ndarray, keys: np.ndarray, counts: np.ndarray, steps: np.ndarray
) -> None:
    """Apply per-word gradient descent `steps` in place to the embeddings that `embed` looked up."""
    buckets = _bucket_indices(table, keys)
    updates = np.repeat(steps.T / counts.astype(np.float32), counts, axis=1)
    for row, update in zip(table, updates, strict=True):
        np.subtract.at(row, buckets, update)


def _hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word hashes, 5-gram hashes and 5-gram counts, after lowercasing each word and adding boundary markers."""
    marked_words = pc.binary_join_element_wise("<", pc.utf8_lower(words), ">", "")
    data, offsets = bytes_and_offsets(marked_words)
    lengths = np.diff(offsets)
    ngram_counts = np.maximum(lengths - _NGRAM_BYTES + 1, 1)
    packed = pack_bytes(
        data,
        concat_ranges(offsets[:-1], ngram_counts),
        np.repeat(np.minimum(lengths, _NGRAM_BYTES), ngram_counts),
    )
    return Words.of(marked_words).hashes(), mix64(packed), ngram_counts


def _bucket_indices(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return (keys & np.uint64(table.shape[1] - 1)).view(np.int64)
