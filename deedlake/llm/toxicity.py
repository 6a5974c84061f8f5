"""Scoring texts for toxicity with a bidirectional gated recurrent network.

A text is read in overlapping windows of words, all of them, and is as toxic as its worst window, so one insult in a
long text is not diluted. The network is fitted in NumPy on a bounded sample of labelled texts. Scoring is then a
single pass over the corpus without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64

from deedlake.llm.arrays import offsets_of, group_indices, concat_ranges, text_slices
from deedlake.llm.corpus import binary_labels, select_keyed_texts, map_text_batches
from deedlake.llm.recurrent import Adam, ForwardPass, Weights, initial_weights, sigmoid
from deedlake.llm.staging import stage
from deedlake.llm.word_inputs import (
    Evidence,
    Tokens,
    update_embeddings,
    embed,
    compute_evidence_scores,
)
from deedlake.llm.words import SequenceHasher, Words

WINDOW_WORDS, STRIDE_WORDS = 32, 24

_EMBEDDING_SIZE, _EMBEDDING_SLOTS = 4, 2**15
_EVIDENCE_GAIN = 4
_TOXIC_PER_STEP, _CLEAN_PER_STEP = 32, 64
_LEARNING_RATE = 0.03
_EMBEDDING_RATE = 1.0
_EMBEDDING_DECAY = 0.01
# The share of training windows that are shown without whole-word inputs, so that characters alone can decide.
# It stands for how often an insult is spelled in a new way; much more, and harmless look-alikes are condemned.
_WORD_DROPOUT = 0.05
_SLICE_BYTES, _WINDOWS_AT_ONCE = 2**22, 512
_SKETCH_SIZE, _SKETCH_WORDS = 4, 5


@dataclass(frozen=True)
class ToxicityModel:
    """The network's weights, and an embedding and an evidence table each for whole words and character 5-grams."""

    weights: Weights
    embeddings: np.ndarray
    evidence: tuple[Evidence, Evidence]

    def score(self) -> Column:
        """The toxicity of `text`, from 0 to 1. No other column is read.

        A null text, or one without words, is scored as one blank window. Equal texts get equal scores, up to the
        rounding of single precision, and texts of any length are read whole.
        """
        return map_text_batches(self.score_texts, "double", _SLICE_BYTES)

    def score_texts(self, texts: pa.Array) -> pa.Array:
        """The score of each text's worst window."""
        tokens = Tokens.of(texts)
        columns = []
        for units, table, evidence in zip(
            (tokens.whole, tokens.grams), self.embeddings, self.evidence, strict=True
        ):
            columns += [
                embed(table, units.keys, np.diff(units.bounds)),
                _EVIDENCE_GAIN * evidence.of_words(units),
            ]
        inputs = np.pad(np.column_stack(columns), ((0, 1), (0, 0)))
        words = np.append(tokens.words, len(inputs) - 1)

        last_start = np.maximum(tokens.counts - WINDOW_WORDS, 0)
        windows = -(-last_start // STRIDE_WORDS) + 1
        owners = group_indices(windows)
        starts = np.minimum(
            STRIDE_WORDS * concat_ranges(0, windows), last_start[owners]
        )
        logits = np.empty(len(owners))
        for part in (
            slice(first, first + _WINDOWS_AT_ONCE)
            for first in range(0, len(owners), _WINDOWS_AT_ONCE)
        ):
            places = _window_token_indices(tokens, owners[part], starts[part])
            logits[part] = ForwardPass(
                self.weights, inputs.take(words[places], axis=0)
            ).logits
        return pa.array(sigmoid(np.maximum.reduceat(logits, offsets_of(windows)[:-1])))


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_texts: int = 8000,
    max_bytes: int = 24 * 2**20,
    hidden: int = 8,
    steps: int = 300,
    seed: int = 0,
) -> ToxicityModel:
    """Learn from the documents that have a label in `labels`, so leave out those to be held out.

    The sample is at most `max_texts` whole texts with `max_bytes` in all, chosen by a hash of their id. Copies and
    near copies teach once. Null or contradictory labels, rows without an id and texts without words teach nothing.
    Unless both labels are left, the model gives every text the same score: the smoothed share of toxic labels.
    """
    sample = _sample_training_texts(
        documents, binary_labels(labels, label), max_texts, max_bytes, seed
    )
    sample = sample.take(
        _deduplicate_by_minhash(
            sample["text"].combine_chunks(), sample["label"].to_numpy()
        )
    )
    texts = sample["text"].combine_chunks()
    labels = sample["label"].to_numpy()
    del sample
    return fit(texts, labels, hidden, steps, seed)


def fit(
    texts: pa.Array, labels: np.ndarray, hidden: int, steps: int, seed: int
) -> ToxicityModel:
    """Train by backpropagation through time, on texts that each have words.

    A label belongs to a whole text, so a step shows the network a window around each text's most suspect word and
    one at random, and learns from the one that it scores higher.
    """
    random = np.random.default_rng(seed)
    weights = initial_weights(2 * (_EMBEDDING_SIZE + 1), hidden, random)
    embeddings = np.zeros((2, _EMBEDDING_SIZE, _EMBEDDING_SLOTS), np.float32)
    clean = np.flatnonzero(labels == 0)
    toxic = np.flatnonzero(labels == 1)
    if not len(clean) or not len(toxic):
        weights["output_bias"] += np.log((len(toxic) + 1) / (len(clean) + 1))
        return ToxicityModel(
            weights,
            embeddings,
            (Evidence(np.empty(0, np.uint64), np.empty(0, np.float32)),) * 2,
        )

    tokens = Tokens.of(texts)
    kinds = (tokens.whole, tokens.grams)
    tables, evidence = zip(
        *(compute_evidence_scores(tokens, units, labels) for units in kinds),
        strict=True
    )
    suspicion = sum(evidence) + 1e-3 * random.random(len(tokens.words), np.float32)
    suspects = np.array(
        [part.argmax() for part in np.split(suspicion, tokens.bounds[1:-1])]
    )

    optimiser = Adam()
    for step in range(steps):
        batch = np.append(
            random.choice(toxic, _TOXIC_PER_STEP), random.choice(clean, _CLEAN_PER_STEP)
        )
        owners = np.tile(batch, 2)
        counts = tokens.counts[batch]
        starts = np.append(suspects[batch], random.integers(counts)) - random.integers(
            WINDOW_WORDS, size=len(owners)
        )
        places = _window_token_indices(
            tokens,
            owners,
            starts.clip(0, np.maximum(np.tile(counts, 2) - WINDOW_WORDS, 0)),
        )
        filled = places < len(tokens.words)

        units, columns = [], []
        for kind, table, values in zip(kinds, embeddings, evidence, strict=True):
            unit_places, unit_counts = kind.of_words(tokens.words[places[filled]])
            units.append((kind.keys[unit_places], unit_counts))
            columns += [
                embed(table, *units[-1]),
                _EVIDENCE_GAIN * values[places[filled]],
            ]
        inputs = np.zeros((*places.shape, weights["input"].shape[-1]), np.float32)
        inputs[filled] = np.column_stack(columns)
        shown = np.ones_like(inputs[0])
        shown[
            np.tile(random.random(len(batch)) < _WORD_DROPOUT, 2), : _EMBEDDING_SIZE + 1
        ] = 0

        network = ForwardPass(weights, inputs * shown, for_training=True)
        is_worse = (
            network.logits.reshape(2, -1).argmax(axis=0) == np.arange(2)[:, None]
        ).ravel()
        errors = is_worse * (sigmoid(network.logits) - labels[owners]) / len(batch)
        by_weight, by_input = network.gradients(errors.astype(np.float32))

        remaining = 1 - step / steps
        optimiser.step(weights, by_weight, _LEARNING_RATE * remaining)
        embeddings *= 1 - _EMBEDDING_DECAY * remaining
        for table, unit, gradient in zip(
            embeddings, units, np.hsplit((by_input * shown)[filled], 2), strict=True
        ):
            update_embeddings(
                table, *unit, _EMBEDDING_RATE * remaining * gradient[:, :-1]
            )
    return ToxicityModel(weights, embeddings, tables)


def _window_token_indices(
    tokens: Tokens, owners: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """By step and window, the place in `tokens.words`; one beyond the last where the text has ended."""
    places = tokens.bounds[owners] + starts + np.arange(WINDOW_WORDS)[:, None]
    return np.where(places < tokens.bounds[owners + 1], places, len(tokens.words))


def _sample_training_texts(
    documents: DataFrame, labels: DataFrame, max_texts: int, max_bytes: int, seed: int
) -> pa.Table:
    """Choose on ids and then on sizes, so that no more than `max_bytes` of text ever come together."""
    texts = select_keyed_texts(documents)
    order = [xxhash64("doc_id", lit(seed)), "doc_id"]
    chosen = (
        labels.join(texts.select("doc_id").distinct(), "doc_id")
        .orderBy(*order)
        .limit(max_texts)
    )
    labelled = (
        texts.join(broadcast(chosen), "doc_id")
        .distinct()
        .withColumn("size", octet_length("text"))
    )
    labelled = stage(labelled, "labelled-texts")
    sizes = (
        labelled.select("doc_id", "variant", "size")
        .orderBy(*order, "variant")
        .limit(max_texts)
    )
    so_far = F.sum("size").over(Window.orderBy(*order, "variant"))
    fitting = (
        sizes.where(col("size") <= max_bytes)
        .withColumn("so_far", so_far)
        .where(col("so_far") <= max_bytes)
    )
    sample = labelled.join(broadcast(fitting), ["doc_id", "variant"])
    return sample.orderBy("so_far", "doc_id").select("text", "label").toArrow()


def _deduplicate_by_minhash(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """The texts that have words, and share at most one of a few MinHash values with earlier ones of their label."""
    seen, distinct = set(), []
    for rows in text_slices(texts):
        words = Words.of(texts[rows])
        hashes, starts, worded = (
            words.hashes(),
            np.arange(len(words)),
            np.flatnonzero(Tokens.of(texts[rows]).counts),
        )
        ends = np.minimum(starts + _SKETCH_WORDS, words.bounds[1:][words.owners()])
        shingles = np.stack(
            [
                SequenceHasher(hashes, seed)(starts, ends)
                for seed in range(1, _SKETCH_SIZE + 1)
            ]
        )
        for text in worded:
            smallest = shingles[:, words.bounds[text] : words.bounds[text + 1]].min(
                axis=1
            )
            sketch = {(labels[rows][text], value) for value in smallest.tolist()}
            if len(sketch & seen) <= 1:
                distinct.append(rows.start + text)
            seen |= sketch
    return np.array(distinct, np.int64)
