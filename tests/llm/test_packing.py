"""Tests for sequence packing: exactly-once token placement, low padding and least-squares optimality."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from deedlake.llm.packing import pack, sequences, token_pieces
from deedlake.llm.packing_plan import (
    best_fit_decreasing,
    exact_fills,
    non_negative_least_squares,
    plan_sequences,
)
from tests.llm.corpora import make_documents_df, generate_text, get_tokenizer_path

TOKENIZER = "word_bpe_49k.json"
END = 2
WINDOW = 256


def unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


@pytest.mark.usefixtures("fragmented")
def test_sequences_contain_every_document_exactly_once(spark):
    rng = random.Random(6)
    texts = [
        generate_text(rng, int(rng.lognormvariate(2.8, 1))) for _ in range(300)
    ] + ["a copy, often"] * 150
    texts += [
        None,
        "",
        " \n",
        "ΟΔΟΣ é ́x\xa0y\x0bIt's 42\x1c <|endoftext|>",
        generate_text(rng, 5000),
        "a " * 255,
    ]
    rows = [*enumerate(texts), (1, texts[1]), (1, "same id"), (None, "no id")]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER))
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, END]
        expected.update(
            (doc_id, start, len(ids), *ids[start : start + WINDOW])
            for start in range(0, len(ids), WINDOW)
        )

    packed_df = pack(
        token_pieces(
            make_documents_df(spark, rows), get_tokenizer_path(TOKENIZER), END, WINDOW
        ),
        WINDOW,
        cell=2,
    )
    chunks = packed_df.collect()
    sequences_by_id = {
        row.sequence_id: row for row in sequences(packed_df, WINDOW, pad_id=7).collect()
    }
    assert (
        Counter(
            (chunk.doc_id, chunk.start, chunk.doc_tokens, *unpack_token_ids(chunk.ids))
            for chunk in chunks
        )
        == expected
    )
    assert sorted(sequences_by_id) == list(range(len(sequences_by_id)))
    assert sum(chunk.length for chunk in chunks) >= 0.97 * WINDOW * len(sequences_by_id)
    for sequence_id, sequence in sequences_by_id.items():
        token_ids = []
        for chunk in sorted(
            (chunk for chunk in chunks if chunk.sequence_id == sequence_id),
            key=lambda chunk: chunk.offset,
        ):
            assert chunk.offset == len(token_ids)
            token_ids += unpack_token_ids(chunk.ids)
        assert len(token_ids) <= WINDOW
        assert unpack_token_ids(sequence.ids) == token_ids + [7] * (
            0 if len(token_ids).bit_count() == 1 else WINDOW - len(token_ids)
        )


def test_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="white space"):
        token_pieces(
            make_documents_df(spark, []), get_tokenizer_path("byte_bpe_50k.json"), END
        )


def test_empty_input_returns_no_rows(spark):
    assert (
        pack(
            token_pieces(
                make_documents_df(spark, []), get_tokenizer_path(TOKENIZER), END
            )
        ).collect()
        == []
    )


histograms = st.lists(
    st.sampled_from([0, 0, 1, 2, 7, 100, 10**9]), min_size=1, max_size=24
)


@settings(deadline=None, database=None)
@given(histograms)
def test_plan_assigns_each_chunk_once_within_capacity(counts):
    planned_counts = np.zeros(len(counts) + 1, np.int64)
    for pattern, repeats in plan_sequences(np.array([0, *counts])).items():
        assert 0 < sum(pattern) <= len(counts)
        np.add.at(planned_counts, list(pattern), repeats)
    assert planned_counts.tolist() == [0, *counts]


@pytest.mark.parametrize("seed", range(5))
def test_least_squares_satisfies_kkt_conditions(seed):
    target = np.append(0, np.random.default_rng(seed).integers(1, 1000, 40)).astype(
        float
    )
    sizes, multiplicities = exact_fills(np.flatnonzero(target), 40)
    matrix = np.zeros((41, len(sizes)))
    np.add.at(matrix, (sizes, np.arange(len(sizes))[:, None]), multiplicities)
    solution = non_negative_least_squares(sizes, multiplicities, target)
    negative_gradient = matrix.T @ (target - matrix @ solution)
    assert (np.arange(41) @ matrix == 40).all()
    assert (
        solution.min() >= 0
        and negative_gradient.max() < 1e-3
        and np.abs(negative_gradient[solution > 0]).max() < 1e-3
    )


def test_least_squares_finds_perfect_packing_missed_by_best_fit_decreasing():
    histogram = np.zeros(11, np.int64)
    histogram[[4, 3]] = 600, 1200
    assert plan_sequences(histogram) == {(4, 3, 3): 600}
    assert best_fit_decreasing(histogram).total() == 700
