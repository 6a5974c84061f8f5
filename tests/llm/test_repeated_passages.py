"""Tests for both passage deduplication methods against a brute-force sliding-window reference."""

import random
from collections import Counter

import numpy as np
import pytest

from deedlake.llm.substring_dedup import DIFFERENCE_COVERS, remove_repeated_substrings
from deedlake.llm.suffix_dedup import remove_repeated_passages, sliding_minima
from tests.llm.corpora import (
    make_documents_df,
    generate_words,
    generate_text,
    split_words,
)

parametrize_removal_methods = pytest.mark.parametrize(
    "remove", [remove_repeated_substrings, remove_repeated_passages]
)


def reference_remove_repeats(rows: list[tuple], window: int) -> Counter:
    def enumerate_windows(text):
        words = split_words(text)
        return enumerate(
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        )

    min_doc_id_by_window = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_id_by_window.update(
            (words, doc_id) for _, words in enumerate_windows(text)
        )
    results = Counter()
    for doc_id, text in rows:
        repeat_starts = [
            start
            for start, words in enumerate_windows(text)
            if doc_id is not None and min_doc_id_by_window[words] < doc_id
        ]
        removed_positions = {
            start + offset for start in repeat_starts for offset in range(window)
        }
        remaining_words = tuple(
            word
            for position, word in enumerate(split_words(text))
            if position not in removed_positions
        )
        results[
            doc_id, len(split_words(text)), len(removed_positions), remaining_words
        ] += 1
    return results


def collect_removal_results(deduplicated_df) -> Counter:
    return Counter(
        (row.doc_id, row.n_words, row.n_removed, tuple(split_words(row.text)))
        for row in deduplicated_df.collect()
    )


def make_corpus_with_repeats() -> list[tuple]:
    rng = random.Random(1)
    passages = [generate_text(rng, length) for length in (30, 49, 50, 51, 140)]
    texts = [
        f"{generate_text(rng, offset)} {passage}\n{generate_text(rng, offset % 7)}"
        for offset in range(33)
        for passage in passages
    ]
    original = generate_words(rng, 300)
    for _ in range(25):
        edited = original.copy()
        edited[rng.randrange(300)] = "changed"
        texts.append("\t".join(edited[rng.randrange(40) :]))
    long_text = generate_text(rng, 30_000)
    texts += [
        long_text,
        long_text[50_000:51_000],
        "again " * 120,
        "again " * 70,
        None,
        "",
        " \n ",
        "x" * 70_000,
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (None, passages[4]),
        (7, texts[7]),
        (900, passages[4]),
        (900, "other " + passages[3]),
    ]


@parametrize_removal_methods
def test_matches_brute_force_on_shifted_passages_near_duplicates_and_edge_cases(
    spark, remove
):
    rows = make_corpus_with_repeats()
    assert collect_removal_results(
        remove(make_documents_df(spark, rows))
    ) == reference_remove_repeats(rows, 50)


@parametrize_removal_methods
@pytest.mark.usefixtures("fragmented")
def test_overlapping_matches_are_exact_across_batch_and_partition_boundaries(
    spark, remove
):
    rng = random.Random(2)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(70))))
        for doc_id in range(-20, 40)
    ]
    assert collect_removal_results(
        remove(make_documents_df(spark, rows), 12)
    ) == reference_remove_repeats(rows, 12)


@parametrize_removal_methods
def test_preserves_remaining_text_and_other_columns(spark, remove):
    rows = [
        (1, "a b c d"),
        (2, " é\n\na  b\tc d x  y\n"),
        (3, None),
        (4, "p q r p q r"),
        (5, "z b c d"),
    ]
    results_by_id = {
        row.doc_id: row for row in remove(make_documents_df(spark, rows), 3).collect()
    }
    assert [results_by_id[doc_id].text for doc_id in range(1, 6)] == [
        "a b c d",
        " é\n\nx  y\n",
        None,
        "p q r p q r",
        "z ",
    ]
    assert [tuple(span) for span in results_by_id[2].removed_spans] == [(1, 5)]
    assert (
        results_by_id[2].n_words,
        results_by_id[2].variant,
        results_by_id[2]["_found"],
        results_by_id[2]["odd.name"],
    ) == (7, "extra", "extra", "extra")


@parametrize_removal_methods
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(("period", "cover"), DIFFERENCE_COVERS.items())
def test_difference_cover_generates_all_residues(period, cover):
    assert {(first - second) % period for first in cover for second in cover} == set(
        range(period)
    )


@pytest.mark.parametrize("width", [1, 2, 7, 26])
def test_sliding_minima_breaks_ties_by_lowest_index(width):
    hashes = np.random.default_rng(0).integers(9, size=200) << 32
    expected = [
        start + hashes[start : start + width].argmin() for start in range(201 - width)
    ]
    assert sliding_minima(hashes, width).tolist() == expected
