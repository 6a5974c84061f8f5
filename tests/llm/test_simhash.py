"""Tests for SimHash fingerprints and near-duplicate groups against per-bit voting and all-pairs references."""

import random
from collections import Counter
from itertools import combinations

import pytest

from deedlake.llm.simhash import (
    close_pairs,
    drop_simhash_duplicates,
    near_duplicate_groups,
    variant_masks,
)
from deedlake.sources.tables import create_local_dataframe
from tests.llm.corpora import (
    make_documents_df,
    generate_words,
    reference_simhash,
    generate_text,
    reference_connected_components,
)

UINT64_MASK = 2**64 - 1


def test_near_duplicate_groups_match_brute_force(spark):
    rng = random.Random(3)
    texts = [
        None,
        "",
        " \t",
        "One",
        "one",
        "Two  WORDS",
        "two\nwords",
        "É b c",
        "é b c",
        "a b c d",
    ]
    texts.append(generate_text(rng, 9000))
    for length in (150, 400):
        words = generate_words(rng, length)
        for _ in range(30):
            words[rng.randrange(length)] = "edit"
            texts.append(" ".join(words))
    rows = [
        *enumerate(texts + texts[-1:] * 80),
        (3, "One"),
        (3, texts[20]),
        (None, texts[50]),
    ]

    fingerprints = {text: reference_simhash(text) for text in texts}
    edges = [
        pair
        for pair in combinations(set(fingerprints.values()), 2)
        if (pair[0] ^ pair[1]).bit_count() <= 2
    ]
    components = reference_connected_components(fingerprints.values(), edges)
    min_doc_id_by_component = {
        components[fingerprints[text]]: doc_id
        for doc_id, text in sorted(rows[:-1], key=lambda row: -row[0])
    }
    results = near_duplicate_groups(make_documents_df(spark, rows)).collect()
    assert len(edges) > 20
    assert Counter(
        (row.doc_id, row.fingerprint & UINT64_MASK, row.component_id) for row in results
    ) == Counter(
        (
            doc_id,
            fingerprints[text],
            min_doc_id_by_component[components[fingerprints[text]]],
        )
        for doc_id, text in rows
    )


@pytest.mark.parametrize("distance", [2, 3])
def test_splitting_oversized_buckets_preserves_all_pairs(spark, distance):
    rng = random.Random(distance)
    fingerprints = sorted(
        {
            -77 ^ sum(1 << bit for bit in rng.sample(range(63), rng.randint(0, 3)))
            for _ in range(250)
        }
    )
    pairs = close_pairs(
        create_local_dataframe(spark, zip(fingerprints), "fingerprint bigint"),
        distance,
        max_bucket=20,
    ).collect()
    assert set(map(tuple, pairs)) == {
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= distance
    }


@pytest.mark.parametrize("level", [0, 1])
@pytest.mark.parametrize("distance", range(7))
def test_variant_masks_cover_bit_flips_within_hamming_distance(distance, level):
    rng = random.Random(0)
    variants = variant_masks(distance, level)
    for _ in range(500):
        flipped_bits = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(0, distance))
        )
        assert any(
            flipped_bits & equal_mask == 0
            and flipped_bits & unequal_mask == unequal_mask & UINT64_MASK
            for equal_mask, unequal_mask in variants
        )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (4, "A b c"),
        (2, "a b c"),
        (2, "a b c"),
        (2, "a  b c"),
        (9, "x y z"),
        (7, None),
        (8, ""),
        (None, "alone"),
    ]
    corpus_df = make_documents_df(spark, rows)
    deduplicated_df = drop_simhash_duplicates(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [2, 9, 7, None]
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []
