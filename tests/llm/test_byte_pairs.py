"""Tests for byte-level BPE: parity with tiktoken on whole texts, and encode/decode round trips."""

import random
from collections import Counter

import pytest
import tiktoken

from deedlake.llm.byte_pairs import SPLIT_PATTERN, decode, encode, read_ranks
from deedlake.sources.tables import create_local_dataframe
from tests.llm.corpora import make_documents_df, generate_text, get_tokenizer_path


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(get_tokenizer_path("byte_bpe_multi_50k.tiktoken"))


def test_token_ids_match_tiktoken_and_round_trip(spark, ranks):
    rng = random.Random(5)
    parts = [
        *" \n\t\x0b\x1c\x00\x85\xa0　",
        "  ",
        "'s",
        "'ll",
        "'",
        "it",
        "É",
        "日本",
        "😀",
        "é",
        "12",
        "½",
        "?!",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(400)]
    texts += [
        None,
        "",
        " ",
        "<|endoftext|>",
        generate_text(rng, 200_000),
        "ab" * 100_000,
    ]
    rows = [*enumerate(texts), (1, texts[1]), (1, "same id"), (None, "no id")]
    reference = tiktoken.Encoding(
        "whole texts", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    actual = (
        decode(encode(make_documents_df(spark, rows), ranks, block_bytes=2000), ranks)
        .toArrow()
        .to_pylist()
    )
    assert Counter(
        (row["doc_id"], tuple(row["ids"]), row["decoded"]) for row in actual
    ) == Counter(
        (doc_id, tuple(reference.encode_ordinary(text or "")), (text or "").encode())
        for doc_id, text in rows
    )


def test_recent_unicode_letters_and_digits_match_tiktoken(spark, ranks):
    recent_chars = "\u0558\u088f\U00011de0\U000323b0"
    texts = [
        f"the{char}'s {char}'ll 12{char}'t {char}. {char}" for char in recent_chars
    ]
    reference = tiktoken.Encoding(
        "whole texts", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    actual = dict(
        encode(make_documents_df(spark, list(enumerate(texts))), ranks).collect()
    )
    assert actual == dict(enumerate(map(reference.encode_ordinary, texts)))


def test_decode_preserves_rows_and_columns_without_shuffle(spark, ranks, fragmented):
    ids = [ranks[b"a"], ranks[b" the"]]
    rows = [
        (ids * repeats, repeats, "old", None, 7)
        for repeats in (0, 11, 11, 1, 500, 0, 12)
    ]
    encoded = create_local_dataframe(
        spark, rows, "ids array<bigint>, row int, decoded string, bytes string, id int"
    )
    decoded = decode(encoded.coalesce(1), ranks)
    assert "Exchange" not in decoded._jdf.queryExecution().executedPlan().toString()
    assert decoded.collect() == [
        (ids, repeats, b"a the" * repeats, None, 7) for ids, repeats, *_ in rows
    ]


def test_encode_does_not_shuffle_blocks_to_join_token_ids(spark, ranks):
    encoded = encode(make_documents_df(spark, [(1, None), (2, "")]), ranks)
    assert (
        encoded._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    assert sorted(map(tuple, encoded.collect())) == [(1, []), (2, [])]
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("deedlake_")
    ]


def test_out_of_vocabulary_ids_decode_to_null(spark, ranks):
    id_lists = [[ranks[b"a"], ranks[b"b"]], [], None, [None], [1, -1], [len(ranks)]]
    decoded = decode(
        create_local_dataframe(spark, zip(id_lists), "ids array<int>").coalesce(1),
        ranks,
    )
    assert [row.decoded for row in decoded.collect()] == [
        b"ab",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_empty_input_returns_no_rows(spark, ranks):
    assert decode(encode(make_documents_df(spark, []), ranks), ranks).collect() == []
