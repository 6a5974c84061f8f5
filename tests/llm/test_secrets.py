"""Tests for secret detection, classification and redaction. All credentials are synthetic and grant no access."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from deedlake.llm.secrets import BASE_KINDS, find_secrets, looks_live, redact_secrets
from deedlake.sources.tables import create_local_dataframe
from tests.llm.corpora import make_documents_df, with_conflicting_columns

HEX = "3f9a1c07b2e84d56a0c7f1e29b"
RANDOM = "q7Xw2LpT9zRb4KmV8nYc3HdJ"
COPIED = "Zt5Gh8KpW2mQx7RvB4nLc9Ds"
REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def make_documents_with_source_df(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(
            spark, rows, "doc_id bigint, text string, source string"
        ).coalesce(3)
    )


def test_base_spans_match_reference_patterns_in_code_points(spark):
    rng = random.Random(4)
    parts = [
        "token",
        "API_KEY",
        "paſſword",
        "Secret'",
        "=",
        " : ",
        '"',
        "abc",
        HEX[:12],
        "AKIA",
        "Q7W8E9R0",
        "😀",
        "\n",
    ]
    texts = ["".join(rng.choices(parts, k=60)) for _ in range(300)] + [
        None,
        "",
        "é " * 600_000 + HEX,
    ]
    results = find_secrets(
        make_documents_df(spark, enumerate(texts)).withColumn("source", lit(None))
    ).collect()
    expected = {
        doc_id: sorted(
            (match.start(), kind, match.end())
            for kind, (pattern, group, min_length) in REFERENCE_PATTERNS.items()
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        for doc_id, text in enumerate(texts)
    }
    assert {kind for spans in expected.values() for _, kind, _ in spans} == set(
        BASE_KINDS
    )
    assert expected == {
        row.doc_id: [
            (secret.start, secret.kind, secret.end)
            for secret in row.secrets
            if secret.kind in BASE_KINDS
        ]
        for row in results
    }


@pytest.mark.usefixtures("fragmented")
def test_owner_count_distinguishes_copied_examples_from_live_credentials(spark):
    rows = [(i, f"{HEX} and {COPIED}", f"owner{i % 5}") for i in range(100)]
    rows += [(100 + i, f"use {RANDOM} here", "owner1") for i in range(20)]
    rows += [(200, "password = changeme", None)] * 2 + [
        (None, "db://admin:Tr7kq2Zp@host", "owner2")
    ]
    results = find_secrets(make_documents_with_source_df(spark, rows)).collect()
    verdict_counts = Counter(
        tuple(
            (secret.kind, secret.verdict, secret.n_owners, secret.n_repositories)
            for secret in row.secrets
        )
        for row in results
    )
    assert verdict_counts == {
        (("hex", "example", 5, 100),): 100,
        (("random", "live", 1, 20),): 20,
        (("assign", "placeholder", 1, 1),): 2,
        (("url_password", "live", 1, 1),): 1,
    }


def test_redaction_replaces_only_secret_values(spark):
    private_key = f"-----BEGIN RSA PRIVATE KEY-----\n{RANDOM}\n{COPIED}\n-----END RSA PRIVATE KEY-----"
    texts = [
        f'é token = "{HEX}" end',
        "secret: xxxxxxxx",
        "no secret",
        None,
        private_key,
        f"(ghp_{RANDOM})",
    ]
    corpus_df = make_documents_with_source_df(spark, [(1, text, "a") for text in texts])
    redacted_df = redact_secrets(corpus_df, find_secrets(corpus_df))
    assert redacted_df.columns == corpus_df.columns
    assert {row.text for row in redacted_df.collect()} == {
        'é token = "<SECRET>" end',
        "secret: <EXAMPLE>",
        "no secret",
        None,
        "-----BEGIN RSA PRIVATE KEY-----<SECRET>-----END RSA PRIVATE KEY-----",
        "(<SECRET>)",
    }


@pytest.mark.parametrize(
    "value",
    ["0" * 32, "required", "YOUR_KEY_HERE", "abababababab", "my-example-key-42"],
)
def test_placeholders_are_not_classified_as_live(value):
    assert not looks_live(value)


def test_scan_handles_invalid_utf8(spark):
    # The text is corrupted on purpose.
    corpus_df = make_documents_with_source_df(spark, [(1, None, "a")]).withColumn(
        "text", lit(b"\xff " + HEX.encode()).cast("string")
    )
    assert [
        (secret.start, secret.end) for secret in find_secrets(corpus_df).first().secrets
    ] == [(2, 28)]


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(make_documents_with_source_df(spark, [])).collect() == []
