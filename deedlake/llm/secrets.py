"""Detect credentials and distinguish leaks from examples by their ownership across the corpus.

A key copied from documentation appears under many owners, while a real credential belongs to one. Candidates are
therefore grouped by value hash to count distinct owners and repositories. Raw values never leave the scanning task.

Matches of the three base patterns are always reported with their verdict. The wider patterns are prone to false
positives, so their matches are reported only if they look live and are specific to their owner.
"""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from deedlake.llm.corpus import document_key, map_text_batches, with_document_results
from deedlake.llm.staging import salted_join, stage


@dataclass(frozen=True)
class Detector:
    """A detection rule for one kind of secret. The value is the last capture group, or the whole match if none.

    `hint` is a fast RE2 prefilter that skips most texts. It must match every text that `pattern` matches.
    """

    kind: str
    pattern: str
    hint: str
    min_length: int


BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=]""",
        6,
    ),
    Detector("access", r"AKIA[A-Z0-9]+", r"AKIA", 20),
    Detector("hex", r"[0-9a-f]{24,}", r"[0-9a-f]{24}", 24),
)
WIDER_DETECTORS = (
    Detector(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]+)(?=-----END)",
        r"PRIVATE KEY-----",
        32,
    ),
    Detector(
        "url_password", r"://[^\s/:@]+:([^\s/@]+)(?=@)", r"://[^\s/:@]+:[^\s/@]+@", 6
    ),
    Detector(
        "prefixed",
        r"\b(?:gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_|AIza|eyJ)[\w-]+(?:\.[\w-]{8,})*",
        r"gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_|AIza|eyJ",
        20,
    ),
    Detector(
        "random",
        r"(?<![\w+/-])(?=[\w+/-]{24})(?=[\w+/-]*\d[A-Z])(?=[\w+/-]*[a-z][A-Z])[\w+/-]+=*",
        r"[0-9][A-Z]",
        24,
    ),
)
BASE_KINDS = [detector.kind for detector in BASE_DETECTORS]

# Common placeholder strings used instead of real credentials.
_PLACEHOLDER = re.compile(
    r"example|sample|dummy|placeholder|change_?me|your[_-]|password|x{4}|123456",
    re.IGNORECASE,
)
_CANDIDATE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "precedence": pa.int32(),
        "kind": pa.string(),
        "end": pa.int64(),
        "value_start": pa.int64(),
        "value_hash": pa.binary(),
        "looks_live": pa.bool_(),
    }
)


def find_secrets(
    documents: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    example_owners: int = 3,
    example_repositories: int = 10,
) -> DataFrame:
    """Return each row's `doc_id`, `variant` and `secrets`, with secrets sorted by start offset, then by detector.

    Each secret has a `kind`; the `start`, `value_start` and exclusive `end` of its match, in code points; the
    `n_owners` and `n_repositories` containing its value; and a `verdict`. The verdict is `example` if the value has
    at least `example_owners` owners, or multiple owners and at least `example_repositories` repositories. Otherwise
    it is `live` if the value looks random, and `placeholder` if not. `owner` and `repository` are column names.

    Null or empty texts have no secrets. Null owners count as one owner, and likewise null repositories. Duplicate
    rows are preserved in the output but do not affect counts, and null ids are treated like any other id. Other
    columns are ignored, texts are never truncated, and empty input produces empty output.
    """
    owner_keys = [
        xxhash64(owner).alias("owner"),
        xxhash64(owner, lit("/"), repository).alias("repository"),
    ]
    matches = map_text_batches(
        _find_candidates, from_arrow_type(pa.list_(_CANDIDATE_TYPE)).simpleString()
    )
    scanned = stage(
        documents.select(*document_key(), *owner_keys, matches.alias("candidates")),
        "secret-candidates",
    )
    candidates = scanned.select(
        "doc_id", "variant", "owner", "repository", inline("candidates")
    )
    enriched = salted_join(
        candidates,
        stage(_count_value_owners(candidates), "ownership"),
        "value_hash",
        col("doc_id"),
    )

    n_owners = col("n_owners")
    n_repositories = col("n_repositories")
    is_example = (n_owners >= example_owners) | (
        (n_owners > 1) & (n_repositories >= example_repositories)
    )
    verdict = (
        when(is_example, "example")
        .when(col("looks_live"), "live")
        .otherwise("placeholder")
    )
    classified = enriched.withColumn("verdict", verdict)
    findings = classified.where(
        col("kind").isin(BASE_KINDS) | (col("verdict") == "live")
    )
    secret = struct(
        "start",
        "precedence",
        "kind",
        "end",
        "value_start",
        "n_owners",
        "n_repositories",
        "verdict",
    )
    doc_key = struct("doc_id", "variant").alias("document")
    secrets_by_doc = findings.groupBy(doc_key).agg(
        sort_array(collect_set(secret)).alias("secrets")
    )
    secrets = transform(
        coalesce("secrets", array()), lambda x: x.dropFields("precedence")
    )
    return (
        scanned.select(doc_key)
        .join(secrets_by_doc, "document", "left")
        .select("document.*", secrets.alias("secrets"))
    )


def redact_secrets(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Replace values reported by `find_secrets` with `<SECRET>` if live, or `<EXAMPLE>` otherwise.

    Overlapping values share one marker. All rows and columns are preserved, and texts without secrets are unchanged.
    """

    @arrow_udf("string")
    def redact(texts: pa.Array, secrets: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact_text, texts.to_pylist(), secrets.to_pylist()), pa.string()
        )

    def build_columns(matched: Column) -> dict[str, Column]:
        text = col("text").cast("string")
        return {
            "text": coalesce(
                redact(when(matched.isNotNull(), text), matched["secrets"]), text
            )
        }

    return with_document_results(
        documents,
        stage(findings.where(size("secrets") > 0).distinct(), "secrets"),
        build_columns,
    )


def looks_live(value: str) -> bool:
    """Return whether a value has high entropy, is not a plain word, and contains no common placeholder."""
    frequencies = [count / len(value) for count in Counter(value).values()]
    entropy = -sum(p * math.log2(p) for p in frequencies)
    is_plain_word = value.isalpha() and value[1:].islower()
    return (
        entropy >= min(2.8, 0.8 * math.log2(len(value)))
        and not is_plain_word
        and not _PLACEHOLDER.search(value)
    )


def _count_value_owners(candidates: DataFrame) -> DataFrame:
    """Count owners, repositories and rows per value hash in three stages, each pre-aggregated before its shuffle."""
    n_rows = F.sum("n_rows").alias("n_rows")
    by_repository = candidates.groupBy("value_hash", "owner", "repository").agg(
        F.count("*").alias("n_rows")
    )
    by_owner = by_repository.groupBy("value_hash", "owner").agg(
        F.count("*").alias("n_repositories"), n_rows
    )
    n_repositories = F.sum("n_repositories").alias("n_repositories")
    return by_owner.groupBy("value_hash").agg(
        F.count("*").alias("n_owners"), n_repositories, n_rows
    )


def _find_candidates(texts: pa.Array) -> pa.Array:
    detectors = BASE_DETECTORS + WIDER_DETECTORS
    rows_to_scan = pc.indices_nonzero(
        pc.match_substring_regex(texts, "|".join(d.hint for d in detectors))
    )
    texts_to_scan = texts.take(rows_to_scan)
    hint_masks = zip(
        *(
            pc.match_substring_regex(texts_to_scan, d.hint).to_pylist()
            for d in detectors
        ),
        strict=True
    )
    candidates = [[] for _ in range(len(texts))]
    for row, text, hint_mask in zip(
        rows_to_scan.to_pylist(), texts_to_scan.to_pylist(), hint_masks, strict=True
    ):
        candidates[row] = list(
            _scan(text, [(i, d) for i, d in enumerate(detectors) if hint_mask[i]])
        )
    return pa.array(candidates, pa.list_(_CANDIDATE_TYPE))


def _scan(text: str, detectors: list[tuple[int, Detector]]) -> Iterator[tuple]:
    """Yield all base detector matches, plus wider detector matches that do not overlap a previously matched value."""
    covered = bytearray(len(text))
    for precedence, detector in detectors:
        for match in re.finditer(detector.pattern, text, re.ASCII):
            value_start, end = match.span(match.lastindex or 0)
            overlaps = covered.find(1, value_start, end) >= 0
            if end - value_start >= detector.min_length and (
                detector.kind in BASE_KINDS or not overlaps
            ):
                value = text[value_start:end]
                covered[value_start:end] = b"\1" * len(value)
                value_hash = hashlib.blake2b(value.encode(), digest_size=16).digest()
                yield match.start(), precedence, detector.kind, end, value_start, value_hash, looks_live(
                    value
                )


def _redact_text(text: str | None, secrets: list[dict] | None) -> str | None:
    if text is None:
        return None
    parts, cursor = [], 0
    for secret in sorted(
        secrets, key=lambda x: (x["value_start"], x["verdict"] != "live")
    ):
        if secret["value_start"] >= cursor:
            parts += [
                text[cursor : secret["value_start"]],
                "<SECRET>" if secret["verdict"] == "live" else "<EXAMPLE>",
            ]
        cursor = max(cursor, secret["end"])
    return "".join([*parts, text[cursor:]])
