"""Small test corpora. All texts, labels and credentials in these tests are synthetic."""

import os
import random
import re
from collections.abc import Iterable
from pathlib import Path

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from deedlake.sources.tables import create_local_dataframe

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "variant",
        "_found",
        "_salt",
        "n_rows",
        "position",
        "start",
        "group",
        "size",
        "rank",
        "score",
        "ids",
        "node",
    ),
    *(
        "fingerprint",
        "secrets",
        "owner",
        "statistics",
        "n_words",
        "others",
        "cell",
        "kept",
        "odd.name",
    ),
)

_SYLLABLES = ("ba", "ke", "li", "mo", "nu", "ré", "sa", "to", "vü", "zi", "an", "or")


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a (doc_id, text) DataFrame of up to three partitions, with extra columns to expose name collisions."""
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "doc_id bigint, text string").coalesce(3)
    )


def embeddings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a (vec_id, embedding, label) DataFrame, with partitions and extra columns as in `make_documents_df`."""
    vectors = create_local_dataframe(
        spark, rows, "vec_id bigint, embedding array<float>, label int"
    )
    return with_conflicting_columns(vectors.coalesce(3))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column holding the literal `extra` for each conflicting column name."""
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def generate_words(rng: random.Random, count: int) -> list[str]:
    """Generate `count` random words of one to four syllables."""
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(rng: random.Random, count: int) -> str:
    """Generate a text of `count` random words."""
    return " ".join(generate_words(rng, count))


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_simhash(text: str | None) -> int:
    """Compute the unsigned SimHash of 3-word shingles by majority vote on each bit."""
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    edges = list(edges)
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            if labels[src] != labels[dst]:
                labels[src] = labels[dst] = min(labels[src], labels[dst])
                changed = True
    return labels


def get_tokenizer_path(name: str) -> str:
    """Return the path of a public tokenizer's vocabulary file."""
    return str(Path(os.environ["TOKENIZER_DIR"], name))
