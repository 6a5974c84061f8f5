"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Results are checkpointed as Parquet in the shared directory,
so losing an executor never triggers recomputation of an earlier stage. All stages except the last preserve their
input columns and keep `n_chars`, if present, in sync with the text.

Edge cases are handled by each stage's underlying operator. Null text is treated as empty, other columns pass
through regardless of their names or values, and empty input produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from deedlake.functions.logic import quoted
from deedlake.llm.corpus import sanitized_text
from deedlake.llm.queries import TOXICITY_THRESHOLD, packing_manifest, toxicity_model
from deedlake.llm.secrets import find_secrets, redact_secrets
from deedlake.llm.simhash import drop_simhash_duplicates
from deedlake.llm.staging import stage
from deedlake.llm.substring_dedup import remove_repeated_substrings
from deedlake.operators.phases import filter_without_pushdown
from deedlake.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the labels in `sf_dir`. No-op without labels."""
    return docs.where(toxicity_model(docs, sf_dir).score() < TOXICITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per SimHash near-duplicate group. Also deduplicates identical rows and blank texts."""
    return drop_simhash_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word windows that appear in an earlier document, and drop documents that lose all their words."""

    def deduplicate_substrings(df: DataFrame) -> DataFrame:
        # Pack the other columns into a struct so the operator's output columns cannot overwrite them.
        passthrough = struct(*map(quoted, df.drop("text").columns)).alias("others")
        deduplicated = remove_repeated_substrings(
            df.select("doc_id", "text", passthrough), window_words=50
        )
        filtered = filter_without_pushdown(
            deduplicated, (col("n_removed") == 0) | (col("n_removed") < col("n_words"))
        )
        return filtered.select("others.*", "text").select(*map(quoted, df.columns))

    return _transform_text(docs, deduplicate_substrings)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials with a marker showing whether they appear live. Uses `source` as the owner; drops no rows."""
    return _transform_text(
        docs, lambda df: redact_secrets(df, find_secrets(df, owner="source"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 4,096 tokens and return the packing manifest."""
    return packing_manifest(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packing manifest."""
    docs = read_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs


def _transform_text(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a text transformation and adjust `n_chars`, if present, by the change in text length."""
    if "n_chars" not in docs.columns:
        return transform(docs)
    n_chars = col("n_chars")
    length = F.length(sanitized_text())
    return transform(docs.withColumn("n_chars", n_chars - length)).withColumn(
        "n_chars", n_chars + length
    )
