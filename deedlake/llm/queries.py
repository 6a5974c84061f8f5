"""Predefined queries that run each operator on a directory with `documents`, `labels` and `embeddings` tables.

Results contain counts and digests instead of texts and token ids, so runs are cheap to compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from deedlake.llm import byte_pairs, packing
from deedlake.llm.corpus import in_fold, sanitized_text
from deedlake.llm.embedding_dedup import near_duplicate_vectors
from deedlake.llm.nearest import nearest_vectors
from deedlake.llm.quality import score_quality
from deedlake.llm.secrets import BASE_KINDS, find_secrets
from deedlake.llm.simhash import near_duplicate_groups
from deedlake.llm.substring_dedup import remove_repeated_substrings
from deedlake.llm.suffix_dedup import remove_repeated_passages
from deedlake.llm.toxicity import ToxicityModel, train_toxicity
from deedlake.sources.tables import read_table

TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3

_TOXICITY_FOLD = {"fold": 1, "folds": 3}
_QUALITY_FOLD = {"fold": 0, "folds": 5}


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts by kind and verdict. Uses `source` as the owner."""
    secrets = col("secrets")

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings,
            lambda secret: concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )
        return array_join(spans, ",")

    def count_matching(field: str, value: str) -> Column:
        return (
            size(F.filter(secrets, lambda secret: secret[field] == value))
            .cast("bigint")
            .alias(f"n_{value}")
        )

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_matching("kind", kind) for kind in BASE_KINDS),
        sha2(
            format_spans(
                F.filter(secrets, lambda secret: secret["kind"].isin(BASE_KINDS))
            ),
            256,
        ).alias("base_sha256"),
        format_spans(secrets).alias("spans"),
        *(count_matching("verdict", verdict) for verdict in ("live", "example")),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word windows seen in earlier documents using anchor matching, and report removals per document."""
    return _summarize_removals(
        remove_repeated_substrings(
            read_table(spark, data_dir, "documents"), window_words=50
        )
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50+ words seen in earlier documents using suffix arrays, and report removals per document."""
    return _summarize_removals(
        remove_repeated_passages(read_table(spark, data_dir, "documents"), min_words=50)
    )


def _summarize_removals(deduplicated: DataFrame) -> DataFrame:
    single_spaced = trim(regexp_replace(sanitized_text(), r"[\x20\x09-\x0D]+", " "))
    digest = sha2(single_spaced, 256).alias("kept_sha256")
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest, "removed_spans"
    )


def toxicity_model(documents: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on `documents` using the `toxic` labels in `data_dir`, holding out a third of the ids."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return train_toxicity(documents, labels.where(~in_fold(**_TOXICITY_FOLD)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out of training."""
    documents = read_table(spark, data_dir, "documents")
    scored = documents.select(
        "doc_id", toxicity_model(documents, data_dir).score().alias("score")
    )
    return _predictions(scored, in_fold(**_TOXICITY_FOLD), TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality and flag whether its label was held out of training."""
    labels = read_table(spark, data_dir, "labels").where(~in_fold(**_QUALITY_FOLD))
    scored = score_quality(read_table(spark, data_dir, "documents"), labels)
    return _predictions(scored, in_fold(**_QUALITY_FOLD), QUALITY_THRESHOLD)


def _predictions(scored: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """BPE-encode and decode each document, returning its token count and digests of the ids and decoded bytes."""
    ranks = byte_pairs.read_ranks(
        _tokenizer_file(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    )
    decoded = byte_pairs.decode(
        byte_pairs.encode(read_table(spark, data_dir, "documents"), ranks), ranks
    )
    return decoded.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's sequence id and offset after packing into 4,096-token training sequences."""
    return packing_manifest(read_table(spark, data_dir, "documents"), tokenizer_dir)


def packing_manifest(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and list the chunks, with a checksum instead of their token ids."""
    tokenizer_path = _tokenizer_file(tokenizer_dir, "word_bpe_49k.json")
    chunks = packing.token_pieces(documents, tokenizer_path, end_id=2, window=4096)
    packed = packing.pack(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), window=4096
    )
    return packed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def _tokenizer_file(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate vectors within each label, linking pairs with a cosine similarity of at least 0.93."""
    return near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.93, within="label"
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its connected component at Hamming distance <= 2."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each vector whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(
        embeddings.where(col("vec_id") % 100 == 0), embeddings, count=10
    )
