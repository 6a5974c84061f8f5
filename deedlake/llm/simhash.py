"""Near-duplicate document detection with SimHash, using deletion-variant signatures as join keys.

If two 64-bit fingerprints are within Hamming distance `d`, one of `d // 2 + 1` segments differs in at most one bit.
Each segment is therefore indexed once per bit, with that bit as a wildcard. An equi-join on these signatures finds
every near-duplicate pair and verifies its distance in the same step. For an even `d` the last segment needs no
wildcards: if all others differ in two bits, it must match exactly.

Fingerprints are deduplicated before the join. Oversized buckets are repeatedly split on different segments until
they are small enough to join, which bounds the bucket size without missing any pairs.
"""

from functools import partial, reduce
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    inline,
    lit,
    struct,
    xxhash64,
)

from deedlake.llm.arrays import list_array
from deedlake.llm.corpus import document_key, select_documents, map_text_batches
from deedlake.llm.staging import salted_join, stage
from deedlake.llm.words import Words
from deedlake.operators.components import connected_components

_SEED = 42
_BITS_OF_BYTES = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def simhash(shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of `text` as a bigint.

    Text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in over half of the shingles'
    XXH64 hashes, including duplicates. Text shorter than `shingle_words` is one shingle; null or blank text gives zero.
    """
    return map_text_batches(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket: int = 256,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance `max_distance`.

    Returns each row's `doc_id`, `variant`, `fingerprint`, `group` (the group's smallest fingerprint) and
    `component_id` (its smallest `doc_id`). `max_bucket` is the bucket split threshold and does not affect results.

    Null and blank texts have fingerprint zero and are grouped normally. Duplicate rows are preserved. Rows with a
    null id are also grouped, and `component_id` is null only if every id in the group is null. Other columns are
    ignored, texts are never truncated, and empty input produces empty output.
    """
    if shingle_words < 1 or max_bucket < 2 or not 0 <= max_distance < 32:
        raise ValueError(
            "Needs shingle_words >= 1, max_bucket >= 2 and 0 <= max_distance < 32."
        )
    hashed = stage(
        documents.select(*document_key(), simhash(shingle_words).alias("fingerprint")),
        "fingerprints",
    )
    fingerprints = hashed.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("n_rows")
    )
    fingerprints = stage(fingerprints, "distinct-fingerprints")

    components = connected_components(
        close_pairs(fingerprints.select("fingerprint"), max_distance, max_bucket)
    )
    grouped = fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    grouped = stage(
        grouped.withColumn("group", coalesce("component", "fingerprint")),
        "fingerprint-groups",
    )
    canonical_ids = grouped.groupBy("group").agg(
        F.min("first_id").alias("component_id"), F.count("*").alias("n_rows")
    )
    members = grouped.select("fingerprint", "group", col("n_rows").alias("n_copies"))
    members = salted_join(
        members, stage(canonical_ids, "group-leaders"), "group", col("fingerprint")
    )
    members = members.select(
        "fingerprint", "group", "component_id", col("n_copies").alias("n_rows")
    )

    result = salted_join(
        hashed, stage(members, "fingerprint-components"), "fingerprint", col("doc_id")
    )
    return result.select("doc_id", "variant", "fingerprint", "group", "component_id")


def drop_simhash_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, with the smallest id, per group from `near_duplicate_groups`. Preserves all columns."""
    groups = near_duplicate_groups(documents, shingle_words, max_distance)
    canonical = groups.where(col("doc_id").eqNullSafe(col("component_id")))
    return select_documents(
        documents,
        canonical.groupBy("group", "doc_id").agg(F.min("variant").alias("variant")),
    )


def close_pairs(
    fingerprints: DataFrame, max_distance: int, max_bucket: int
) -> DataFrame:
    """Find all pairs `(a, b)` of distinct fingerprints within Hamming distance `max_distance`. Pairs may repeat."""
    empty_mask = lit(0).cast("bigint")
    pending = fingerprints.select(
        "fingerprint", empty_mask.alias("equal"), empty_mask.alias("unequal")
    )
    pairs = []
    for level in count():
        signatures = _compute_signatures(pending, max_distance, level)
        bucket_sizes = signatures.groupBy("signature").agg(F.count("*").alias("n_rows"))
        bucket_sizes = stage(bucket_sizes.where(col("n_rows") > 1), "signature-counts")
        candidates = stage(
            salted_join(signatures, bucket_sizes, "signature", col("fingerprint")),
            "shared-signatures",
        )
        pairs.append(
            _join_and_verify(
                candidates.where(col("n_rows") <= max_bucket), max_distance
            )
        )
        pending = candidates.where(col("n_rows") > max_bucket)
        if pending.isEmpty():
            return reduce(DataFrame.union, pairs)


def variant_masks(max_distance: int, level: int) -> list[tuple[int, int]]:
    """Return each variant's `(equal, unequal)` bitmasks: the bits that must match and the wildcard that must differ.

    Pairs that agree on a whole segment match all its variants, so only the first variant emits them. Each level
    uses a different permutation to split the 64 bits into segments.
    """
    bits = np.random.default_rng(level).permutation(64) if level else np.arange(64)
    segments = np.array_split(np.int64(1) << bits, max_distance // 2 + 1)
    exact_masks = [(int(segments.pop().sum()), 0)] if max_distance % 2 == 0 else []
    return exact_masks + [
        (int(segment.sum() ^ wildcard), int(wildcard) if i else 0)
        for segment in segments
        for i, wildcard in enumerate(segment)
    ]


def _compute_signatures(df: DataFrame, max_distance: int, level: int) -> DataFrame:
    """Combine each row's masks with every variant, drop unsatisfiable combinations, and hash the masked fingerprint."""
    variants = [
        struct(
            lit(equal).cast("bigint").alias("also_equal"),
            lit(unequal).cast("bigint").alias("also_unequal"),
        )
        for equal, unequal in variant_masks(max_distance, level)
    ]
    equal, unequal = col("equal"), col("unequal")
    exploded = df.select(
        "fingerprint", "equal", "unequal", inline(array(*variants))
    ).select(
        "fingerprint",
        equal.bitwiseOR(col("also_equal")).alias("equal"),
        unequal.bitwiseOR(col("also_unequal")).alias("unequal"),
    )
    feasible = exploded.where(
        (equal.bitwiseAND(unequal) == 0) & (bit_count(unequal) <= max_distance)
    )
    signatures = feasible.withColumn(
        "signature", xxhash64(equal, unequal, col("fingerprint").bitwiseAND(equal))
    )
    return signatures.distinct() if level else signatures


def _join_and_verify(signatures: DataFrame, max_distance: int) -> DataFrame:
    left = signatures.select("signature", "unequal", col("fingerprint").alias("a"))
    right = signatures.select("signature", col("fingerprint").alias("b"))
    diff_bits = col("a").bitwiseXOR(col("b"))
    unequal = col("unequal")
    is_match = (bit_count(diff_bits) <= max_distance) & (
        diff_bits.bitwiseAND(unequal) == unequal
    )
    return (
        left.join(right, "signature")
        .where((col("a") < col("b")) & is_match)
        .select("a", "b")
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words.of(pc.ascii_lower(texts))
    shingles, row_idx = _build_shingles(words, shingle_words)
    digests = map(
        xxhash.xxh64_intdigest, shingles.to_numpy(zero_copy_only=False), repeat(_SEED)
    )
    hash_bytes = (
        np.fromiter(digests, "<u8", len(shingles)).view(np.uint8).reshape(-1, 8)
    )
    bin_offsets = row_idx * 256
    byte_histograms = [
        np.bincount(bin_offsets + values, minlength=256 * len(texts))
        for values in hash_bytes.T
    ]
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BITS_OF_BYTES for histogram in byte_histograms]
    )
    is_set = 2 * bit_counts > np.bincount(row_idx, minlength=len(texts))[:, None]
    return pa.array(np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel())


def _build_shingles(words: Words, length: int) -> tuple[pa.Array, np.ndarray]:
    """Return the space-joined shingles of all texts and each shingle's source row index."""
    strings = words.strings()
    starts = words.sequence_starts(length)
    n_windows = max(len(words) - length + 1, 0)
    windows = pc.binary_join_element_wise(
        *(strings[shift : shift + n_windows] for shift in range(length)), b" "
    )
    short_rows = np.flatnonzero((words.counts > 0) & (words.counts < length))
    short_texts = pc.binary_join(
        list_array(words.counts, strings).take(short_rows), b" "
    )
    return pa.concat_arrays([windows.take(starts), short_texts]), np.concatenate(
        [words.owners()[starts], short_rows]
    )
