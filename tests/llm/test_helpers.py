"""Tests for word splitting, sequence hashing, rebatching and the salted join for skewed keys."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, greatest, lit, spark_partition_id

from deedlake.llm.arrays import rebatch_by_key
from deedlake.llm.staging import salted_join, stage
from deedlake.llm.words import SequenceHasher, Words
from tests.llm.corpora import split_words


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("aaab\x00é \t\n\x0b\x1c\xa0", max_size=60), max_size=8)
)
def test_words_and_hashes_match_reference_split(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    expected_words = [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert words.strings().to_pylist() == [word.encode() for word in expected_words]
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(expected_words, hashes, strict=True)))
        == len(set(expected_words))
        == len(set(hashes))
    )


def test_sequence_hash_is_position_independent_and_order_sensitive():
    hasher = SequenceHasher(Words.of(pa.array(["a b c x a b c b a c"])).hashes())
    starts = np.array([0, 4, 7])
    first_hash, repeated_hash, reordered_hash = hasher(starts, starts + 3)
    assert first_hash == repeated_hash != reordered_hash


def test_rebatch_never_splits_key_across_batches():
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 2], [2], [2, 3, 4], [4])]
    assert [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")] == [
        [1],
        [2, 2, 2, 3],
        [4, 4],
    ]


@pytest.mark.usefixtures("fragmented")
def test_salted_join_spreads_skewed_key_across_partitions(spark):
    skewed_df = spark.range(3000).withColumn("key", greatest("id", lit(2400)))
    counts_df = stage(skewed_df.groupBy("key").agg(count("*").alias("n_rows")), "keys")
    joined_df = salted_join(skewed_df, counts_df, "key", col("id"))
    partition_sizes = [
        row[1] for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 3000 and max(partition_sizes) < 900
