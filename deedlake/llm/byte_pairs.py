"""Byte-level BPE over a corpus, with every distinct word encoded once.

1. Texts are split into words (pre-tokens), one block of documents at a time. Each block is dictionary-encoded: it
   stores its distinct words and a `layout` giving the word index (`slot`) at each position. This pre-aggregation
   limits even the most frequent word to one shuffled row per block.
2. Each block's words are exploded with their block and slot, then shuffled by word. Each distinct word in the
   corpus is encoded once, and its token ids are joined to all its occurrences.
3. The token ids are cogrouped with their blocks, which are bucketed to avoid a shuffle, and restored to text order.

Decoding uses a lookup table from token id to bytes. The table is only as large as the vocabulary, so it is sent to
the tasks and indexed in the JVM, and the ids need no shuffle.
"""

import base64
from collections.abc import Iterator, Mapping
from functools import cache, partial

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    get,
    lit,
    posexplode,
    split,
    transform,
    unhex,
)

from deedlake.llm.arrays import (
    binary_array,
    bytes_and_offsets,
    dictionary_encode,
    list_array,
    list_lengths,
    offsets_of,
    slice_by_size,
    text_batches,
    text_slices,
)
from deedlake.llm.corpus import select_keyed_texts
from deedlake.llm.staging import stage, stage_bucketed

# The pre-tokenisation pattern expected by GPT-2-style byte-level rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ITEMS_PER_BATCH = 2**18
_STRINGS_PER_BATCH = 2**14
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_NO_TOKEN = "??"


def read_ranks(path: str) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a `.tiktoken` file. Only the machine that submits the job needs the file."""
    with open(path, "rb") as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in filter(None, map(bytes.split, lines))
        }


def encode(
    documents: DataFrame, ranks: Mapping[bytes, int], block_bytes: int = 2**25
) -> DataFrame:
    """Return each row's `doc_id` and the token `ids` of its full text, without special tokens.

    `block_bytes` limits the text a task holds in memory, unless one document is larger; it does not affect results.
    Null or empty text yields an empty id list. Duplicate rows, duplicate ids and null ids each keep their own row.
    Other columns are ignored, and empty input gives empty output.
    """
    texts = select_keyed_texts(documents).drop("variant")
    block_schema = "block bigint, words array<string>, doc_ids array<bigint>, n_words array<bigint>, layout binary"
    pretokenize = partial(
        _pretokenize_blocks, block_bytes=block_bytes, pattern=_word_pattern()
    )
    blocks = stage_bucketed(
        texts.mapInArrow(pretokenize, block_schema), "block", "blocks"
    )

    block_words = blocks.select("block", posexplode("words").alias("slot", "word"))
    by_word = block_words.repartition("word").sortWithinPartitions("word")
    encoded = by_word.mapInArrow(
        partial(_encode_sorted_words, ranks=ranks), "block bigint, slot int, ids binary"
    )
    cogrouped = (
        blocks.drop("words")
        .groupBy("block")
        .cogroup(stage(encoded, "encoded-words").groupBy("block"))
    )
    return cogrouped.applyInArrow(_reassemble, "doc_id bigint, ids array<int>")


def decode(encoded: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Add or replace `decoded`, the bytes of `ids`. It is null if `ids` is null or contains a null or unknown id.

    An empty id list decodes to empty bytes. All rows, including duplicates, and all other columns are preserved.
    """
    hex_by_rank = {rank: token.hex() for token, rank in ranks.items()}
    # Spark constant-folds this into one array, indexed by token id. Any non-hex entry makes the result null.
    lookup = split(
        lit(
            " ".join(
                hex_by_rank.get(rank, _NO_TOKEN) for rank in range(max(hex_by_rank) + 1)
            )
        ),
        " ",
    )
    tokens = transform("ids", lambda token_id: get(lookup, token_id))
    return encoded.withColumn("decoded", unhex(array_join(tokens, "", _NO_TOKEN)))


@cache
def _word_pattern() -> str:
    """Adapt `SPLIT_PATTERN` to tiktoken's letter and number classes, as `regex` uses a different Unicode version."""
    characters = (
        np.r_[:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
    )
    byte_ranks = {bytes([value]): value for value in range(256)}
    pattern = SPLIT_PATTERN
    for category in (r"\p{L}", r"\p{N}"):
        matcher = tiktoken.Encoding(
            category, pat_str=category, mergeable_ranks=byte_ranks, special_tokens={}
        )
        matches = bytes(matcher.encode_ordinary(characters)).decode(), "".join(
            regex.findall(f"{category}+", characters)
        )
        mismatches = np.setxor1d(
            *(np.frombuffer(text.encode("utf-32-le"), "<u4") for text in matches)
        )
        if len(mismatches):
            runs = np.split(mismatches, np.flatnonzero(np.diff(mismatches) > 1) + 1)
            char_ranges = "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)
            pattern = pattern.replace(
                category, rf"[{category}~~[\P{{ASCII}}&&[{char_ranges}]]]"
            )
    return f"(?V1){pattern}"


def _pretokenize_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int, pattern: str
) -> Iterator[pa.RecordBatch]:
    for block_index, batch in enumerate(text_batches(batches, block_bytes)):
        words, word_counts, layout = _pretokenize(batch["text"], pattern)
        pa.default_memory_pool().release_unused()
        yield pa.record_batch(
            {
                "block": [TaskContext.get().partitionId() << 32 | block_index],
                "words": list_array([len(words)], words),
                "doc_ids": list_array([len(batch)], batch["doc_id"]),
                "n_words": list_array([len(batch)], word_counts),
                "layout": [layout],
            }
        )


def _pretokenize(texts: pa.Array, pattern: str) -> tuple[pa.Array, np.ndarray, bytes]:
    """Return the distinct words, the word count of each text, and the layout (the word index at each position).

    Sorting words by frequency and splitting indices into byte planes compresses the layout to about 1.5 bytes per word.
    """
    chunks, phrase_counts = zip(
        *(_split_phrases(texts[row_slice]) for row_slice in text_slices(texts)),
        strict=True,
    )
    phrases = dictionary_encode(chunks)
    del chunks
    words, slots_by_phrase = _words_by_frequency(phrases, pattern)
    planes, counts, start = [], [], 0
    for offsets in map(offsets_of, phrase_counts):
        slots = slots_by_phrase.take(phrases.indices[start : start + offsets[-1]])
        planes.append(slots.flatten().to_numpy().view(np.uint8).reshape(-1, 4).T.copy())
        counts.append(np.diff(slots.offsets.to_numpy()[offsets]))
        start += offsets[-1]
    return (
        words,
        np.concatenate(counts, dtype=np.int64),
        pa.compress(np.hstack(planes).ravel(), "zstd", asbytes=True),
    )


def _words_by_frequency(
    phrases: pa.DictionaryArray, pattern: str
) -> tuple[pa.Array, pa.ListArray]:
    """Return the distinct words by descending frequency, and each distinct phrase as indices into that list."""
    find_words = regex.compile(pattern).findall
    distinct = phrases.dictionary
    chunks = [
        pa.array(
            map(find_words, distinct[start : start + _STRINGS_PER_BATCH].to_pylist()),
            pa.list_(pa.string()),
        )
        for start in range(0, len(distinct) + 1, _STRINGS_PER_BATCH)
    ]
    words = dictionary_encode(chunk.flatten() for chunk in chunks)
    lengths = np.concatenate([*map(list_lengths, chunks)])
    phrase_counts = np.zeros(len(distinct), np.int64)
    np.add.at(phrase_counts, phrases.indices.to_numpy(), 1)
    order = np.argsort(
        -np.bincount(words.indices.to_numpy(), np.repeat(phrase_counts, lengths)),
        kind="stable",
    )
    return words.dictionary.take(order), list_array(
        lengths, np.argsort(order).astype("<u4")[words.indices.to_numpy()]
    )


def _split_phrases(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space adjacent to a visible ASCII character, and count the phrases per text.

    These positions are word boundaries in any text, so the pattern only needs to run on distinct phrases.
    """
    data, offsets = bytes_and_offsets(texts)
    is_space = data == ord(" ")
    is_visible = (data > ord(" ")) & (data <= ord("~"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = is_space[:-1] & is_visible[1:]
    is_boundary[1:-1] |= is_space[1:] & is_visible[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries).view(pa.string()), np.diff(
        np.searchsorted(boundaries, offsets)
    )


def _encode_sorted_words(
    batches: Iterator[pa.RecordBatch], ranks: Mapping[bytes, int]
) -> Iterator[pa.RecordBatch]:
    encoder = tiktoken.Encoding(
        "one word", pat_str=r"(?s).+", mergeable_ranks=dict(ranks), special_tokens={}
    )
    last_word_cache = {}
    for batch in batches:
        words = batch["word"].dictionary_encode()
        distinct = words.dictionary.to_pylist()
        ids = [
            last_word_cache.get(word) or encoder.encode_ordinary(word)
            for word in distinct
        ]
        last_word_cache = {distinct[-1]: ids[-1]}
        id_lists = pa.array(ids, _TOKEN_IDS_TYPE)
        packed = binary_array(
            id_lists.flatten().to_numpy(), 4 * id_lists.offsets.to_numpy()
        )
        yield batch.drop_columns("word").append_column(
            "ids", packed.take(words.indices)
        )


def _reassemble(block: pa.Table, words: pa.Table) -> pa.Table:
    pa.default_memory_pool().release_unused()
    data, offsets = bytes_and_offsets(words.sort_by("slot")["ids"].combine_chunks())
    ids_by_slot = list_array(np.diff(offsets) // 4, data.view(np.int32))
    counts = block["n_words"][0].values.to_numpy()
    doc_offsets = offsets_of(counts)
    planes = np.frombuffer(
        pa.decompress(block["layout"][0].as_buffer(), 4 * doc_offsets[-1], "zstd"),
        np.uint8,
    )
    ids = []
    for row_slice in slice_by_size(counts, _ITEMS_PER_BATCH):
        slots = (
            planes.reshape(4, -1)[
                :, doc_offsets[row_slice.start] : doc_offsets[row_slice.stop]
            ]
            .T.flatten()
            .view("<u4")
        )
        id_lists = ids_by_slot.take(slots)
        ids.append(
            pa.ListArray.from_arrays(
                id_lists.offsets.take(offsets_of(counts[row_slice])), id_lists.values
            )
        )
    return pa.table(
        {
            "doc_id": block["doc_ids"][0].values,
            "ids": pa.chunked_array(ids, _TOKEN_IDS_TYPE),
        }
    )
