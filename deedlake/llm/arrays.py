"""Small NumPy and Arrow helpers for the work inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are handled in slices of about this size, which keeps a task's temporary arrays small.
SLICE_BYTES = 2**20


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers one to one into unsigned 64-bit hashes, with the finaliser of SplitMix64."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def offsets_of(counts: np.ndarray) -> np.ndarray:
    """Where each of several consecutive groups begins, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def group_indices(counts: np.ndarray) -> np.ndarray:
    """For each item of several consecutive groups, the number of its group."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """The runs `start, start + 1, ...` of the given lengths, one after the other."""
    offsets = offsets_of(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first, or differs from the one before it in any column."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.logical_or.reduce([values[1:] != values[:-1] for values in columns])
    return starts


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Whether each of `size` positions lies in one of the half-open ranges."""
    depth = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(depth[:size]) > 0


def list_array(counts: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Cut `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(pa.array(offsets_of(counts), pa.int32()), values)


def list_lengths(lists: pa.Array) -> np.ndarray:
    """The length of each list; 0 for a null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def as_matrix(lists: pa.Array) -> np.ndarray:
    """One or more equally long lists of numbers as the rows of a matrix."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """The bytes between each two consecutive offsets, without a copy."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries end to end, and their offsets. A null counts as empty."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def dictionary_encode(parts: Iterable[pa.Array]) -> pa.DictionaryArray:
    """The values of one or more arrays end to end, as indices into their distinct values."""
    encoded = pa.chunked_array(list(parts)).dictionary_encode().combine_chunks()
    # Arrow's allocator would otherwise sit on the hash table's memory while NumPy asks the system for more.
    pa.default_memory_pool().release_unused()
    return encoded


def slice_by_size(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Cut consecutive items into slices of at most `budget` in all. A larger item is a slice of its own."""
    offsets, start = offsets_of(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, budget: int = SLICE_BYTES) -> Iterator[slice]:
    """Slices of whole texts, of about `budget` bytes each."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), budget)


def text_batches(
    batches: Iterable[pa.RecordBatch], budget: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows, in batches whose `text` column holds about `budget` bytes."""
    for batch in batches:
        for rows in text_slices(batch["text"], budget):
            yield batch[rows]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by an integer key so that no key is cut. The caller bounds the rows of a key."""
    held = None
    for batch in batches:
        held = batch if held is None else pa.concat_batches([held, batch])
        keys = held[key].to_numpy()
        if complete := int(np.searchsorted(keys, keys[-1])):
            yield held[:complete]
            held = held[complete:]
    if held is not None:
        yield held
