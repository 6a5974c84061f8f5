"""Batch tokenisation for tokenizers that discard whitespace, encoding each distinct word only once."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from deedlake.llm.arrays import (
    dictionary_encode,
    list_array,
    list_lengths,
    offsets_of,
    text_slices,
)
from deedlake.llm.words import Words

_WORDS_PER_CALL = 256
_PROBE_TEXT = "Two  lines,\nwith\tit's 12 words?! Déjà vu. "


class WordTokenizer:
    """Wraps a `tokenizers` tokenizer, producing the same IDs as encoding whole texts without special tokens."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._ends_word = np.zeros(self._tokenizer.get_vocab_size(), bool)
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            vocabulary = self._tokenizer.get_vocab()
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True
        [(_, ids, _)] = self.encode(pa.array([_PROBE_TEXT]))
        if (
            ids.tolist()
            != self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        ):
            raise ValueError(
                "This tokenizer's tokens reach across white space or stops, so words depend on context."
            )

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield the row slice, flattened token IDs and per-text end offsets for each batch of texts."""
        slices = list(text_slices(texts))
        word_batches = (Words.of(texts[row_slice]) for row_slice in slices)
        strings, bounds = zip(
            *((words.strings(), words.bounds) for words in word_batches), strict=True
        )
        words = dictionary_encode(strings)
        del strings
        ids_by_word = self._of_words(words.dictionary.view(pa.string()))
        word_offset = 0
        for row_slice, text_bounds in zip(slices, bounds, strict=True):
            ids = ids_by_word.take(
                words.indices[word_offset : word_offset + text_bounds[-1]]
            )
            yield row_slice, ids.flatten().to_numpy(), ids.offsets.to_numpy()[
                text_bounds[1:]
            ]
            word_offset += text_bounds[-1]

    def _of_words(self, words: pa.Array) -> pa.ListArray:
        """Encode each word. Splitting off trailing punctuation leaves fewer distinct parts, mostly alphabetic."""
        parts = pc.split_pattern(
            pc.replace_substring_regex(
                words, r"([A-Za-zà-öø-ÿ])([.,;:!?]+)$", r"\1 \2"
            ),
            " ",
        )
        encoded_parts = dictionary_encode([parts.flatten()])
        alpha_first_order = pc.sort_indices(
            pc.invert(pc.utf8_is_alpha(encoded_parts.dictionary))
        ).to_numpy()
        ordered = encoded_parts.dictionary.take(alpha_first_order)
        batches = (
            ordered[start : start + _WORDS_PER_CALL]
            for start in range(0, len(ordered) + 1, _WORDS_PER_CALL)
        )
        counts, ids = map(
            np.concatenate, zip(*map(self._of_parts, batches), strict=True)
        )
        ids_by_part = list_array(counts, ids).take(
            np.argsort(alpha_first_order)[encoded_parts.indices.to_numpy()]
        )
        return pa.ListArray.from_arrays(
            ids_by_part.offsets.take(offsets_of(list_lengths(parts))),
            ids_by_part.values,
        )

    def _of_parts(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count of each part and the flattened token IDs.

        Encoding the parts as one string is twice as fast, but requires exactly one end-of-word token per word.
        """
        strings = parts.to_pylist()
        if "".join(strings).isalpha():
            [encoding] = self._tokenizer.encode_batch_fast(
                [" ".join(strings)], add_special_tokens=False
            )
            ids = np.array(encoding.ids, "<u4")
            if len(word_ends := np.flatnonzero(self._ends_word[ids])) == len(strings):
                return np.diff(word_ends, prepend=-1), ids
        encoding = self._tokenizer.encode(
            strings, is_pretokenized=True, add_special_tokens=False
        )
        return np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(strings)
        ), np.array(encoding.ids, "<u4")
