"""Encode full texts as token ids, using a tokenizer file from the `tokenizers` library."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ledgerspark.llm.arrays import lengths_to_offsets, from_list_array, to_list_array
from ledgerspark.llm.text import as_strings, iter_slices

SLICE_BYTES = 2**21
WORDS_PER_CALL = 2_000
MAX_REMEMBERED_WORDS = 500_000
# Latin-1 letters and common trailing punctuation.
LETTERS_PATTERN = "[A-Za-zÀ-ÖØ-öø-ÿ]+"
PUNCTUATION = "!#$%&*,.:;?"


def load_tokenizer(file: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled, overriding the settings in its file."""
    tokenizer = Tokenizer.from_file(file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def supports_word_encoding(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer has an end-of-word suffix and encodes a sample text as `WordEncoder` expects."""
    text_ids, *word_ids = (
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in ("One,\n two", "one", ",", "two")
    )
    return bool(
        getattr(tokenizer.model, "end_of_word_suffix", None)
    ) and text_ids == list(chain(*word_ids))


class TextEncoder:
    """Encodes each text in a single call. Works with any tokenizer."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for row_slice in iter_slices(texts):
            for text in as_strings(texts[row_slice]):
                yield np.array(
                    self._tokenizer.encode(text, add_special_tokens=False).ids,
                    np.uint32,
                )


class WordEncoder:
    """Encodes each distinct word once and caches its ids. Requires a tokenizer with an end-of-word suffix.

    The tokenizer must also be case-insensitive, discard whitespace, and end a word at the first non-letter.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        suffix = tokenizer.model.end_of_word_suffix
        self._ends_word = np.array([token.endswith(suffix) for token in tokens])
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for row_slice in iter_slices(texts, SLICE_BYTES):
            encoded = _encode_by_word(
                texts[row_slice].cast(pa.string()).fill_null(""), self._encode_spellings
            )
            ids, offsets = from_list_array(encoded)
            yield from (ids[start:stop] for start, stop in pairwise(offsets))

    def _encode_spellings(self, words: pa.Array) -> pa.ListArray:
        """Normalize and encode words so that variants share a cache entry: "Word," becomes "word" and a comma."""
        is_simple = pc.match_substring_regex(
            words, f"^{LETTERS_PATTERN}[{PUNCTUATION}]*$"
        )
        punctuation = pc.ascii_ltrim(
            words, bytes(set(range(256)) - set(PUNCTUATION.encode()))
        )
        normalized = pc.binary_join_element_wise(
            pc.ascii_lower(pc.ascii_rtrim(words, PUNCTUATION)), punctuation, " "
        )
        return _encode_by_word(pc.if_else(is_simple, normalized, words), self._look_up)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        if len(self._words) > MAX_REMEMBERED_WORDS:
            # Frequent words tend to be cached first, so evict the newer half.
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        is_requested = pc.is_in(self._words, words)
        cache_hits = self._words.filter(is_requested)
        cache_misses = words.filter(pc.invert(pc.is_in(words, cache_hits)))
        is_alpha = pc.match_substring_regex(cache_misses, f"^{LETTERS_PATTERN}$")
        alpha = cache_misses.filter(is_alpha)
        other = cache_misses.filter(pc.invert(is_alpha))
        new_ids = [
            *map(self._encode_plain, _batch_words(alpha)),
            *map(self._encode_any, _batch_words(other)),
        ]

        ids = pa.concat_arrays([self._ids.filter(is_requested), *new_ids])
        self._words, self._ids = pa.concat_arrays(
            [self._words, alpha, other]
        ), pa.concat_arrays([self._ids, *new_ids])
        return ids.take(
            pc.index_in(words, pa.concat_arrays([cache_hits, alpha, other]))
        )

    def _encode_plain(self, words: pa.Array) -> pa.ListArray:
        """Encode alphabetic words. Each has exactly one end-of-word token, so costly offset tracking is skipped."""
        (encoding,) = self._tokenizer.encode_batch_fast(
            [" ".join(words.to_numpy(False))], add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.uint32)
        return to_list_array(
            ids, np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)
        )

    def _encode_any(self, words: pa.Array) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            as_strings(words), is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return to_list_array(
            np.array(encoding.ids, np.uint32), lengths_to_offsets(lengths)
        )


def _encode_by_word(
    texts: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Encode each distinct word once, then assemble the token ids of each text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    ids, word_offsets = from_list_array(encode(words.dictionary).take(words.indices))
    return to_list_array(ids, word_offsets[word_lists.offsets.to_numpy()])


def _batch_words(words: pa.Array) -> Iterator[pa.Array]:
    return (
        words[start : start + WORDS_PER_CALL]
        for start in range(0, len(words), WORDS_PER_CALL)
    )
