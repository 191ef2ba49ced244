"""Batch text encoding with a word-level cache to minimize tokenizer work."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from changeflow.llm.support.arrays import to_list_array

ID_TYPE = np.dtype("<u4")

_MAX_CACHED_WORDS = 1_000_000
_WORDS_PER_CALL = 256
_SEPARATOR = "^"
# Latin letters with optional closing punctuation. The lowercased letters and the punctuation are encoded separately.
_PLAIN_WORD_PATTERN = r'^[A-Za-zÀ-ÖØ-öø-ÿ]+[!"),.:;?]*$'
_LETTERS_ONLY_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_CLOSING_PUNCTUATION = '!"),.:;?'
_PROBE_TEXT = " It's 12 Words,\tÉTÉ!) or\nso:\r\n\x0bsplit\x0cin  every \u0301way . "


class BatchEncoder:
    """Encode texts to exactly the tokenizer's ids, without special tokens, as little-endian 32-bit integers.

    A probe text detects whether the tokenizer ignores case and whitespace. If so, a text's ids are the
    concatenation of its words' ids, so each distinct word is encoded once and cached. Otherwise, each
    text is encoded whole.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())
        self._separator = self._encode(_SEPARATOR)
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self._goes_by_words = self._by_words(pa.array([_PROBE_TEXT])).equals(
            self._one_by_one([_PROBE_TEXT])
        )

    def __call__(self, texts: pa.Array) -> pa.BinaryArray:
        """Return the token ids of each text. Null texts are treated as empty."""
        texts = texts.cast(pa.string()).fill_null("")
        return (
            self._by_words(texts)
            if self._goes_by_words
            else self._one_by_one(_decode_utf8(texts))
        )

    def _by_words(self, texts: pa.Array) -> pa.BinaryArray:
        word_lists = pc.ascii_split_whitespace(texts)
        word_counts = word_lists.value_lengths().to_numpy()
        words = word_lists.flatten().dictionary_encode()
        distinct_words = words.dictionary
        is_plain = pc.match_substring_regex(distinct_words, _PLAIN_WORD_PATTERN)
        stems = pc.if_else(
            is_plain,
            pc.ascii_lower(pc.ascii_rtrim(distinct_words, _CLOSING_PUNCTUATION)),
            distinct_words,
        )
        punctuation = pc.if_else(
            is_plain,
            pc.replace_substring_regex(
                distinct_words, f"^[^{_CLOSING_PUNCTUATION}]+", ""
            ),
            "",
        )
        parts = pa.concat_arrays([stems, punctuation]).dictionary_encode()
        ids = self._look_up(parts.dictionary).take(parts.indices)
        ids = pc.binary_join_element_wise(
            ids[: len(distinct_words)], ids[len(distinct_words) :], b""
        )
        return pc.binary_join(to_list_array(word_counts, ids.take(words.indices)), b"")

    def _look_up(self, words: pa.Array) -> pa.BinaryArray:
        """Return the token ids of distinct words, encoding any cache misses.

        The cache keeps the earliest words and never evicts, since frequent words appear early.
        """
        cache_indices = pc.index_in(words, self._words)
        is_new = cache_indices.is_null()
        new_words = words.filter(is_new)
        can_use_word_ends = (
            pc.match_substring_regex(new_words, _LETTERS_ONLY_PATTERN).to_numpy(
                zero_copy_only=False
            )
            & self._ends_word.any()
        )
        order = np.argsort(can_use_word_ends, kind="stable")
        encoded = [self._ids]
        new_words = new_words.take(order)
        for start in range(0, len(new_words), _WORDS_PER_CALL):
            encode = (
                self._by_word_ends
                if can_use_word_ends[order[start]]
                else self._by_separators
            )
            encoded.append(
                encode(_decode_utf8(new_words[start : start + _WORDS_PER_CALL]))
            )
        ids = pa.concat_arrays(encoded)
        positions = pc.replace_with_mask(
            cache_indices, is_new, (len(self._ids) + np.argsort(order)).astype(np.int32)
        )
        self._words, self._ids = (
            pa.concat_arrays([self._words, new_words])[:_MAX_CACHED_WORDS],
            ids[:_MAX_CACHED_WORDS],
        )
        return ids.take(positions)

    def _by_word_ends(self, words: list[str]) -> pa.BinaryArray:
        """Encode letter-only words in one call and split the ids after each end-of-word token.

        Falls back to separators unless there is exactly one such token per word.
        """
        ids = self._encode(" ".join(words))
        end_offsets = np.flatnonzero(self._ends_word[ids]) + 1
        return (
            _to_binary_array(ids, end_offsets)
            if len(end_offsets) == len(words)
            else self._by_separators(words)
        )

    def _by_separators(self, words: list[str]) -> pa.BinaryArray:
        """Encode separator-delimited words in one call and split the ids at the separators.

        Falls back to encoding words individually if a word itself produces the separator's id.
        """
        ids = self._encode(f" {_SEPARATOR} ".join([*words, ""]))
        separator_indices = np.flatnonzero(np.isin(ids, self._separator))
        if len(separator_indices) != len(words):
            return self._one_by_one(words)
        return _to_binary_array(
            np.delete(ids, separator_indices),
            separator_indices - np.arange(len(separator_indices)),
        )

    def _one_by_one(self, texts: list[str]) -> pa.BinaryArray:
        return pa.array([self._encode(text).tobytes() for text in texts], pa.binary())

    def _encode(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
        )


def _to_binary_array(ids: np.ndarray, end_offsets: np.ndarray) -> pa.BinaryArray:
    byte_offsets = (np.append(0, end_offsets) * ID_TYPE.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(end_offsets),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)],
    )


def _decode_utf8(texts: pa.Array) -> list[str]:
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    ]
