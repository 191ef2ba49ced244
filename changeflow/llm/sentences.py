"""Vectorized sentence splitting and word tokenization for batches of texts."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Words consist of ASCII letters, digits and any non-ASCII characters.
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_NON_WORD_CHARS = (
    "".join(map(chr, np.flatnonzero(~_IS_WORD_BYTE))) + "\u00a0¡«»¿–—‘’‚“”„…、。！，？"
)
_SENTENCE_END_PATTERN = r"[.!?…。！？]\S*\s|\n"


@dataclass(frozen=True)
class Sentences:
    """Sentence spans and tokens for a batch of texts.

    Per sentence: the index of its `text`, and its `start` and exclusive `end` offsets in code points.
    Per token: the index of its sentence, and the index of its word in the lowercase `vocabulary`.
    """

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    token_sentence: np.ndarray
    token_word: np.ndarray
    vocabulary: pa.Array


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts at line breaks and at whitespace after sentence-ending punctuation. Nulls are treated as empty.

    A token is a word plus its trailing separators. Tokens are zero-copy views of the text buffer,
    and only distinct tokens are inspected.
    """
    texts = pa.concat_arrays([texts.cast(pa.string()).fill_null("")])
    text_offsets = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy())])
    data = texts.buffers()[2] or pa.py_buffer(b"")
    in_word = _IS_WORD_BYTE[np.frombuffer(data, np.uint8, text_offsets[-1])]
    is_boundary = np.zeros(len(in_word) + 1, bool)
    is_boundary[1:-1] = in_word[1:] & ~in_word[:-1]
    is_boundary[text_offsets] = True
    token_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    tokens = pa.StringArray.from_buffers(
        len(token_offsets) - 1, pa.py_buffer(token_offsets), data
    ).dictionary_encode()
    distinct_tokens = tokens.dictionary
    token_ids = tokens.indices.to_numpy()

    text_first_tokens = np.searchsorted(token_offsets, text_offsets)
    is_sentence_end = pc.match_substring_regex(
        distinct_tokens, _SENTENCE_END_PATTERN
    ).to_numpy(zero_copy_only=False)
    is_sentence_start = np.append(True, is_sentence_end[token_ids])
    is_sentence_start[text_first_tokens] = True
    sentence_boundaries = np.flatnonzero(is_sentence_start)
    first_tokens = sentence_boundaries[:-1]
    last_tokens = sentence_boundaries[1:] - 1
    text_indices = np.searchsorted(text_first_tokens, first_tokens, side="right") - 1

    char_offsets = np.concatenate(
        [[0], np.cumsum(pc.utf8_length(distinct_tokens).to_numpy()[token_ids])]
    )
    text_char_offsets = char_offsets[text_first_tokens[text_indices]]
    last_token_lengths = pc.utf8_length(
        pc.utf8_rtrim(distinct_tokens.take(token_ids[last_tokens]), string.whitespace)
    ).to_numpy()
    words = pc.utf8_lower(
        pc.utf8_trim(distinct_tokens, _NON_WORD_CHARS)
    ).dictionary_encode()
    return Sentences(
        text=text_indices,
        start=char_offsets[first_tokens] - text_char_offsets,
        end=char_offsets[last_tokens] + last_token_lengths - text_char_offsets,
        token_sentence=np.cumsum(is_sentence_start[:-1]) - 1,
        token_word=words.indices.to_numpy().astype(np.int64)[token_ids],
        vocabulary=words.dictionary,
    )
