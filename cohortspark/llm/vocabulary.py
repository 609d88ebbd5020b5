"""Byte-level BPE vocabulary: word boundaries for pre-tokenization, and the mapping from token ids to bytes."""

import json
import os
import string
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cohortspark.llm.arrays import (
    binary_array,
    to_bytes_and_offsets,
    list_array,
    lengths_to_offsets,
    split_by_size,
    ranges,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Bytes that byte-level vocabularies map to their own code point; the rest map to code points from U+0100 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# The second-to-last byte in the UTF-8 encoding of each non-ASCII whitespace character.
_UNICODE_SPACE_MARKER_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]
_ENCODE_BATCH_SIZE = 1 << 14
# Spans longer than this many bytes without a word break are scanned character by character.
_LONG_WORD_BYTES = 64
# One character from each class that the byte-level regex groups together: letters, numbers, punctuation, whitespace.
_CHAR_CLASS_PROBES = "a0!\n"


class WordBreaks(NamedTuple):
    """Lookup tables by byte pair: whether it is always a safe split point, and whether it occurs in a special token."""

    certain: np.ndarray
    protected: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """A trained tokenizer that pre-tokenizes with the standard byte-level regex and has no normalizer."""

    tokenizer: Tokenizer

    @classmethod
    def load(cls, file_name: str, folder: str | None = None) -> "Vocabulary":
        """Load a ``tokenizers`` file from ``folder``, which defaults to the TOKENIZER_DIR environment variable.

        Only the machine that submits the job needs the file.
        """
        return cls(
            Tokenizer.from_file(
                os.path.join(
                    folder or os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), file_name
                )
            )
        )

    def __post_init__(self) -> None:
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        config = json.loads(self.tokenizer.to_str())
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_standard_byte_level = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer["use_regex"]
            and not pre_tokenizer["add_prefix_space"]
        )
        is_context_sensitive = any(
            token["rstrip"] or token["single_word"] for token in config["added_tokens"]
        )
        if not is_standard_byte_level or config["normalizer"] or is_context_sensitive:
            raise ValueError(
                "Only a byte-level vocabulary whose words do not affect each other can be used"
            )

    def word_breaks(self) -> WordBreaks:
        """Return the byte pairs that no token can span, which are therefore safe split points.

        These occur where whitespace begins and where punctuation follows a letter or digit, except inside a
        special token. The tokenizer makes any further splits itself, so its Unicode tables need not be replicated.
        """
        is_space, is_punctuation, is_alphanumeric = (
            np.isin(np.arange(256), list(characters.encode()))
            for characters in (
                string.whitespace,
                string.punctuation,
                string.ascii_letters + string.digits,
            )
        )
        breaks = np.outer(np.arange(256) > ord(" "), is_space) | np.outer(
            is_alphanumeric, is_punctuation
        )
        protected = np.zeros_like(breaks)
        for token in self.tokenizer.get_added_tokens_decoder().values():
            for pair in pairwise(token.content.encode()):
                protected[pair] = True
        return WordBreaks(breaks & ~protected, protected)

    def pieces(self) -> pa.RecordBatch:
        """Return every token ``id`` with its ``piece``, the bytes that it decodes to."""
        non_printable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
        char_to_byte |= {
            chr(0x100 + index): byte for index, byte in enumerate(non_printable_bytes)
        }

        def decode_token(token: str) -> bytes:
            return (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else token.encode()
            )

        tokens = self.tokenizer.get_vocab()
        return pa.record_batch(
            {
                "id": pa.array(tokens.values(), pa.int32()),
                "piece": list(map(decode_token, tokens)),
            }
        )


def split_words(texts: pa.Array, breaks: WordBreaks) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts in order, and the word count of each text.

    Texts are split at the :meth:`Vocabulary.word_breaks`. Spans that are still long, as in scripts without spaces, are
    split further at the character class boundaries of the tokenizer's own regex.
    """
    data, offsets = to_bytes_and_offsets(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = breaks.certain.ravel()[
        data[:-1].astype(np.uint16) << 8 | data[1:]
    ]
    after_multibyte = np.flatnonzero(is_boundary[2:] & (data[1:] >= 0x80)) + 2
    is_boundary[after_multibyte] = ~np.isin(
        data[after_multibyte - 2], _UNICODE_SPACE_MARKER_BYTES
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    if len(long_words := np.flatnonzero(np.diff(boundaries) > _LONG_WORD_BYTES)):
        positions = ranges(
            boundaries[long_words], boundaries[long_words + 1] - boundaries[long_words]
        )
        class_boundaries = positions[_find_char_class_boundaries(data[positions])]
        is_boundary[
            class_boundaries[
                ~breaks.protected[data[class_boundaries - 1], data[class_boundaries]]
            ]
        ] = True
        boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries), np.diff(np.searchsorted(boundaries, offsets))


def _find_char_class_boundaries(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets where the character class changes, except after whitespace or ', which can prefix a word.

    Each distinct character is classified by probing the pre-tokenizer.
    """
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    char_classes = np.zeros(code_points.max() + 1, np.uint8)
    for code_point in np.flatnonzero(np.bincount(code_points)):
        matches = (
            len(pre_tokenizer.pre_tokenize_str(probe + chr(code_point))) == 1
            for probe in _CHAR_CLASS_PROBES
        )
        char_classes[code_point] = next(
            char_class for char_class, is_match in enumerate(matches) if is_match
        )
    char_classes = char_classes[code_points]
    is_boundary = (
        (char_classes[:-1] != char_classes[1:])
        & (char_classes[:-1] != _CHAR_CLASS_PROBES.index("\n"))
        & (code_points[:-1] != ord("'"))
    )
    return np.flatnonzero(data & 0xC0 != 0x80)[1:][is_boundary]


def encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Return the token ids of each word. ``words`` must not be empty."""
    ids, counts = [], []
    for start, end in split_by_size(
        np.diff(to_bytes_and_offsets(words)[1]), _ENCODE_BATCH_SIZE
    ):
        texts = words[start:end].cast(pa.large_string()).to_pylist()
        encoding = tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        ids.append(np.array(encoding.ids, np.int32))
        counts.append(
            np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(texts))
        )
    return list_array(np.concatenate(ids), lengths_to_offsets(np.concatenate(counts)))
