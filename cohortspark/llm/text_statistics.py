"""Language-agnostic document statistics for quality filtering, transformed to be approximately normal."""

import string
from collections import Counter
from collections.abc import Iterable
from itertools import pairwise
from operator import eq

import numpy as np

# Sizes are log-transformed; ratios use the variance-stabilizing arcsine square root transform.
SIZE_STATISTICS = ("words", "bytes_per_word", "words_per_line")
RATIO_STATISTICS = (
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "short_words",
    "most_frequent_word",
    "repeated_words",
    "doubled_words",
    "repeated_word_pairs",
    "repeated_lines",
)
STATISTIC_NAMES = (*SIZE_STATISTICS, *RATIO_STATISTICS)

_PUNCTUATION = ".,;:'\"()-"
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    _PUNCTUATION,
    set(string.punctuation) - set(_PUNCTUATION),
)
_BYTE_CLASS_MATRIX = np.array(
    [[chr(byte) in members for byte in range(256)] for members in _BYTE_CLASSES],
    np.int64,
)
_SHORT_WORD_BYTES = 3


def compute_statistics(texts: Iterable[bytes]) -> np.ndarray:
    """Return one row of finite statistics per text, in ``STATISTIC_NAMES`` order. Empty texts give all zeros."""
    raw_stats = np.array(
        [_compute_row_statistics(text) for text in texts], np.float64
    ).reshape(-1, len(STATISTIC_NAMES))
    return np.hstack(
        [
            np.log1p(raw_stats[:, : len(SIZE_STATISTICS)]),
            np.arcsin(np.sqrt(raw_stats[:, len(SIZE_STATISTICS) :])),
        ]
    )


def _compute_row_statistics(text: bytes) -> tuple[float, ...]:
    words = text.split()
    lines = [line for line in text.splitlines() if line]
    if not words:
        return (0.0,) * len(STATISTIC_NAMES)
    word_counts = Counter(words)
    num_words = len(words)
    return (
        num_words,
        len(text) / num_words,
        num_words / len(lines),
        *(
            _BYTE_CLASS_MATRIX
            @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            / len(text)
        ),
        sum(
            count
            for word, count in word_counts.items()
            if len(word) <= _SHORT_WORD_BYTES
        )
        / num_words,
        (max(word_counts.values()) - 1) / num_words,
        1 - len(word_counts) / num_words,
        sum(map(eq, words, words[1:])) / num_words,
        (num_words - 1 - len(set(pairwise(words)))) / num_words,
        1 - len(set(lines)) / len(lines),
    )
