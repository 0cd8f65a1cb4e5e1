"""Vectorized word splitting and 64-bit hashing, without allocating a Python object per word."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from loanatlas.llm.arrays import (
    mix64,
    lengths_to_offsets,
    concat_ranges,
    get_string_bytes,
)

# Word separators, for use inside a regex character class, and the regex that matches a word.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"
# Matches any whitespace other than a single space.
IRREGULAR_WHITESPACE_PATTERN = rf"[{WHITESPACE_CHARS}]{{2,}}|[\x09-\x0D]"

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64)


def replace_whitespace_with_spaces(content: Column) -> Column:
    """Replace each ASCII whitespace character with a space."""
    return F.regexp_replace(content, r"[\x09-\x0D]", " ")


def extract_words(content: Column) -> Column:
    """Return the matches of :data:`WORD_PATTERN` using only built-in Spark functions."""
    return F.array_remove(F.split(replace_whitespace_with_spaces(content), " "), "")


def has_word(content: Column) -> Column:
    """Check whether the text contains a non-whitespace character."""
    return content.rlike(f"[^{WHITESPACE_CHARS}]")


def not_blank(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that :data:`WORD_PATTERN` matches."""
    return (data != 0x20) & (data - 0x09 > 0x0D - 0x09)


def alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes of ASCII letters, digits and all non-ASCII characters."""
    return ((data | 0x20) - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)


class Words(NamedTuple):
    """Newline-terminated texts concatenated in ``data``, with the positions of their words.

    ``text_bounds``, ``starts`` and ``ends`` are byte offsets; ``offsets`` groups the words by text.
    """

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, is_word_byte: Callable = not_blank) -> "Words":
        """Split texts into words, the maximal runs of bytes that satisfy ``is_word_byte``."""
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        data, bounds = get_string_bytes(terminated)
        word_bounds = np.flatnonzero(np.diff(is_word_byte(data), prepend=False))
        starts = word_bounds[::2].copy()
        ends = word_bounds[1::2]
        return cls(data, bounds, starts, ends, np.searchsorted(starts, bounds))

    def hashes(self) -> np.ndarray:
        """Hash each word, reading eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_chunks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            chunks = uint64_view[starts] & _BYTE_MASKS.take(
                remaining_bytes, mode="clip"
            )
            return mix64(chunks + remaining_bytes.view(np.uint64) * _HASH_MULTIPLIER)

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) >> 3
        starts = np.repeat(self.starts[long_words], tail_counts) + 8 * concat_ranges(
            np.ones_like(tail_counts), tail_counts
        )
        tail_hashes = hash_chunks(
            starts, np.repeat(self.ends[long_words], tail_counts) - starts
        )
        hashes[long_words] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(tail_counts)[:-1]
        )
        return hashes

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets that group words by line and those that group lines by text."""
        line_bounds = np.append(0, np.flatnonzero(self.data == ord("\n")) + 1)
        word_offsets = np.searchsorted(self.starts, line_bounds)
        return word_offsets, np.searchsorted(line_bounds, self.text_bounds)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each sliding window's first word index and the offsets that group windows by text.

        A window is ``size`` consecutive words of the same text.
        """
        counts = np.maximum(np.diff(self.offsets) - size + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), lengths_to_offsets(counts)


def compute_rolling_hashes(
    hashes: np.ndarray, size: int, base: int = _HASH_MULTIPLIER
) -> np.ndarray:
    """Hash each window of ``size`` hashes as a polynomial in an odd ``base``, then mix the bits."""
    num_windows = max(len(hashes) - size + 1, 0)
    window_hashes = hashes[:num_windows].copy()
    for offset in range(1, size):
        window_hashes *= base
        window_hashes += hashes[offset : offset + num_windows]
    return mix64(window_hashes)
