"""Pre-tokenize texts into the words within which byte-level BPE merges are applied.

The word boundaries match those of the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

and are computed for a whole batch at once from the classes of adjacent characters.
"""

import sys

import numpy as np
import pyarrow.compute as pc

from loanatlas.llm.arrays import to_string_array

OTHER, LETTER, NUMBER, SPACE = range(4)
# Suffixes that form a single word with a preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_WHITE_SPACE = r"[\p{Z}\x09-\x0D\x85]"
_SURROGATES = slice(0xD800, 0xE000)


def character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class."""
    code_points = np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), _SURROGATES)
    utf8_bytes = np.frombuffer(
        code_points.tobytes().decode("utf-32-le").encode(), np.uint8
    )
    characters = to_string_array(character_starts(utf8_bytes), utf8_bytes)
    class_table = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for char_class, mask in (
        (LETTER, pc.utf8_is_alpha(characters)),
        (NUMBER, pc.utf8_is_numeric(characters)),
        (SPACE, pc.match_substring_regex(characters, _WHITE_SPACE)),
    ):
        class_table[code_points[mask.to_numpy(zero_copy_only=False)]] = char_class
    return class_table


def character_starts(utf8_bytes: np.ndarray) -> np.ndarray:
    """Return the byte offset of each UTF-8 character, followed by the total length in bytes."""
    return np.flatnonzero(np.append(utf8_bytes & 0xC0 != 0x80, True))


def find_word_boundaries(
    code_points: np.ndarray, segment_bounds: np.ndarray, class_table: np.ndarray
) -> np.ndarray:
    """Return a mask of word starts, with one entry per code point and one for the end.

    ``segment_bounds`` holds the start and end of each segment to be split independently.
    """
    char_classes = class_table.take(code_points)
    is_segment_boundary = np.zeros(len(code_points) + 1, dtype=bool)
    is_segment_boundary[segment_bounds] = True
    is_word_start = is_segment_boundary.copy()
    is_word_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before a word. If it is a space, it joins that word.
    is_last_space = (
        (char_classes[:-1] == SPACE)
        & (char_classes[1:] != SPACE)
        & ~is_segment_boundary[1:-1]
    )
    is_word_start[1:-1] &= ~(is_last_space & (code_points[:-1] == ord(" ")))
    is_word_start[:-2] |= is_last_space

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_start[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[~is_segment_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_word_start[matches + 1] = False
        is_word_start[matches + 1 + len(suffix)] = True
    return is_word_start
