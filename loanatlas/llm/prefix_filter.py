"""Candidate filters for an exact set-similarity join, over a batch of lines or an index shard.

When all sets use the same token order, rarest first, two similar sets share a token in their
prefixes (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection",
2008). None of these filters can reject a pair that meets the threshold:

* Prefix: only a set's first tokens are indexed.
* Length: the smaller set must be at least as large as the overlap required for the two sizes.
* Position: the tokens remaining in each set, from the shared token on, must allow that overlap too.
* Bitmap: each token flips one of 128 bits, so the Hamming distance between two bitmaps is a lower
  bound on the number of tokens in which the sets differ.

Large sets share rare tokens by chance and saturate their bitmaps, so they index a few extra tokens
(their slack) and must then match on that many more.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loanatlas.llm.arrays import (
    interval_mask,
    mix64,
    get_parent_indices,
    sort_and_deduplicate_lists,
)
from loanatlas.llm.words import Words

TOKENS_PER_SLACK = 64
# Maximum number of neighbours a posting is compared with here. With more, it is flagged ``open``.
NEIGHBOURS = 512
NO_PARTNER = -1

POSTING = np.dtype(
    [
        ("token", "i8"),
        ("line_id", "i8"),
        ("doc", "i8"),
        ("size", "i4"),
        ("position", "i4"),
    ]
    + [("bits_high", "i8"), ("bits_low", "i8")]
)
Columns = dict[str, np.ndarray]

_BITMAP_FIELDS = ("bits_high", "bits_low")
_LEVEL_SHIFT = 56
_LEVELS_PER_DOUBLING = 4
_SIZE_BITS = 24


def hash_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return the words of the texts, with ASCII letters lowercased, and their hashes."""
    words = Words.of(pc.ascii_lower(texts))
    return words, words.hashes()


def quantize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Quantize counts to log-scale levels that fit in one byte."""
    return np.ceil(_LEVELS_PER_DOUBLING * np.log2(np.maximum(counts, 1))).astype(
        np.uint8
    )


def frequency_upper_bound(tokens: np.ndarray) -> np.ndarray:
    """Return an upper bound on each token's corpus frequency."""
    return np.exp2((tokens.view(np.uint64) >> _LEVEL_SHIFT) / _LEVELS_PER_DOUBLING)


class LineSets(NamedTuple):
    """Token sets of non-blank lines: text index, line number, and tokens sorted rarest first."""

    text: np.ndarray
    line: np.ndarray
    tokens: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, levels: np.ndarray) -> "LineSets":
        """Build the sets, prefixing each word hash with its frequency level to sort by rarity."""
        words, hashes = hash_words(texts)
        word_levels = levels.take((hashes % len(levels)).view(np.int64)).astype(
            np.uint64
        )
        line_offsets, text_offsets = words.lines()
        tokens, offsets = sort_and_deduplicate_lists(
            word_levels << _LEVEL_SHIFT | hashes >> 8, line_offsets
        )
        non_blank_lines = np.flatnonzero(np.diff(offsets))
        text_indices = get_parent_indices(text_offsets)[non_blank_lines]
        return cls(
            text_indices,
            non_blank_lines - text_offsets[text_indices],
            tokens,
            np.append(offsets[non_blank_lines], len(tokens)),
        )

    def prefix_lengths(self, percent: int) -> np.ndarray:
        """Return the number of tokens to index for each line."""
        sizes = np.diff(self.offsets)
        max_missing = (100 - percent) * sizes // 100
        return np.minimum(max_missing + 1 + sizes // TOKENS_PER_SLACK, sizes)

    def bitmaps(self) -> list[np.ndarray]:
        """Return the two 64-bit halves of each line's bitmap."""
        bit_masks = np.uint64(1) << (self.tokens >> 40 & 63)
        is_high = self.tokens >> 46 & 1
        halves = (bit_masks * is_high, bit_masks * (is_high ^ 1))
        return [
            np.bitwise_xor.reduceat(bits, self.offsets[:-1]).view(np.int64)
            for bits in halves
        ]


def assign_shards(postings: np.ndarray, shards: int, shard_size: int) -> np.ndarray:
    """Return each posting's shard. Tokens that could fill a shard are salted across several."""
    num_salts = np.ceil(frequency_upper_bound(postings["token"]) / shard_size).astype(
        np.uint64
    )
    salt = mix64(postings["line_id"].view(np.uint64)) % num_salts
    return (mix64(postings["token"].view(np.uint64)) + salt) % shards


def filter_candidate_postings(
    postings: np.ndarray, percent: int, shard_size: int
) -> Columns:
    """Return the postings of a shard that may belong to a similar pair, as columns.

    ``partner`` is the line from the same or an earlier document that passes all filters with the
    smallest bitmap Hamming ``distance``. ``open`` is true if there is such a line, or if not all
    lines containing the token have been compared.
    """
    index, candidate_counts = _build_sorted_index(postings, percent)
    overflow_indices = np.flatnonzero(candidate_counts > NEIGHBOURS)
    is_unresolved = interval_mask(
        len(candidate_counts),
        overflow_indices,
        overflow_indices + candidate_counts[overflow_indices] + 1,
    )
    is_unresolved |= frequency_upper_bound(index["token"]) > shard_size

    is_paired = np.zeros(len(candidate_counts), dtype=bool)
    best_partner = np.full(len(candidate_counts), NO_PARTNER)
    best_distance = np.full(len(candidate_counts), 255, np.int32)
    for smaller, larger, distance in _iter_candidate_pairs(
        index, np.minimum(candidate_counts, NEIGHBOURS), percent
    ):
        for current, other in ((smaller, larger), (larger, smaller)):
            is_paired[current] = True
            is_better = (index["doc"][other] <= index["doc"][current]) & (
                distance < best_distance[current]
            )
            best_partner[current[is_better]] = index["line_id"][other[is_better]]
            best_distance[current[is_better]] = distance[is_better]

    index |= {
        "partner": best_partner,
        "distance": best_distance,
        "open": is_unresolved | (best_partner != NO_PARTNER),
    }
    return {name: column[is_paired | is_unresolved] for name, column in index.items()}


def _max_partner_size(index: Columns, percent: int) -> np.ndarray:
    """Return each posting's maximum partner set size under the length and positional filters."""
    sizes = index["size"].astype(np.int64)
    max_overlap = np.minimum(
        sizes, sizes - index["position"] + sizes // TOKENS_PER_SLACK
    )
    return (100 + percent) * max_overlap // percent - sizes


def _build_sorted_index(
    postings: np.ndarray, percent: int
) -> tuple[Columns, np.ndarray]:
    """Sort postings by token, size and document, and count the candidates that follow each one."""
    size_mask = (1 << _SIZE_BITS) - 1
    keys = postings["token"] << _SIZE_BITS | np.minimum(postings["size"], size_mask)
    order = np.lexsort([postings["doc"], keys])
    keys = keys[order]
    index = {name: postings[name][order] for name in POSTING.names}
    max_keys = keys & ~size_mask | np.clip(
        _max_partner_size(index, percent), 0, size_mask
    )
    return (
        index,
        np.searchsorted(keys, max_keys, side="right") - np.arange(len(keys)) - 1,
    )


def _iter_candidate_pairs(
    index: Columns, candidate_counts: np.ndarray, percent: int
) -> Iterator[tuple]:
    """Yield the pairs that pass all filters and their Hamming distances, by growing index gap."""
    sizes = index["size"].astype(np.int64)
    max_partner_sizes = _max_partner_size(index, percent)
    halves = [index[name].view(np.uint64) for name in _BITMAP_FIELDS]
    left = np.arange(len(candidate_counts))
    for step in range(1, candidate_counts.max(initial=0) + 1):
        left = left[candidate_counts[left] >= step]
        right = left + step
        distance = sum(np.bitwise_count(half[left] ^ half[right]) for half in halves)
        max_distance = (100 - percent) * (sizes[left] + sizes[right]) // (100 + percent)
        passed = np.flatnonzero(
            (distance <= max_distance) & (sizes[left] <= max_partner_sizes[right])
        )
        yield left[passed], right[passed], distance[passed]


def may_be_similar(posting: str, other: str, percent: int) -> str:
    """Build the length, positional and bitmap filters in SQL for two postings of the same token."""
    total_size = f"(bigint({posting}.size) + {other}.size)"
    overlap_bounds = (
        f"{alias}.size, {alias}.size - {alias}.position + {alias}.size DIV {TOKENS_PER_SLACK}"
        for alias in (posting, other)
    )
    distance = " + ".join(
        f"bit_count({posting}.{field} ^ {other}.{field})" for field in _BITMAP_FIELDS
    )
    return (
        f"{100 + percent} * least({', '.join(overlap_bounds)}) >= {percent} * {total_size}"
        f" AND {100 + percent} * ({distance}) <= {100 - percent} * {total_size}"
    )
