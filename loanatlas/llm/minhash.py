"""Compute shingle sets and one-permutation MinHash signatures for a batch of texts.

A single hash per shingle acts as the permutation. The hash range is split into bins, each of which
keeps its minimum. An empty bin probes the others in its own random order and copies the first
non-empty one (Shrivastava, "Optimal densification for fast and accurate minwise hashing",
2017), so two sets agree in any bin with a probability equal to their Jaccard similarity.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loanatlas.llm.arrays import (
    mix64,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    run_start_mask,
    sort_and_deduplicate_lists,
)
from loanatlas.llm.words import Words, compute_rolling_hashes

# Maximum number of probes per empty bin in one densification round.
_PROBE_BATCH_SIZE = 16


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct word shingle hashes of each text, and their offsets.

    ASCII letters are lowercased. A text with fewer than ``shingle_words`` words has one shingle,
    and a text with no words has none.
    """
    words = Words.of(pc.ascii_lower(texts))
    word_counts = np.diff(words.offsets)
    padded_offsets = lengths_to_offsets(np.maximum(word_counts, shingle_words))
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    hashes[concat_ranges(padded_offsets[:-1], word_counts)] = words.hashes()
    shingle_counts = np.where(
        word_counts > 0, np.diff(padded_offsets) - shingle_words + 1, 0
    )
    return sort_and_deduplicate_lists(
        compute_rolling_hashes(hashes, shingle_words)[
            concat_ranges(padded_offsets[:-1], shingle_counts)
        ],
        lengths_to_offsets(shingle_counts),
    )


@dataclass(frozen=True)
class Banding:
    """LSH banding with ``bands`` bands of ``rows`` bins. Sets matching in a band share a bucket."""

    bands: int
    rows: int

    @classmethod
    def reaching(
        cls, similarity: float, max_bins: int = 320, max_miss_rate: float = 1e-6
    ) -> "Banding":
        """Choose the longest bands that meet the target false negative rate at ``similarity``."""
        for rows in range(max_bins, 0, -1):
            band_miss_rate = 1 - similarity**rows
            if band_miss_rate ** (max_bins // rows) <= max_miss_rate:
                return cls(
                    (
                        math.ceil(math.log(max_miss_rate, band_miss_rate))
                        if band_miss_rate
                        else 1
                    ),
                    rows,
                )
        raise ValueError(
            f"{max_bins} bins are too few for a similarity of {similarity}"
        )

    def probe_orders(self) -> np.ndarray:
        """Return each bin's probe sequence, a permutation of all bins."""
        num_bins = self.bands * self.rows
        random_keys = mix64(np.arange(1, num_bins * num_bins + 1, dtype=np.uint64))
        return np.argsort(random_keys.reshape(num_bins, num_bins), axis=1)

    def signatures(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one signature row per sorted set. The signature of an empty set is all zeros."""
        num_bins = self.bands * self.rows
        flat_indices = get_parent_indices(offsets) * num_bins + (
            (hashes >> 32) * num_bins >> 32
        ).view(np.int64)
        is_bin_min = run_start_mask(flat_indices)
        signatures = np.zeros((len(offsets) - 1) * num_bins, np.uint64)
        is_filled = np.zeros(len(signatures), dtype=bool)
        signatures[flat_indices[is_bin_min]], is_filled[flat_indices[is_bin_min]] = (
            hashes[is_bin_min],
            True,
        )

        probe_orders, num_probed = self.probe_orders(), 0
        empty_indices = np.flatnonzero(
            ~is_filled & np.repeat(np.diff(offsets) > 0, num_bins)
        )
        while len(empty_indices):
            bin_ids = empty_indices % num_bins
            probe_slice = slice(
                num_probed,
                num_probed := num_probed + min(num_probed + 1, _PROBE_BATCH_SIZE),
            )
            probe_indices = (empty_indices - bin_ids)[:, None] + probe_orders[
                bin_ids, probe_slice
            ]
            source_indices = probe_indices[
                np.arange(len(empty_indices)),
                is_filled.take(probe_indices).argmax(axis=1),
            ]
            found = is_filled[source_indices]
            signatures[empty_indices[found]] = signatures[source_indices[found]]
            empty_indices = empty_indices[~found]
        return signatures.reshape(-1, num_bins)

    def buckets(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the LSH bucket keys, with one row per set and one column per band."""
        signatures = self.signatures(hashes, offsets).reshape(-1, self.bands, self.rows)
        keys = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.rows):
            keys = mix64(keys + signatures[:, :, row])
        return keys.view(np.int64)


def fingerprint_sets(hashes: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Return a 128-bit fingerprint of each set, as two 64-bit halves."""
    prefix_sums = (
        np.cumsum(np.append(np.uint64(0), values)) for values in (hashes, mix64(hashes))
    )
    return [np.diff(prefix_sum[offsets]).view(np.int64) for prefix_sum in prefix_sums]
