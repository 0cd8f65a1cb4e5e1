"""A distributed count-min sketch that scales beyond the memory of a single machine.

A sketch can distinguish unique keys from duplicates only if it has more counters than keys. It is
therefore hash-partitioned into shards, each a count-min sketch of its own keys, and the shard
count grows with the data. A partition's local sketch is sparse, so it is stored as a list of
non-zero counter indices. Each shard merges its partial sketches and responds to every partition
with one bit per counter. Nothing is collected to the driver or broadcast.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from loanatlas.llm.arrays import mix64, run_start_mask
from loanatlas.llm.parcels import group_by_key, pack, unpack

DEPTH = 2
# Counters per key in each row; gives a false positive rate of about 1.4% for unique keys.
COUNTERS_PER_KEY = 8
# Counters saturate at this value, which is enough to detect duplicates.
MAX_COUNT = 2


@dataclass(frozen=True)
class CountMin:
    """Sketch dimensions: ``shards`` shards, each with :data:`DEPTH` rows of ``width`` counters."""

    shards: int
    width: int

    @classmethod
    def sized(cls, n_keys: int, shards: int) -> "CountMin":
        """Size a sketch for about ``n_keys`` keys. More reduce accuracy but never undercount."""
        return cls(
            shards, min(COUNTERS_PER_KEY * (n_keys // shards + 1), 2**32 // DEPTH)
        )

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the shard index of each 64-bit key."""
        return (keys >> 32) * self.shards >> 32

    def sketch(self, keys: np.ndarray) -> Iterator[tuple[int, bytes]]:
        """Yield a partition's partial sketch per shard, listing each counter once per count."""
        entries = _cap_repeats(np.sort(self._counters(keys), axis=None))
        for shard, counters in group_by_key(entries >> 32, entries.astype(np.uint32)):
            yield shard, pack(np.diff(counters, prepend=np.uint32(0)))

    def merge(self, partials: Sequence[bytes]) -> list[bytes]:
        """Merge a shard's partial sketches and return a bitmap of saturated counters for each."""
        decoded = [
            np.cumsum(unpack(partial, np.uint32), dtype=np.uint32)
            for partial in partials
        ]
        totals = np.zeros(DEPTH * self.width, np.uint8)
        for counters in decoded:
            totals[counters] = np.minimum(totals.take(counters) + 1, MAX_COUNT)
            totals[counters[~run_start_mask(counters)]] = MAX_COUNT
        return [
            np.packbits(totals.take(counters) == MAX_COUNT).tobytes()
            for counters in decoded
        ]

    def repeated(self, keys: np.ndarray, bitmaps: Sequence[bytes]) -> np.ndarray:
        """Flag a partition's keys with an estimated count above one, given per-shard bitmaps."""
        counters = self._counters(keys).ravel()
        order = np.argsort(counters)
        counters = counters[order]
        entries = _cap_repeats(counters)
        sizes = np.diff(
            np.flatnonzero(run_start_mask(entries >> 32)), append=len(entries)
        )
        bits = [
            np.unpackbits(np.frombuffer(bitmap, np.uint8), count=size)
            for bitmap, size in zip(bitmaps, sizes, strict=True)
        ]
        distinct_bits = np.concatenate([np.empty(0, np.uint8), *bits])[
            run_start_mask(entries)
        ]
        is_saturated = np.empty(len(order), dtype=bool)
        is_saturated[order] = distinct_bits[np.cumsum(run_start_mask(counters)) - 1]
        return is_saturated.reshape(DEPTH, -1).all(axis=0)

    def _counters(self, keys: np.ndarray) -> np.ndarray:
        """Pack the shard (upper 32 bits) and counter index (lower 32) for each row and key."""
        shard = self.shard_of(keys) << 32
        buckets = ((mix64(keys + row) >> 32) * self.width >> 32 for row in range(DEPTH))
        return np.stack(
            [shard + row * self.width + bucket for row, bucket in enumerate(buckets)]
        )


def _cap_repeats(sorted_values: np.ndarray) -> np.ndarray:
    exceeds_cap = np.zeros(len(sorted_values), dtype=bool)
    exceeds_cap[MAX_COUNT:] = sorted_values[MAX_COUNT:] == sorted_values[:-MAX_COUNT]
    return sorted_values[~exceeds_cap]
