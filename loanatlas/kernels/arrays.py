"""Helpers for rebatching Arrow record batches by group key or by size."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def get_group_ids(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Return each row's zero-based group id. The table must be sorted by non-null ``keys``."""
    is_group_start = np.zeros(table.num_rows, dtype=bool)
    for key in keys:
        is_group_start[1:] |= pc.not_equal(table[key][1:], table[key][:-1]).to_numpy()
    return np.cumsum(is_group_start)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Rebatch sorted input so that no key group is split across output tables."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        group_ids = get_group_ids(pa.Table.from_batches([batch]), keys)
        last_group_start = int(np.searchsorted(group_ids, group_ids[-1]))
        if last_group_start or (buffered and not _same_key(buffered[0], batch, keys)):
            yield pa.Table.from_batches(
                [*buffered, batch[:last_group_start]]
            ).combine_chunks()
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.Table.from_batches(buffered).combine_chunks()


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach ``target_bytes``."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        buffered.append(batch)
        if sum(chunk.nbytes for chunk in buffered) >= target_bytes:
            yield pa.concat_batches(buffered)
            buffered = []
    if buffered:
        yield pa.concat_batches(buffered)


def _same_key(left: pa.RecordBatch, right: pa.RecordBatch, keys: Sequence[str]) -> bool:
    return all(left[key][0] == right[key][0] for key in keys)
