"""Pack many small records into one Spark row.

Some steps shuffle a few bytes for every word of the corpus. Per-row overhead would be several
times the size of such a record, so each task packs its records for a key into one binary payload.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard

from loanatlas.llm.arrays import run_start_mask

_COMPRESSION_THRESHOLD = 64
# First byte of a payload with too few records to compress. No compressed payload starts with it.
_UNCOMPRESSED_MARKER = b"\0"


def pack(records: np.ndarray) -> bytes:
    """Serialize records. All but small batches are split into byte planes and compressed."""
    if len(records) < _COMPRESSION_THRESHOLD:
        return _UNCOMPRESSED_MARKER + records.tobytes()
    byte_planes = (
        np.ascontiguousarray(records).view(np.uint8).reshape(-1, records.itemsize).T
    )
    compressor = zstandard.ZstdCompressor(level=1).compressobj(size=records.nbytes)
    blocks = [
        compressor.compress(plane.tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in byte_planes
    ]
    return b"".join([*blocks, compressor.flush()])


def unpack(payload: bytes, dtype: np.dtype) -> np.ndarray:
    """Deserialize the records in a payload produced by :func:`pack`."""
    if payload.startswith(_UNCOMPRESSED_MARKER):
        return np.frombuffer(payload[1:], dtype)
    byte_planes = np.frombuffer(zstandard.decompress(payload), np.uint8)
    return byte_planes.reshape(np.dtype(dtype).itemsize, -1).T.flatten().view(dtype)


def unpack_all(payloads: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Deserialize a column of payloads and concatenate their records in order."""
    chunks = [unpack(payload.as_py(), dtype).view(np.uint8) for payload in payloads]
    return np.concatenate([np.empty(0, np.uint8), *chunks]).view(dtype)


def group_by_key(
    keys: np.ndarray, records: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Group records by non-negative key, in ascending key order, preserving order within groups."""
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    keys = keys[order]
    starts = np.flatnonzero(run_start_mask(keys))
    return zip(keys[starts].tolist(), np.split(records.take(order), starts[1:]))


def to_records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Combine equal-length arrays into one structured array."""
    records = np.empty(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records
