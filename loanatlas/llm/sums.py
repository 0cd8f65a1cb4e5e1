"""Aggregation of a whole DataFrame into a fixed-size array of sums."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loanatlas.llm.parcels import pack, unpack
from loanatlas.llm.rows import slice_batches, text

# The array is split into this many chunks, each summed by a separate task.
NUM_CHUNKS = 64


def aggregate_array(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
    dtype: type,
) -> np.ndarray:
    """Aggregate all rows into a zero-initialized array by calling ``accumulate(total, batch)``.

    Each partition accumulates its own array. Only their sum is collected to the driver, so the
    amount of data collected depends only on ``shape``.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype)
        for batch in batches:
            accumulate(total, batch)
        for chunk_id, chunk in enumerate(np.array_split(total.ravel(), NUM_CHUNKS)):
            if chunk.any():
                yield pa.record_batch({"stretch": [chunk_id], "values": [pack(chunk)]})

    def merge_chunks(
        key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            unpack(payload.as_py(), dtype)
            for batch in batches
            for payload in batch["values"]
        )
        yield pa.record_batch({"stretch": [key[0].as_py()], "values": [pack(total)]})

    schema = "stretch long, values binary"
    merged = (
        df.mapInArrow(aggregate_partition, schema)
        .groupBy("stretch")
        .applyInArrow(merge_chunks, schema)
    )
    result = np.zeros(shape, dtype)
    chunks = np.array_split(result.ravel(), NUM_CHUNKS)
    for chunk_id, values in merged.collect():
        chunks[chunk_id][:] = unpack(values, dtype)
    return result


def count_hash_buckets(
    docs: DataFrame, bucket_fn: Callable[[pa.Array], np.ndarray], num_buckets: int
) -> np.ndarray:
    """Count how often ``bucket_fn(texts)`` returns each bucket index across all documents."""

    def update_counts(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        for batch_slice in slice_batches([batch]):
            np.add.at(counts, bucket_fn(batch_slice["text"]), 1)

    return aggregate_array(docs.select(text()), update_counts, (num_buckets,), np.int64)
