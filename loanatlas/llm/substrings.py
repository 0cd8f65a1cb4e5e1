"""Cross-document passage deduplication with a count-min sketch prefilter.

Documents are shuffled once into blocks of bounded size, and each block is read three times:

1. Build a sketch of the block's word windows. The sketches are merged per shard.
2. Select candidate windows whose estimated count is above one. The sketch never underestimates, so
   no duplicate is missed. Only candidates are grouped exactly: first within the block, which
   reduces a passage shared by all documents to one document per block, and then across blocks.
3. Remove the windows that also occur in an earlier document.

Windows are considered equal if their 96-bit fingerprints and their shard bits match.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanatlas.llm.arrays import (
    interval_mask,
    to_list_array,
    mix64,
    lengths_to_offsets,
    get_parent_indices,
    run_start_mask,
    to_string_array,
)
from loanatlas.llm.count_min import CountMin
from loanatlas.llm.parcels import group_by_key, pack, to_records, unpack, unpack_all
from loanatlas.llm.rows import prepare_passthrough, document_key, text
from loanatlas.llm.words import Words, compute_rolling_hashes

# Estimate used to size the sketch. It does not affect the results.
BYTES_PER_WORD = 6
BLOCK_BYTES = (3 << 20, 64 << 20)
BLOCKS_PER_SHARD = 4

_PAYLOAD_DDL = "shard long, block long, parcel binary"
_CANDIDATE_DDL = f"{_PAYLOAD_DDL}, settled boolean"
_PAYLOAD_SCHEMA = pa.schema(
    {"shard": pa.int64(), "block": pa.int64(), "parcel": pa.binary()}
)
_CANDIDATE_DTYPE = np.dtype(
    [("high", "u8"), ("low", "u4"), ("doc", "i8"), ("start", "u4")]
)
_SECOND_HASH_BASE = 0xD6E8FEB86659FD93
_RESULT_DDL = "text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, block_bytes: int | None = None
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared verbatim. All windows are evaluated against
    the original input. ``text`` is returned without the removed words and their trailing
    whitespace. Adds ``n_words`` (before removal), ``n_removed``, and ``removed``, the zero-based,
    half-open ranges of removed words.

    Duplicates within a document or among rows with the same id are kept. Null ids sort last. Null
    texts and texts shorter than the window are unchanged.

    A task holds about ``block_bytes`` of text at a time, which does not affect the result. The
    default is clamped to :data:`BLOCK_BYTES` and grows with the square root of the corpus size,
    since every block emits a payload for every shard.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    size = docs.agg(F.sum(F.octet_length(text()))).first()[0] or 0
    cores = docs.sparkSession.sparkContext.defaultParallelism
    block_bytes = block_bytes or int(np.clip((50 * size) ** 0.5, *BLOCK_BYTES))
    count_min = CountMin.sized(
        size // BYTES_PER_WORD, size // (BLOCKS_PER_SHARD * block_bytes) + cores
    )
    doc, version = document_key()
    block = F.pmod(F.xxhash64(doc, version), F.lit(size // block_bytes + 2 * cores))
    prepared, schema, output_names = prepare_passthrough(
        docs, [block.alias("block"), doc, text()], _RESULT_DDL
    )
    blocks = prepared.groupBy("block")

    estimates = (
        blocks.applyInArrow(
            lambda rows: _build_sketch(count_min, window, rows), _PAYLOAD_DDL
        )
        .groupBy("shard")
        .applyInArrow(lambda parts: _merge_sketches(count_min, parts), _PAYLOAD_DDL)
    )
    duplicates = (
        blocks.cogroup(estimates.groupBy("block"))
        .applyInArrow(
            lambda rows, payloads: _find_candidate_windows(
                count_min, window, rows, payloads
            ),
            _CANDIDATE_DDL,
        )
        .groupBy("shard")
        .applyInArrow(_find_duplicate_windows, _PAYLOAD_DDL)
    )
    field_names = schema.names
    return (
        blocks.cogroup(duplicates.groupBy("block"))
        .applyInArrow(
            lambda rows, payloads: _remove_duplicate_windows(
                window, field_names, rows, payloads
            ),
            schema,
        )
        .toDF(*output_names)
    )


class _Windows(NamedTuple):
    """A block's windows: two independent hashes, the document id, and the first word's index."""

    key: np.ndarray
    check: np.ndarray
    doc: np.ndarray
    start: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, size: int) -> "_Windows":
        words = Words.of(block["text"].combine_chunks())
        hashes, (starts, offsets) = words.hashes(), words.windows(size)
        key = compute_rolling_hashes(hashes, size)
        check = compute_rolling_hashes(mix64(hashes), size, _SECOND_HASH_BASE)
        return cls(
            key[starts],
            check[starts],
            block["doc"].to_numpy()[get_parent_indices(offsets)],
            starts,
        )


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort the block so that word indices are the same on every read."""
    return block.sort_by([("doc", "ascending"), ("text", "ascending")])


def _to_payload_table(rows: list[tuple[int, int, bytes]]) -> pa.Table:
    return pa.table(list(map(list, zip(*rows))) or [[], [], []], _PAYLOAD_SCHEMA)


def _build_sketch(count_min: CountMin, window: int, block: pa.Table) -> pa.Table:
    words = Words.of(block["text"].combine_chunks())
    keys = compute_rolling_hashes(words.hashes(), window)[words.windows(window)[0]]
    block_id = block["block"][0].as_py()
    return _to_payload_table(
        [(shard, block_id, part) for shard, part in count_min.sketch(keys)]
    )


def _merge_sketches(count_min: CountMin, parts: pa.Table) -> pa.Table:
    estimates = count_min.merge(parts["parcel"].to_pylist())
    return pa.table([parts["shard"], parts["block"], estimates], _PAYLOAD_SCHEMA)


def _find_candidate_windows(
    count_min: CountMin, window: int, block: pa.Table, estimates: pa.Table
) -> pa.Table:
    """Return a ``settled`` payload of in-block duplicates, then the other candidates by shard."""
    windows = _Windows.of(_sort_block(block), window)
    maybe_repeated = count_min.repeated(
        windows.key, estimates.sort_by("shard")["parcel"].to_pylist()
    )
    key, check, doc, start = (column[maybe_repeated] for column in windows)
    candidates = to_records(_CANDIDATE_DTYPE, high=check, low=key, doc=doc, start=start)
    is_duplicate = _occurs_in_earlier_document(candidates)
    block_id = block["block"][0].as_py()
    pending = group_by_key(
        count_min.shard_of(key[~is_duplicate]), candidates[~is_duplicate]
    )
    rows = [
        (block_id % count_min.shards, block_id, pack(candidates["start"][is_duplicate]))
    ]
    rows += [(shard, block_id, pack(part)) for shard, part in pending]
    return _to_payload_table(rows).append_column(
        "settled", pa.array(np.arange(len(rows)) == 0)
    )


def _find_duplicate_windows(parcels: pa.Table) -> pa.Table:
    """Return, per block, the starts of windows that also occur in a document with a smaller id."""
    local_duplicates = (
        parcels.filter(parcels["settled"]).drop_columns("settled").cast(_PAYLOAD_SCHEMA)
    )
    pending = parcels.filter(pc.invert(parcels["settled"]))
    parts = [unpack(payload.as_py(), _CANDIDATE_DTYPE) for payload in pending["parcel"]]
    candidates = np.concatenate([np.empty(0, _CANDIDATE_DTYPE), *parts])
    block_ids = pending["block"].to_numpy().repeat([len(part) for part in parts])
    is_duplicate = _occurs_in_earlier_document(candidates)
    shard = parcels["shard"][0].as_py()
    starts_by_block = group_by_key(
        block_ids[is_duplicate], candidates["start"][is_duplicate]
    )
    cross_block_duplicates = _to_payload_table(
        [(shard, block_id, pack(starts)) for block_id, starts in starts_by_block]
    )
    return pa.concat_tables([local_duplicates, cross_block_duplicates])


def _occurs_in_earlier_document(candidates: np.ndarray) -> np.ndarray:
    high, low, doc = (
        np.ascontiguousarray(candidates[field]) for field in ("high", "low", "doc")
    )
    order = np.argsort(high)
    is_group_start = run_start_mask(high[order], low[order])
    if not np.array_equal(is_group_start, run_start_mask(high[order])):
        order = np.lexsort([low, high])
        is_group_start = run_start_mask(high[order], low[order])
    doc_ids = doc[order]
    min_doc_ids = np.minimum.reduceat(doc_ids, np.flatnonzero(is_group_start))
    is_duplicate = np.empty(len(candidates), dtype=bool)
    is_duplicate[order] = doc_ids > min_doc_ids[np.cumsum(is_group_start) - 1]
    return is_duplicate


def _remove_duplicate_windows(
    window: int, field_names: list[str], block: pa.Table, duplicates: pa.Table
) -> pa.Table:
    block = _sort_block(block)
    texts = block["text"].combine_chunks()
    words = Words.of(texts)
    starts = unpack_all(duplicates["parcel"], np.uint32).astype(np.int64)
    is_removed = interval_mask(len(words.starts), starts, starts + window)

    text_indices = get_parent_indices(words.offsets)
    run_bounds = np.append(
        np.flatnonzero(run_start_mask(is_removed, text_indices)), len(is_removed)
    )
    removed_runs = np.flatnonzero(is_removed[run_bounds[:-1]])
    first = run_bounds[removed_runs]
    stop = run_bounds[removed_runs + 1]
    text_offsets = words.offsets[text_indices[first]]
    spans = pa.StructArray.from_arrays(
        [first - text_offsets, stop - text_offsets], ["start", "end"]
    )

    results = [
        pc.if_else(
            texts.is_valid(),
            _remove_word_spans(words, first, stop, text_indices[first]),
            None,
        ),
        np.diff(words.offsets),
        np.diff(lengths_to_offsets(is_removed)[words.offsets]),
        to_list_array(np.searchsorted(first, words.offsets), spans),
    ]
    return pa.table(
        [*block.drop_columns(["block", "doc", "text"]).columns, *results], field_names
    )


def _remove_word_spans(
    words: Words, first: np.ndarray, stop: np.ndarray, text_indices: np.ndarray
) -> pa.Array:
    """Remove the word ranges ``[first, stop)`` and their trailing whitespace from the texts."""
    text_ends = words.text_bounds[1:] - 1
    byte_starts = words.starts[first]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[stop], text_ends[text_indices]
    )
    segment_lengths = np.diff(
        np.column_stack([byte_starts, byte_ends]).ravel(),
        prepend=0,
        append=len(words.data),
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    keep_mask[text_ends] = False
    text_lengths = np.diff(words.text_bounds) - 1
    np.subtract.at(text_lengths, text_indices, byte_ends - byte_starts)
    return to_string_array(lengths_to_offsets(text_lengths), words.data[keep_mask])
