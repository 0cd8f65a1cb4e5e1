"""Format conversations for training and verify the output with round-trip digests.

Spark groups and sorts each conversation's turns; :mod:`.chat_template` renders them.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanatlas.llm.chat_template import (
    AttachmentTokenRates,
    ConversationFormatter,
    part_of,
    parse_turns,
    unescape,
)
from loanatlas.llm.rows import text

_FORMATTED_SCHEMA = (
    "piece long, n_turns long, text string, loss array<struct<start: long, end: long>>, "
    "attachments array<struct<turn: long, start: long, kind: string, ref: string, n_tokens: long>>,"
    " n_attachment_tokens long"
)
_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
# Number of rows converted between Arrow and Python objects at a time.
_ROW_BATCH_SIZE = 256


def format_conversations(
    turns_df: DataFrame,
    parts: str | None = None,
    token_rates: AttachmentTokenRates = AttachmentTokenRates(),
    turns_per_segment: int = 1000,
) -> DataFrame:
    """Render each conversation as ``text``, with a ``loss`` mask and ``attachments``.

    ``turns_df`` must have ``conv_id``, ``turn``, ``role`` and either ``text`` or the column named
    by ``parts``: an array of structs with a ``type`` and its fields (see :mod:`.chat_template`).
    Other columns are dropped. ``loss`` holds the half-open spans of assistant text, in code
    points. Each attachment records its placeholder offset, its reference and its token count,
    which is null if its size is missing or out of range.

    To bound task memory on long conversations, the output has one row per ``segment`` of
    ``turns_per_segment`` turn numbers. If duplicate or null turn numbers push a segment over that
    limit, it overflows into another ``piece``. A typical conversation is segment 0, piece 0.

    A null text, role or array is treated as empty, and null parts are skipped. Rows with a null
    ``conv_id`` form one conversation. Turns with a null number sort last, in a null segment.
    Ties on turn number are broken by role and content, and duplicate rows are preserved.
    """
    content = (
        F.col(parts)
        if parts
        else F.array(F.struct(F.make_valid_utf8(text()).alias("text")))
    )
    segmented_df = turns_df.select(
        "conv_id",
        F.floor(F.col("turn").cast("long") / turns_per_segment).alias("segment"),
        F.col("turn").cast("long"),
        F.col("role").cast("string"),
        content.alias("parts"),
    )

    def format_piece(piece: Iterable[dict]) -> tuple:
        formatter = ConversationFormatter(token_rates)
        for turn in piece:
            formatter.add_turn(
                turn["role"] or "", map(part_of, filter(None, turn["parts"] or ()))
            )
        n_tokens = sum(attachment.n_tokens or 0 for attachment in formatter.attachments)
        return (
            formatter.turns,
            formatter.text(),
            formatter.loss,
            formatter.attachments,
            n_tokens,
        )

    def format_segment(segment: Iterable[dict]) -> Iterator[tuple]:
        for piece_idx, piece in enumerate(batched(segment, turns_per_segment)):
            yield piece_idx, *format_piece(piece)

    return _fold_groups(
        segmented_df,
        ["conv_id", "segment"],
        ["turn", "role", "parts"],
        format_segment,
        _FORMATTED_SCHEMA,
    )


def digest_conversations(formatted_df: DataFrame) -> DataFrame:
    """Parse the output of :func:`format_conversations` into per-conversation digests and counts.

    ``turns_sha256`` covers the role and text of every turn, each followed by a newline;
    ``loss_sha256`` and ``loss_chars`` cover the unescaped text under the loss mask. They match the
    corresponding input digests only if nothing was dropped, reordered or incorrectly masked.
    Segments are streamed one at a time.
    """

    def compute_digests(segments: Iterable[dict]) -> Iterator[tuple]:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for segment in segments:
            formatted_chars += len(segment["text"])
            for role, content in parse_turns(segment["text"]):
                turns_hash.update(f"{role}\n{content}\n".encode())
                n_turns += 1
            for span in segment["loss"]:
                content = unescape(segment["text"][span["start"] : span["end"]])
                loss_hash.update(content.encode())
                loss_chars += len(content)
        yield n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    segments_df = formatted_df.select("conv_id", "segment", "piece", "text", "loss")
    return _fold_groups(
        segments_df, ["conv_id"], ["segment", "piece"], compute_digests, _DIGEST_SCHEMA
    )


def _fold_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    fold: Callable[[Iterable[dict]], Iterable[tuple]],
    result_ddl: str,
) -> DataFrame:
    """Apply ``fold`` to each group's sorted rows and prepend the group keys to each result."""
    schema = StructType([*df.select(*keys).schema, *StructType.fromDDL(result_ddl)])
    row_type = pa.struct(to_arrow_schema(schema))

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for batch in batches
            for start in range(0, len(batch), _ROW_BATCH_SIZE)
            for row in batch[start : start + _ROW_BATCH_SIZE].to_pylist()
        )
        groups = groupby(input_rows, lambda row: tuple(row[key] for key in keys))
        output_rows = (key + result for key, group in groups for result in fold(group))
        for output_batch in batched(output_rows, _ROW_BATCH_SIZE):
            yield pa.RecordBatch.from_struct_array(pa.array(output_batch, row_type))

    sorted_df = df.repartition(*keys).sortWithinPartitions(
        *map(F.asc_nulls_last, (*keys, *order_by))
    )
    return sorted_df.mapInArrow(fold_partition, schema)
