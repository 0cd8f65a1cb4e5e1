"""Token counts per field or section, computed from a single encoding of the whole document.

Encoding sections separately changes the tokens at their boundaries, so the totals would differ
from what a model sees. Instead, each token's character span is joined with the sections, and an
attribution rule assigns the tokens that cross a boundary. A document and its sections are in the
same row, so the join is a merge of two sorted lists and needs no shuffle.
"""

import re
from collections.abc import Callable, Sequence
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanatlas.functions.sql import identifier
from loanatlas.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    get_parent_indices,
    run_start_mask,
    get_string_bytes,
)
from loanatlas.llm.bpe import ENCODE_BATCH_BYTES, Tokenizer
from loanatlas.llm.presplit import character_starts
from loanatlas.llm.rows import map_rows, text

# Which overlapping section a token is attributed to: the first, the last, or the one with the
# largest character overlap (ties go to the first).
AttributionRule = Literal["first", "last", "largest"]
_RULE_SORT_KEYS = {
    "first": lambda start, overlap: [start],
    "last": lambda start, overlap: [-start],
    "largest": lambda start, overlap: [start, -overlap],
}

# Matches a text's first sentence with its trailing spaces, then the rest of each line.
LEAD_AND_PARAGRAPHS = r"(?P<lead>\A[^.!?\n]+[.!?]* *)|(?P<paragraph>[^\n]+)"

_SPANS_TYPE = pa.list_(
    pa.struct({"name": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_RESULT_SCHEMA = (
    "n_tokens long, n_crossing long, n_unattributed long, "
    "sections array<struct<name: string, start: long, end: long, n_tokens: long>>"
)


def count_by_spans(
    docs: DataFrame, tokenizer: Tokenizer, rule: AttributionRule = "largest"
) -> DataFrame:
    """Count the tokens of ``text`` in each of its ``sections``.

    Each section has a ``name``, ``start`` and ``end`` (zero-based code point offsets, end
    exclusive). Sections are returned in the same order with ``n_tokens`` added. ``text`` is
    replaced by ``n_tokens``, ``n_crossing`` (boundary-crossing tokens assigned by ``rule``) and
    ``n_unattributed`` (tokens that overlap no section). Every token is counted exactly once, in
    one section or as unattributed.

    Spans are clipped to the text. Where they overlap, the shared characters belong to the span that
    starts first, with ties broken by list order. A span that is null, has a null bound or ends
    before it starts is empty. A null list has no sections and a null text has no tokens. Rows are
    processed independently, so ids and duplicates do not matter.
    """
    sort_key = _get_rule_sort_key(rule)
    spans = F.transform(
        "sections",
        lambda span: F.struct(
            span["name"].cast("string").alias("name"),
            span["start"].cast("long").alias("start"),
            span["end"].cast("long").alias("end"),
        ),
    )
    inputs = [F.make_valid_utf8(text()).alias("text"), spans.alias("sections")]

    def count_tokens(texts: pa.Array, sections: pa.Array) -> list:
        return _attribute_tokens(tokenizer, texts, sections, sort_key)

    return map_rows(
        docs, inputs, count_tokens, _RESULT_SCHEMA, ["text"], ENCODE_BATCH_BYTES
    )


def count_by_pattern(
    docs: DataFrame,
    tokenizer: Tokenizer,
    pattern: str = LEAD_AND_PARAGRAPHS,
    rule: AttributionRule = "largest",
) -> DataFrame:
    """Count tokens like :func:`count_by_spans`, with a section per match, named after its group."""
    sort_key = _get_rule_sort_key(rule)
    regex = re.compile(pattern)

    def count_tokens(texts: pa.Array) -> list:
        sections = [
            [
                (match.lastgroup, *match.span())
                for match in regex.finditer(content or "")
            ]
            for content in texts.to_pylist()
        ]
        return _attribute_tokens(
            tokenizer, texts, pa.array(sections, _SPANS_TYPE), sort_key
        )

    valid_text = F.make_valid_utf8(text()).alias("text")
    return map_rows(
        docs, [valid_text], count_tokens, _RESULT_SCHEMA, ["text"], ENCODE_BATCH_BYTES
    )


def count_by_fields(
    df: DataFrame,
    tokenizer: Tokenizer,
    fields: Sequence[str],
    separator: str = "\n",
    rule: AttributionRule = "largest",
) -> DataFrame:
    """Apply :func:`count_by_spans` to ``fields`` joined by ``separator``; nulls count as empty."""
    values = [
        F.coalesce(F.col(identifier(field)).cast("string"), F.lit(""))
        for field in fields
    ]
    spans, start = [], F.lit(0)
    for field, value in zip(fields, values):
        end = start + F.length(value)
        spans.append(
            F.struct(F.lit(field).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    columns = {"text": F.concat_ws(separator, *values), "sections": F.array(*spans)}
    return count_by_spans(df.withColumns(columns), tokenizer, rule)


def _get_rule_sort_key(rule: str) -> Callable:
    if rule not in _RULE_SORT_KEYS:
        raise ValueError(f"rule must be one of {', '.join(_RULE_SORT_KEYS)}")
    return _RULE_SORT_KEYS[rule]


def _attribute_tokens(
    tokenizer: Tokenizer, texts: pa.Array, sections: pa.Array, sort_key: Callable
) -> list:
    """Compute the result columns, using character offsets from the start of the batch."""
    ids, token_offsets = tokenizer.encode(texts)
    data, text_bounds = get_string_bytes(texts)
    byte_to_char = np.append(
        get_parent_indices(char_to_byte := character_starts(data)),
        len(char_to_byte) - 1,
    )
    token_bounds = lengths_to_offsets(tokenizer.automaton.label_lengths[ids])
    token_starts = byte_to_char[token_bounds[:-1]]
    token_ends = byte_to_char[token_bounds[1:] - 1] + 1

    spans = sections.flatten()
    section_offsets = lengths_to_offsets(
        pc.list_value_length(sections).fill_null(0).to_numpy()
    )
    starts, ends = _make_spans_disjoint(
        spans, get_parent_indices(section_offsets), byte_to_char[text_bounds]
    )
    counts, crossing_tokens = _assign_tokens_to_sections(
        token_starts, token_ends, starts, ends, sort_key
    )

    spans_with_counts = pa.StructArray.from_arrays(
        [*spans.flatten(), pa.array(counts)], ["name", "start", "end", "n_tokens"]
    )
    totals = np.diff(token_offsets)
    return [
        totals,
        np.diff(np.searchsorted(crossing_tokens, token_offsets)),
        totals - np.diff(lengths_to_offsets(counts)[section_offsets]),
        to_list_array(section_offsets, spans_with_counts),
    ]


def _make_spans_disjoint(
    spans: pa.Array, text_indices: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Clip each span to its text and trim any overlap with earlier spans."""
    _, starts, ends = spans.flatten()
    text_starts = bounds[text_indices]
    text_lengths = np.diff(bounds)[text_indices]
    starts = text_starts + np.clip(
        starts.fill_null(bounds[-1]).to_numpy(), 0, text_lengths
    )
    ends = text_starts + np.clip(ends.fill_null(0).to_numpy(), 0, text_lengths)
    order = np.argsort(starts, kind="stable")
    starts[order[1:]] = np.maximum(
        starts[order[1:]], np.maximum.accumulate(ends[order[:-1]])
    )
    return starts, np.maximum(starts, ends)


def _assign_tokens_to_sections(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    sort_key: Callable,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count per section and the indices of tokens that cross a boundary."""
    contained_start = np.searchsorted(token_starts, starts)
    contained_end = np.searchsorted(token_ends, ends, side="right")
    counts = np.maximum(contained_end - contained_start, 0)

    # Besides its fully contained tokens, a section can only overlap one token on either side.
    token = np.concatenate([contained_start - 1, contained_end])
    section = np.tile(np.arange(len(starts)), 2)
    in_bounds = (token >= 0) & (token < len(token_starts))
    token = token[in_bounds]
    section = section[in_bounds]
    overlap = np.minimum(token_ends[token], ends[section])
    overlap -= np.maximum(token_starts[token], starts[section])
    order = np.lexsort([*sort_key(starts[section], overlap), token])
    order = order[overlap[order] > 0]
    selected = order[run_start_mask(token[order])]
    return (
        counts + np.bincount(section[selected], minlength=len(starts)),
        token[selected],
    )
