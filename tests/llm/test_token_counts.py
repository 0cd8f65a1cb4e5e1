import random
from collections import Counter

import pytest

from loanatlas.llm.token_counts import count_by_fields, count_by_pattern, count_by_spans
from tests.llm.corpus import (
    TextGenerator,
    assert_handles_empty_input,
    assert_preserves_columns,
    make_documents_df,
    with_conflicting_columns,
)
from tests.tables import make_df, collect_sorted

SECTIONED_DOCUMENTS_SCHEMA = "doc_id INT, text STRING, sections ARRAY<STRUCT<name: STRING, start: INT, end: INT>>"
SECTION_SELECTORS = {
    "first": lambda section_ids: section_ids[0],
    "last": lambda section_ids: section_ids[-1],
    "largest": lambda section_ids: max(section_ids, key=section_ids.count),
}


@pytest.mark.parametrize("rule", SECTION_SELECTORS)
def test_counts_match_tokenizers_library_offsets(
    spark, tokenizer, library_tokenizer, rule
):
    rng, rows, expected = random.Random(1), [], []
    for doc_id in range(300):
        text = "".join(
            rng.choices([" information", "a", " 😀", "中文", "\n", " é", "."], k=12)
        )
        starts = rng.choices(range(-2, len(text) + 2), k=rng.randrange(9))
        spans = [(None, start, start + rng.randrange(-1, 12)) for start in starts]
        section_by_pos = {}
        for section in sorted(
            range(len(spans)), key=lambda section: max(starts[section], 0)
        ):
            section_by_pos = (
                dict.fromkeys(range(*spans[section][1:]), section) | section_by_pos
            )
        counts, n_crossing = Counter(), 0
        for start, end in library_tokenizer.encode(text).offsets:
            section_ids = [
                section_by_pos[pos]
                for pos in range(start, end)
                if pos in section_by_pos
            ]
            counts[SECTION_SELECTORS[rule](section_ids) if section_ids else None] += 1
            n_crossing += (
                len({section_by_pos.get(pos) for pos in range(start, end)}) > 1
            )
        rows.append((doc_id, text, spans))
        section_counts = [counts[section] for section in range(len(spans))]
        expected.append(
            (doc_id, counts.total(), n_crossing, counts[None], section_counts)
        )

    result = count_by_spans(
        make_df(spark, SECTIONED_DOCUMENTS_SCHEMA, rows), tokenizer, rule
    )
    columns = (
        "doc_id",
        "n_tokens",
        "n_crossing",
        "n_unattributed",
        "sections.n_tokens",
    )
    assert collect_sorted(result, *columns) == expected


def test_fields_are_encoded_together_and_boundary_tokens_count_once(spark, tokenizer):
    df = make_df(
        spark,
        "head STRING, tail STRING",
        [("inform", "ation"), (None, "a"), (None, None)],
    )
    result = count_by_fields(df, tokenizer, ["head", "tail"], separator="", rule="last")
    assert collect_sorted(result, "n_tokens", "n_crossing", "sections.n_tokens") == [
        (0, 0, [0, 0]),
        (1, 0, [0, 1]),
        (1, 1, [0, 1]),
    ]


def test_null_spans_are_empty(spark, tokenizer):
    spans = [None, ("open", None, 3), ("endless", 0, None), ("all", 0, 99)]
    df = make_df(
        spark,
        SECTIONED_DOCUMENTS_SCHEMA,
        [(1, "one two", spans), (2, "one", None), (3, None, spans)],
    )
    result = count_by_spans(df, tokenizer)
    assert collect_sorted(result, "doc_id", "n_unattributed", "sections.n_tokens") == [
        (1, 0, [0, 0, 0, 2]),
        (2, 1, []),
        (3, 0, [0, 0, 0, 0]),
    ]


def test_splits_edge_case_rows_into_lead_and_paragraphs(
    spark, tokenizer, library_tokenizer
):
    long_text = TextGenerator(1).prose(80_000).replace(" le ", "\n")
    rows = [
        (None, "Hi there. So on\n\nMore"),
        (1, None),
        (2, ""),
        (2, ""),
        (3, long_text),
    ]
    result = count_by_pattern(
        with_conflicting_columns(make_documents_df(spark, rows)), tokenizer
    )
    *short_rows, (_, n_tokens, n_unattributed, sections) = collect_sorted(
        result, "doc_id", "n_tokens", "n_unattributed", "sections"
    )
    expected_sections = [
        ("lead", 0, 10, 3),
        ("paragraph", 10, 15, 2),
        ("paragraph", 17, 21, 1),
    ]
    assert short_rows == [
        (None, 8, 2, expected_sections),
        (1, 0, 0, []),
        (2, 0, 0, []),
        (2, 0, 0, []),
    ]
    assert n_tokens == n_unattributed + sum(section.n_tokens for section in sections)
    assert n_tokens == len(library_tokenizer.encode(long_text).ids)
    assert_preserves_columns(result, ["n_tokens", "sections"])
    assert_handles_empty_input(
        spark, lambda df: count_by_pattern(df, tokenizer), result
    )
