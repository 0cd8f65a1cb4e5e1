import pytest

from loanatlas.llm import lines, prefix_filter
from loanatlas.llm.lines import remove_similar_lines
from tests.llm.corpus import (
    TextGenerator,
    ascii_lower,
    assert_handles_empty_input,
    assert_preserves_columns,
    make_documents_df,
    with_conflicting_columns,
    words,
)
from tests.tables import collect_sorted, settings


def brute_force_dedup_lines(rows, threshold_percent):
    seen = []
    for doc_id, text in sorted(rows):
        kept_lines, n_seen_before = [], len(seen)
        for line in text.split("\n"):
            word_set = set(words(ascii_lower(line)))
            sizes = (
                (len(word_set & other), len(word_set) + len(other)) for other in seen
            )
            if not any(
                100 * overlap >= threshold_percent * (total - overlap)
                for overlap, total in sizes
            ):
                kept_lines.append(line)
            seen += [word_set] if word_set else []
        yield doc_id, "\n".join(kept_lines), len(seen) - n_seen_before, text.count(
            "\n"
        ) + 1 - len(kept_lines)


def make_near_duplicate_lines(generator):
    """Build documents whose lines vary in length and straddle the similarity threshold.

    Includes a large cluster of near-duplicates and a very long line.
    """
    all_lines = [
        "",
        " \t",
        *(" ".join(generator.choices("abcdefGHI", k=6)) for _ in range(150)),
    ]
    for length in (*range(1, 25), 64, 70, 130, 300, 700):
        original = generator.prose(length)
        all_lines += [original, original.upper(), original[: len(original) * 4 // 5]]
        all_lines += [
            generator.edited(original, generator.randrange(length // 5 + 2))
            for _ in range(12)
        ]
    base_line = generator.prose(20)
    long_line = generator.prose(20_000)
    all_lines += [
        generator.edited(base_line, generator.randrange(4)) for _ in range(250)
    ]
    all_lines += [long_line, generator.edited(long_line, 300)]
    generator.shuffle(all_lines)
    texts = [
        "\n".join(all_lines[start : start + 6]) for start in range(0, len(all_lines), 6)
    ]
    return list(zip(generator.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize("percent", [80, 50, 100])
def test_line_dedup_matches_brute_force(spark, percent):
    rows = make_near_duplicate_lines(TextGenerator(percent))
    result = remove_similar_lines(make_documents_df(spark, rows), percent)
    assert collect_sorted(result) == list(brute_force_dedup_lines(rows, percent))


@pytest.mark.parametrize(
    ("neighbours", "shard_postings", "cells"), [(1, 10**6, 3), (512, 150, 2**16)]
)
def test_finds_all_matches_with_long_or_sharded_posting_lists(
    spark, monkeypatch, neighbours, shard_postings, cells
):
    monkeypatch.setattr(prefix_filter, "NEIGHBOURS", neighbours)
    monkeypatch.setattr(lines, "SHARD_POSTINGS", shard_postings)
    rows = make_near_duplicate_lines(TextGenerator(neighbours))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = remove_similar_lines(make_documents_df(spark, rows), cells=cells)
    assert collect_sorted(result) == list(brute_force_dedup_lines(rows, 80))


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a b c d\n\nD C B A A\n"),
        (2, "a b c d e\na b c d e f"),
        (3, None),
        (4, ""),
    ]
    rows += [(5, "own\na b c"), (5, "own\na b c"), (None, "own\nlast")]
    result = remove_similar_lines(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    assert collect_sorted(result, "doc_id", "text", "n_lines", "n_removed") == [
        *[
            (None, "last", 2, 1),
            (1, "a b c d\n\n", 2, 1),
            (2, "", 2, 2),
            (3, None, 0, 0),
        ],
        *[(4, "", 0, 0), (5, "own\na b c", 2, 0), (5, "own\na b c", 2, 0)],
    ]
    assert_preserves_columns(result, ["n_removed"])
    assert_handles_empty_input(spark, remove_similar_lines, result)
