"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanatlas.llm import latent
from loanatlas.llm.decontamination import MatchCriteria, lcs_length, find_contamination
from loanatlas.llm.latent import BLOCK_WORDS, Vocabulary, randomised_svd
from tests.llm.corpus import (
    TextGenerator,
    assert_handles_empty_input,
    assert_preserves_columns,
    make_documents_df,
    with_conflicting_columns,
)
from tests.tables import make_df, collect_sorted

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"
SEQUENCES = st.lists(st.integers(0, 4), max_size=80)


@settings(deadline=None)
@given(SEQUENCES, SEQUENCES)
def test_lcs_length_matches_dynamic_programming_reference(left, right):
    row = [0] * (len(right) + 1)
    for left_word in left:
        prev_row, row = row, [0]
        for i, right_word in enumerate(right):
            row.append(
                prev_row[i] + 1
                if left_word == right_word
                else max(row[-1], prev_row[i + 1])
            )
    assert lcs_length(left, right) == row[-1]


def test_randomised_svd_approximates_exact_svd(spark):
    rng = np.random.default_rng(1)
    cells = rng.integers(1, 16, (600, BLOCK_WORDS)) + 15 * rng.integers(0, 4, (600, 1))
    vocabulary = Vocabulary(np.arange(61), rng.uniform(1, 2, 61).astype(np.float32))
    passages_df = make_df(
        spark, "cells ARRAY<INT>, length DOUBLE", [(row, 1.0) for row in cells.tolist()]
    )
    values, vectors = randomised_svd(passages_df.repartition(3), vocabulary, rank=4)

    matrix = (
        np.array([np.bincount(row, minlength=61) for row in cells]) * vocabulary.weight
    )
    exact = np.linalg.svd(matrix / np.linalg.norm(matrix, axis=1, keepdims=True))
    assert values == pytest.approx(exact.S[:4], rel=0.01)
    assert np.linalg.norm(exact.Vh[:4] @ vectors, axis=1) == pytest.approx(1, abs=0.01)


def test_latent_space_is_fitted_on_all_passages_of_large_corpus(spark, monkeypatch):
    rng, svd_results = np.random.default_rng(2), []
    item = np.arange(12)
    texts = [rng.integers(0, 40, rng.integers(1, 80)) for _ in range(4_000)]

    def to_text(word_ids):
        return " ".join(f"w{word_id}" for word_id in word_ids)

    def svd_spy(*args):
        svd_results.append(randomised_svd(*args))
        return svd_results[-1]

    monkeypatch.setattr(latent, "randomised_svd", svd_spy)
    docs_df = make_documents_df(spark, enumerate(map(to_text, texts)))
    find_contamination(docs_df, make_df(spark, BENCHMARK_SCHEMA, [(1, to_text(item))]))

    blocks = [
        text[i : i + BLOCK_WORDS]
        for text in texts
        for i in range(0, len(text), BLOCK_WORDS)
    ]
    counts = np.array(
        [np.bincount(word_ids, minlength=40) for word_ids in [item, *blocks]]
    )
    matrix = counts * (
        np.log((1 + len(blocks)) / (1 + (counts[1:] > 0).sum(axis=0))) + 1
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    matrix[1:] *= (0.25 / len(blocks)) ** 0.5
    [(values, _)] = svd_results
    assert values == pytest.approx(np.linalg.svdvals(matrix), rel=1e-3)


@pytest.mark.parametrize(
    "criteria",
    [MatchCriteria(), MatchCriteria(group_words=5_000, groups_per_scan=2)],
    ids=["one group", "three groups in two scans"],
)
def test_retrieval_recalls_brute_force_matches(spark, criteria):
    generator = TextGenerator(1)
    items = [generator.prose(generator.randrange(15, 90)) for _ in range(250)]
    texts = [generator.prose(generator.randrange(20, 120)) for _ in range(400)]
    for i, item in enumerate(items):
        leaked_text = generator.edited(item, i % 3 * item.count(" ") // 8)
        texts[i] = (
            f"{generator.prose(generator.randrange(50))} {leaked_text} {generator.prose(20)}"
        )
    expected = {
        (doc_id, item_id)
        for item_id, item in enumerate(map(str.split, items))
        for doc_id, text in enumerate(map(str.split, texts))
        if sum(word in text for word in item[:8]) > 2
        and lcs_length(item, text) >= 0.7 * len(item)
    }
    assert len(expected) >= 245

    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, enumerate(items))
    result = find_contamination(
        make_documents_df(spark, enumerate(texts)), benchmark_df, criteria=criteria
    )
    actual = set(collect_sorted(result, "doc_id", "explode(matches.item_id)"))
    assert all(doc_id == item_id for doc_id, item_id in actual)
    assert len(actual & expected) >= 0.99 * len(expected)
    assert {(i, i) for i in range(0, len(items), 3)} <= actual


def test_paraphrase_matches_only_when_answer_is_present(spark):
    question = (
        "A baker in Tarvos sells forty rye loaves every morning and twelve seeded rolls every "
        "evening. How many baked goods does that baker sell during one whole week?"
    )
    paraphrase = (
        "Each dawn, some Tarvos baker sells forty rye loaves, plus twelve seeded rolls at dusk. "
        "So how many goods go in seven days, or a week?"
    )
    benchmark_df = make_df(
        spark, f"{BENCHMARK_SCHEMA}, solution STRING", [(1, question, "364 items")]
    )
    excerpt = " ".join(question.split()[1:15])
    texts = [
        question.upper(),
        f"{paraphrase} It is 364 items.",
        paraphrase,
        "364 items",
        excerpt,
    ]
    result = find_contamination(
        make_documents_df(spark, enumerate(texts)), benchmark_df, answer="solution"
    )
    assert collect_sorted(result, "doc_id", "matches.kind") == [
        (0, ["copy"]),
        (1, ["paraphrase"]),
        (2, []),
        (3, []),
        (4, ["excerpt"]),
    ]


def test_handles_edge_case_rows_in_documents_and_benchmark(spark):
    generator = TextGenerator(2)
    item = generator.prose(30)
    long_item = generator.prose(500)
    items = [
        (1, item),
        (1, item),
        (None, long_item),
        (2, None),
        (3, ""),
        (4, "too short"),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, "too short"),
        (4, item),
        (4, item),
        (None, long_item),
    ]
    docs_df = make_documents_df(
        spark, [*rows, (5, f"{generator.prose(150_000)} {item}")]
    )
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, items)
    result = find_contamination(
        with_conflicting_columns(docs_df), with_conflicting_columns(benchmark_df)
    )
    assert collect_sorted(result, "doc_id", "contaminated", "matches.item_id") == [
        *[(None, True, [None]), (1, False, []), (2, False, []), (3, False, [])],
        *[(4, True, [1]), (4, True, [1]), (5, True, [1])],
    ]
    assert_preserves_columns(result, ["matches"])
    assert_handles_empty_input(
        spark, lambda empty_df: find_contamination(empty_df, benchmark_df), result
    )
    assert (
        find_contamination(docs_df, benchmark_df.limit(0))
        .filter("NOT contaminated")
        .count()
        == 7
    )
