import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from loanatlas.llm import substrings
from loanatlas.llm.arrays import mix64
from loanatlas.llm.count_min import CountMin
from loanatlas.llm.substrings import remove_repeated_passages
from tests.llm.corpus import (
    TextGenerator,
    assert_handles_empty_input,
    assert_preserves_columns,
    make_documents_df,
    with_conflicting_columns,
    words,
)
from tests.tables import explain_plan, collect_sorted


def brute_force_dedup_substrings(rows, window_size):
    def iter_windows(text):
        return enumerate(zip(*(words(text)[shift:] for shift in range(window_size))))

    min_rank = defaultdict(lambda: math.inf)
    ranks = [math.inf if doc_id is None else doc_id for doc_id, _ in rows]
    for rank, (_, text) in zip(ranks, rows):
        for _, window in iter_windows(text):
            min_rank[window] = min(min_rank[window], rank)
    for rank, (doc_id, text) in zip(ranks, rows):
        starts = [pos for pos, window in iter_windows(text) if min_rank[window] < rank]
        removed = {pos + offset for pos in starts for offset in range(window_size)}
        remaining_words = tuple(
            word for pos, word in enumerate(words(text)) if pos not in removed
        )
        yield doc_id, len(words(text)), len(removed), remaining_words


@pytest.mark.parametrize("keys_planned", [40_000, 10])
def test_merged_sketch_has_no_false_negatives(keys_planned):
    rng = np.random.default_rng(1)
    partitions = [
        mix64(rng.integers(0, 200_000, size, np.uint64))
        for size in (30_000, 0, 3, 9_997)
    ]
    count_min = CountMin.sized(keys_planned, shards=5)
    sketches = [dict(count_min.sketch(keys)) for keys in partitions]
    for shard in range(count_min.shards):
        sources = [sketch for sketch in sketches if shard in sketch]
        for sketch, merged in zip(
            sources, count_min.merge([sketch[shard] for sketch in sources])
        ):
            sketch[shard] = merged

    is_candidate = np.concatenate(
        [
            count_min.repeated(keys, [*shards.values()])
            for keys, shards in zip(partitions, sketches)
        ]
    )
    _, inverse, counts = np.unique(
        np.concatenate(partitions), return_inverse=True, return_counts=True
    )
    assert is_candidate[counts[inverse] > 1].all()
    assert is_candidate[counts[inverse] == 1].mean() < 0.02 or keys_planned == 10


@pytest.mark.parametrize(("window", "bytes_per_word"), [(13, 6), (3, 6), (13, 10**6)])
def test_dedup_matches_brute_force_with_sparse_or_saturated_sketch(
    spark, monkeypatch, window, bytes_per_word
):
    monkeypatch.setattr(substrings, "BYTES_PER_WORD", bytes_per_word)
    generator = TextGenerator(1)
    passages = [generator.prose(length) for length in (12, 13, 14, 60, 60, 300)]
    texts = [
        "\n".join(
            generator.edited(part, generator.randrange(2))
            for part in generator.sample(passages, 2)
        )
        + f"\t {generator.prose(generator.randrange(40))} {passages[3]} "
        for _ in range(90)
    ]
    long_text = generator.prose(60_000)
    texts += [
        long_text,
        generator.edited(long_text, 500),
        "la " * 400,
        "la " * 13,
        None,
        "",
    ]
    rows = list(zip(generator.sample(range(-50, 50), len(texts)), texts))
    rows += [
        rows[0],
        (rows[1][0], texts[2]),
        (None, texts[3]),
        (None, "new " * 20),
        (None, "new " * 30),
    ]

    result = remove_repeated_passages(make_documents_df(spark, rows), window, 100_000)
    actual = [
        (row.doc_id, row.n_words, row.n_removed, tuple(words(row.text)))
        for row in result.collect()
    ]
    assert Counter(actual) == Counter(brute_force_dedup_substrings(rows, window))


def test_preserves_remaining_whitespace_and_shuffles_documents_once(spark):
    rows = [
        (1, "a b c a b c"),
        (2, " x\ta b\n y  z b c\n"),
        (3, None),
        (4, " \n"),
        (5, "b c"),
        (6, "A B"),
    ]
    result = remove_repeated_passages(
        with_conflicting_columns(make_documents_df(spark, rows)), window=2
    )
    assert sorted((row.doc_id, row.text, row.removed) for row in result.collect()) == [
        (1, "a b c a b c", []),
        (2, " x\ty  z ", [(1, 3), (5, 7)]),
        (3, None, []),
        (4, " \n", []),
        (5, "", [(0, 2)]),
        (6, "A B", []),
    ]
    assert explain_plan(result).count("ReusedExchange [") == 2
    assert_preserves_columns(result, ["n_words", "n_removed"])
    assert_handles_empty_input(spark, remove_repeated_passages, result)


def test_windows_do_not_cross_document_boundaries(spark):
    rows = [*((doc_id, "a b") for doc_id in range(60)), (99, "a b a b")]
    result = remove_repeated_passages(make_documents_df(spark, rows), window=3)
    assert collect_sorted(result.filter("n_removed > 0")) == []
