from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from loanatlas.llm import near_duplicates
from loanatlas.llm.minhash import Banding, compute_shingle_sets
from loanatlas.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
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


def shingles(text, size):
    tokens = words(ascii_lower(text))
    return {
        tuple(tokens[i : i + size])
        for i in range(max(len(tokens) - size + 1, 1))
        if tokens
    }


def brute_force_near_duplicates(rows, shingle_size, threshold_percent):
    shingle_sets = {doc_id: shingles(text, shingle_size) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        ):
            merged = groups[left_id] | groups[right_id]
            groups |= dict.fromkeys(merged, merged)
    return [
        (key, len(shingle_sets[key]), min(groups[key]), key == min(groups[key]))
        for key in sorted(shingle_sets)
    ]


def make_near_duplicate_documents(generator):
    """Build documents with exact duplicates and near-duplicates on both sides of the threshold.

    Includes a transitive chain of near-duplicates, and very short and very long texts.
    """
    texts = [None, "", " ", "One", "oNE", "one two", "ONE\ttwo", "É", "é"]
    for length in (8, 30, 100, 400):
        original = generator.prose(length)
        texts += [original] * 5
        texts += [
            generator.edited(original, generator.randrange(length // 15 + 2))
            for _ in range(30)
        ]
    texts.append(generator.prose(120))
    for _ in range(25):
        texts.append(generator.edited(texts[-1], 2))
    long_text = generator.prose(30_000)
    texts += [
        long_text,
        generator.edited(long_text, 300),
        long_text[: len(long_text) // 2] + generator.prose(15_000),
    ]
    return list(zip(generator.sample(range(-200, 200), len(texts)), texts))


@pytest.mark.parametrize("size", [2, 6, 40, 2_000])
def test_signatures_estimate_jaccard_similarity_regardless_of_empty_bins(size):
    texts = [
        " ".join(f"{pair}-{number}" for number in range(shift, shift + size))
        for pair in range(300)
        for shift in (0, size // 2)
    ]
    hashes, offsets = compute_shingle_sets(pa.array(texts), 1)
    signatures = Banding.reaching(0.8).signatures(hashes, offsets)
    assert np.isin(signatures[0], hashes[:size]).all()
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(
        1 / 3, abs=0.01
    )


@pytest.mark.parametrize("similarity", [0.5, 0.8, 0.85, 1.0])
def test_banding_false_negative_rate_is_at_most_one_in_a_million(similarity):
    banding = Banding.reaching(similarity)
    assert (1 - similarity**banding.rows) ** banding.bands <= 1e-6


@pytest.mark.parametrize(
    ("size", "percent", "broadcast"), [(3, 85, "10m"), (5, 80, "-1")]
)
def test_groups_match_brute_force(spark, size, percent, broadcast):
    rows = make_near_duplicate_documents(TextGenerator(size))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast}):
        groups_df = find_near_duplicate_groups(
            make_documents_df(spark, rows), size, percent
        )
    assert collect_sorted(groups_df) == brute_force_near_duplicates(rows, size, percent)


def test_finds_all_matches_when_bucket_representative_has_no_duplicates(
    spark, monkeypatch
):
    def assign_single_bucket(self, hashes, offsets):
        return np.zeros((len(offsets) - 1, 1), np.int64)

    monkeypatch.setattr(Banding, "reaching", lambda similarity: Banding(1, 1))
    monkeypatch.setattr(Banding, "buckets", assign_single_bucket)
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", 60_000)
    rows = [
        (-999, "a stranger with the smallest id"),
        *make_near_duplicate_documents(TextGenerator(7)),
    ]
    groups_df = find_near_duplicate_groups(make_documents_df(spark, rows), 3, 85)
    assert collect_sorted(groups_df) == brute_force_near_duplicates(rows, 3, 85)


def test_threshold_is_inclusive_and_null_or_duplicate_ids_are_handled(spark):
    def make_text(start, count):
        return " ".join(map(str, range(start, start + count)))

    rows = [
        (1, make_text(0, 20)),
        (2, make_text(0, 17)),
        (3, make_text(100, 19)),
        (4, make_text(100, 16)),
    ]
    rows += [
        (2, make_text(0, 17)),
        (None, make_text(0, 20)),
        (5, "other"),
        (5, make_text(100, 19)),
    ]
    assert collect_sorted(
        find_near_duplicate_groups(make_documents_df(spark, rows), 1, 85)
    ) == [
        *[
            (None, 20, None, True),
            (1, 20, 1, True),
            (2, 17, 1, False),
            (2, 17, 1, False),
        ],
        *[(3, 19, 3, True), (4, 16, 4, True), (5, 1, 3, False), (5, 19, 3, False)],
    ]


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [(1, "same"), (1, "same"), (2, "SAME"), (3, None), (4, None), (None, "same")]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    assert collect_sorted(deduplicated_df, "doc_id") == [(None,), (1,), (3,), (4,)]
    assert_preserves_columns(deduplicated_df, [])
    assert_handles_empty_input(spark, drop_near_duplicates, deduplicated_df)
