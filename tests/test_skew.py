"""Tests that skew-handling operators return the same results as their standard equivalents."""

import random
from collections import Counter, defaultdict

import pytest

from loanatlas.operators import components, skew
from loanatlas.operators.components import connected_components
from loanatlas.operators.ordering import with_row_index, with_running_columns
from loanatlas.operators.skew import skew_join, split_skewed_groups
from tests.tables import make_df, collect_sorted, settings


@pytest.fixture
def skewed(spark):
    """Return 3,000 rows where one third have key 0 and another third have a null key."""
    keys = [(0, None, i)[i % 3] for i in range(3_000)]
    return make_df(spark, "id INT, key INT", enumerate(keys))


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_join_matches_standard_join(spark, skewed, how):
    lookup_df = make_df(
        spark, "key INT, value STRING", [(0, "a"), (0, "b"), (5, "c"), (None, "d")]
    )
    result_df = skew_join(skewed, lookup_df, ["key"], how)
    assert collect_sorted(result_df) == collect_sorted(
        skewed.join(lookup_df, "key", how), *result_df.columns
    )


@pytest.mark.usefixtures("as_if_large")
def test_skew_join_distributes_hot_and_null_keys_across_partitions(spark, skewed):
    lookup_df = make_df(spark, "key INT, value STRING", [(0, "a")])
    with settings(spark, {"spark.sql.shuffle.partitions": "64"}):
        key_partition_pairs = collect_sorted(
            skew_join(skewed, lookup_df, ["key"]), "key", "spark_partition_id()"
        )
    assert max(Counter(key_partition_pairs).values()) < 500


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("listed_keys", [0, 100])
def test_splits_off_only_skewed_groups(skewed, monkeypatch, listed_keys):
    monkeypatch.setattr(skew, "LISTED_KEYS", listed_keys)
    regular_df, hot_df = split_skewed_groups(skewed.dropna(), "key")
    assert collect_sorted(hot_df, "key") == [(0,)] * 1_000
    assert regular_df.count() == 1_000
    assert split_skewed_groups(skewed.filter("key > 0"), "key")[1] is None


@pytest.mark.usefixtures("either_size")
def test_running_columns_carry_forward_within_skewed_group(spark):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot", "hot", None, str(index % 40)]),
            index,
            index if has_value else None,
        )
        for index in range(900)
        for has_value in [rng.random() < 0.01]
    ]
    expected, values_by_key = [], defaultdict(list)
    for key, index, value in rows:
        previous_value = next(
            (v for v in reversed(values_by_key[key]) if v is not None), None
        )
        values_by_key[key].append(value)
        filled_value = previous_value if value is None else value
        running_total = sum(filter(None, values_by_key[key]))
        expected.append(
            (
                index,
                len(values_by_key[key]),
                filled_value,
                previous_value,
                running_total,
            )
        )

    rng.shuffle(rows)
    result_df = with_running_columns(
        make_df(spark, "key STRING, place INT, value INT", rows),
        keys=["key"],
        order=["place"],
        number="step",
        so_far={"now": "value"},
        before={"was": "value"},
        totals={"total": "coalesce(value, 0)"},
    )
    assert collect_sorted(result_df, "place", "step", "now", "was", "total") == expected


@pytest.mark.usefixtures("either_size")
def test_global_row_index_is_contiguous(spark):
    indexed_df = with_row_index(spark.range(500).repartition(3), (), ["-id"], "place")
    assert collect_sorted(indexed_df, "place", "id") == [
        (index, 499 - index) for index in range(500)
    ]


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("piece_edges", [10_000, 30])
def test_connected_components_handles_long_chains_and_hubs(
    spark, monkeypatch, piece_edges
):
    monkeypatch.setattr(components, "PIECE_BYTES", 1)
    chain = random.Random(2).sample(range(400), 400)
    edges = [("chain", src, dst) for src, dst in zip(chain, chain[1:])]
    edges += [("hub", 300, spoke) for spoke in range(100, 200)]
    edges += [("hub", 7, 8), ("hub", 8, 7), ("hub", 9, 9), ("hub", 10, None)]
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(piece_edges)}
    ):
        components_df = connected_components(
            make_df(spark, "g STRING, node INT, other INT", edges), ["g"]
        )
        assert collect_sorted(components_df, "g", "node", "root") == [
            *(("chain", node, 0) for node in range(400)),
            ("hub", 7, 7),
            ("hub", 8, 7),
            *(("hub", node, 100) for node in [*range(100, 200), 300]),
        ]
