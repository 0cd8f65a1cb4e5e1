"""Group near-duplicate documents using MinHash LSH buckets and star-shaped candidate edges.

1. Documents with identical shingle sets are linked to the one with the smallest id, which
   represents them in the remaining steps.
2. Each member of a bucket is compared with the bucket's hub, its smallest id, so a bucket of m
   documents produces m - 1 candidate pairs.
3. A member that does not match the hub may still match another member, an edge the star would
   miss. Unmatched members are compared with their whole bucket in tiles of bounded size, and each
   tile emits only a spanning forest of its matches.
4. The groups are the connected components of all edges.

Every edge is verified on the full sets, so there are no false positives. An edge is missed only if
its two documents share no bucket, which at the threshold happens to one pair in a million.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanatlas.kernels.union_find import union_sets
from loanatlas.llm.arrays import to_list_array, get_parent_indices, run_start_mask
from loanatlas.llm.minhash import Banding, fingerprint_sets, compute_shingle_sets
from loanatlas.llm.rows import document_key, map_rows, temp_column_name, text
from loanatlas.llm.steps import distilled
from loanatlas.operators.components import connected_components
from loanatlas.operators.skew import skew_join
from loanatlas.scratch import materialize

# Target number of shingles per tile side, and the minimum that each document counts towards it.
TILE_SHINGLES = 1 << 19
MIN_WEIGHT = 1 << 10
# Number of shingles per matrix multiplication within a tile.
_COLUMN_BATCH_SIZE = 4096

_FINGERPRINT_COLUMNS = ["set_high", "set_low"]


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Two documents are linked if their shingle sets have a Jaccard similarity of at least
    ``percent``. ``component_id`` is the smallest id in the connected component, and the document
    with that id is kept. No other column is read or returned.

    A text that is null or has no words is never linked. Neither is a row with a null id, which is
    kept with a null ``component_id``. Rows with the same id are treated as one document, which is
    linked if any of its texts matches.
    """
    banding = Banding.reaching(percent / 100)
    texts = docs.select(F.col("doc_id").cast("long"), text())

    def build_groups() -> DataFrame:
        signatures = materialize(_compute_signatures(texts, shingle_words, banding))
        edges = _build_edges(texts, signatures, shingle_words, percent)
        components = connected_components(edges).withColumnRenamed("node", "doc_id")
        return signatures.join(components, "doc_id", "left").selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(root, doc_id) AS component_id",
            "coalesce(root = doc_id, true) AS kept",
        )

    return distilled(docs.sparkSession, build_groups)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicate_groups`, deduplicated by id and text."""
    join_key_col, text_hash_col, duplicate_id_col, row_number_col = (
        temp_column_name() for _ in range(4)
    )
    duplicates = find_near_duplicate_groups(docs, shingle_words, percent).filter(
        "NOT kept"
    )
    # Partition rows with a null id by their text so that they do not all land in one task.
    keyed_docs = docs.withColumn(text_hash_col, document_key()[1]).withColumn(
        join_key_col, F.coalesce(F.col("doc_id").cast("long"), text_hash_col)
    )
    is_duplicate = (F.col(join_key_col) == F.col(duplicate_id_col)) & F.col(
        "doc_id"
    ).isNotNull()
    return (
        keyed_docs.join(
            duplicates.select(F.col("doc_id").alias(duplicate_id_col)),
            is_duplicate,
            "left_anti",
        )
        .withColumn(
            row_number_col,
            F.row_number().over(
                Window.partitionBy(join_key_col, text_hash_col).orderBy(text_hash_col)
            ),
        )
        .filter(F.col(row_number_col) == 1)
        .drop(join_key_col, text_hash_col, row_number_col)
    )


def _compute_signatures(
    texts: DataFrame, shingle_words: int, banding: Banding
) -> DataFrame:
    def process_batch(batch: pa.Array) -> list:
        hashes, offsets = compute_shingle_sets(batch, shingle_words)
        buckets = banding.buckets(hashes, offsets).ravel()
        bucket_offsets = np.arange(len(offsets)) * banding.bands
        return [
            np.diff(offsets),
            *fingerprint_sets(hashes, offsets),
            to_list_array(bucket_offsets, buckets),
        ]

    output_schema = "n_shingles long, set_high long, set_low long, buckets array<long>"
    return map_rows(texts, [text()], process_batch, output_schema, ["text"])


def _build_edges(
    texts: DataFrame, signatures: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    valid_docs = signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
    first_doc = F.min(F.struct("doc_id", "n_shingles", "buckets")).alias("first")
    representatives = materialize(
        valid_docs.groupBy(*_FINGERPRINT_COLUMNS)
        .agg(first_doc)
        .select(*_FINGERPRINT_COLUMNS, "first.*")
    )
    exact_matches = skew_join(
        valid_docs.select(*_FINGERPRINT_COLUMNS, "doc_id"),
        representatives.selectExpr(*_FINGERPRINT_COLUMNS, "doc_id AS hub"),
        _FINGERPRINT_COLUMNS,
        "inner",
    )

    members = materialize(_get_bucket_members(representatives))
    candidate_texts = texts.join(
        members.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    shingle_sets = materialize(_compute_shingles(candidate_texts, shingle_words))
    star_edges = materialize(_verify_star_edges(members, shingle_sets, percent))
    fallback_edges = _link_unmatched_members(members, star_edges, shingle_sets, percent)
    return (
        exact_matches.select("doc_id", "hub")
        .union(star_edges)
        .union(fallback_edges)
        .toDF("node", "other")
    )


def _get_bucket_members(representatives: DataFrame) -> DataFrame:
    """Return the members of all non-singleton buckets, each with its bucket's hub and size."""
    weight = F.greatest("n_shingles", F.lit(MIN_WEIGHT)).alias("weight")
    members = representatives.select(
        "doc_id", weight, F.explode("buckets").alias("bucket")
    )
    bucket_stats = members.groupBy("bucket").agg(
        F.min("doc_id").alias("hub"),
        F.count("*").alias("size"),
        F.sum("weight").alias("total"),
    )
    return skew_join(members, bucket_stats.filter("size > 1"), ["bucket"], "inner")


def _compute_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    def process_batch(batch: pa.Array) -> list:
        hashes, offsets = compute_shingle_sets(batch, shingle_words)
        return [to_list_array(offsets, hashes.view(np.int64))]

    return map_rows(
        texts.distinct(), [text()], process_batch, "shingles array<long>", ["text"]
    )


def _verify_star_edges(
    members: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Return the star edges that meet the Jaccard threshold. The join on ``hub`` may be skewed."""
    candidate_edges = members.filter("doc_id != hub").select("doc_id", "hub").distinct()
    pairs = skew_join(
        candidate_edges, shingle_sets.toDF("hub", "hub_shingles"), ["hub"], "inner"
    ).join(shingle_sets, "doc_id")
    overlap = F.size(F.array_intersect("shingles", "hub_shingles")).cast("long")
    total_size = F.size("shingles").cast("long") + F.size("hub_shingles")
    return pairs.filter((100 + percent) * overlap >= percent * total_size).select(
        "doc_id", "hub"
    )


def _link_unmatched_members(
    members: DataFrame, star_edges: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Link members that did not match their hub to similar members of the same bucket.

    Each tile pairs one partition of a bucket's unmatched members with one partition of all its
    non-hub members.
    """
    non_hub_members = members.filter("size > 2 AND doc_id != hub")
    unmatched_members = materialize(
        non_hub_members.join(star_edges, ["doc_id", "hub"], "left_anti")
    )
    unmatched_weights = materialize(
        unmatched_members.groupBy("bucket").agg(F.sum("weight").alias("stray_total"))
    )

    def build_partition_exprs(total_col: str) -> tuple[str, str]:
        num_partitions = f"ceil({total_col} / {TILE_SHINGLES})"
        return (
            f"pmod(xxhash64(doc_id), {num_partitions})",
            f"explode(sequence(0, {num_partitions} - 1))",
        )

    (hashed_row, all_rows), (hashed_column, all_columns) = build_partition_exprs(
        "stray_total"
    ), build_partition_exprs("total")
    tiled_sides = [
        skew_join(side, unmatched_weights, ["bucket"], "inner").selectExpr(
            "doc_id",
            "bucket",
            f"{row_expr} AS row",
            f"{column_expr} AS column",
            f"{is_unmatched} AS stray",
        )
        for side, row_expr, column_expr, is_unmatched in (
            (unmatched_members, hashed_row, all_columns, "true"),
            (non_hub_members, all_rows, hashed_column, "false"),
        )
    ]
    tiles = (
        tiled_sides[0]
        .union(tiled_sides[1])
        .join(shingle_sets, "doc_id")
        .groupBy("bucket", "row", "column")
    )
    return tiles.applyInArrow(
        lambda tile: _find_spanning_edges(percent, tile), "doc_id long, hub long"
    )


def _find_spanning_edges(percent: int, tile: pa.Table) -> pa.Table:
    shingles = tile["shingles"].combine_chunks()
    sizes = shingles.value_lengths().to_numpy().astype(np.int64)
    is_unmatched = tile["stray"].to_numpy()
    overlaps = np.zeros((is_unmatched.sum(), (~is_unmatched).sum()))
    for incidence in _iter_incidence_blocks(shingles):
        overlaps += incidence[is_unmatched] @ incidence[~is_unmatched].T
    is_similar = (100 + percent) * overlaps >= percent * np.add.outer(
        sizes[is_unmatched], sizes[~is_unmatched]
    )
    doc_ids, nodes = np.unique(tile["doc_id"].to_numpy(), return_inverse=True)
    left, right = np.nonzero(is_similar)
    roots = doc_ids[
        union_sets(
            np.arange(len(doc_ids)),
            nodes[is_unmatched][left],
            nodes[~is_unmatched][right],
        )
    ]
    return pa.table(
        {"doc_id": doc_ids[roots != doc_ids], "hub": roots[roots != doc_ids]}
    )


def _iter_incidence_blocks(shingle_sets: pa.ListArray) -> Iterator[np.ndarray]:
    """Yield the set-by-shingle incidence matrix in column blocks, omitting unshared shingles."""
    values = shingle_sets.flatten().to_numpy()
    order = np.argsort(values)
    is_run_start = run_start_mask(values[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    rows = get_parent_indices(shingle_sets.offsets.to_numpy())[order[is_shared]]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    block_starts = np.flatnonzero(
        run_start_mask(columns // _COLUMN_BATCH_SIZE)
    ).tolist()
    for start, end in zip(block_starts, [*block_starts[1:], len(columns)]):
        incidence = np.zeros(
            (len(shingle_sets), columns[end - 1] % _COLUMN_BATCH_SIZE + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] % _COLUMN_BATCH_SIZE] = 1
        yield incidence
