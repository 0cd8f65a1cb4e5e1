"""Connected components of a graph of any size and diameter.

Each iteration partitions the edges by one endpoint, and each task finds local components with
union-find. A node in several local components links them, and those links form the contracted graph
for the next iteration. The partitioning endpoint is chosen with a new hash seed each time, as in
randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis",
2020), which removes a constant fraction of the nodes even from a single long chain.

The result is correct for any edge partitioning, so Spark may split a high-degree node's edges.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanatlas.kernels.arrays import coalesce_batches, get_group_ids
from loanatlas.kernels.union_find import union_sets
from loanatlas.operators.skew import skew_join
from loanatlas.scratch import materialize, materialize_with_metrics

# Approximate size in bytes of each union-find edge batch, regardless of partition size.
PIECE_BYTES = 16 << 20


def connected_components(edges: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has the columns ``node`` and ``other``. Each combination of the non-null ``group_keys``
    columns is a separate graph. Nodes with only self-loops are omitted.
    """
    return _contract_graph(edges, group_keys, seed=0)


def _contract_graph(
    edges: DataFrame, group_keys: Sequence[str], seed: int
) -> DataFrame:
    local_components = _pieces(
        edges.filter("node != other").select(*group_keys, "node", "other"),
        group_keys,
        seed,
    )
    nodes, observed = materialize_with_metrics(
        local_components.groupBy(*group_keys, "node").agg(
            F.collect_set("piece").alias("pieces")
        ),
        shared="count_if(size(pieces) > 1)",
    )
    labelled = nodes.selectExpr(*group_keys, "node", "array_min(pieces) AS piece")
    if not observed["shared"]:
        return labelled.withColumnRenamed("piece", "root")
    contracted_edges = nodes.selectExpr(
        *group_keys, "array_min(pieces) AS node", "explode(pieces) AS other"
    )
    roots = _contract_graph(contracted_edges, group_keys, seed + 1).withColumnRenamed(
        "node", "piece"
    )
    joined = skew_join(labelled, roots, [*group_keys, "piece"])
    return materialize(
        joined.selectExpr(*group_keys, "node", "coalesce(root, piece) AS root")
    )


def _pieces(edges: DataFrame, group_keys: Sequence[str], seed: int) -> DataFrame:
    """Return a row per node and local component (``piece``), identified by its smallest node."""

    def find_local_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, PIECE_BYTES):
            yield from _union_find(
                pa.Table.from_batches([batch]), group_keys
            ).to_batches()

    anchor_expr = (
        f"IF(xxhash64({seed}, node) < xxhash64({seed}, other), node, other) AS anchor"
    )
    partitioned = edges.selectExpr("*", anchor_expr).hint(
        "rebalance", *group_keys, "anchor"
    )
    schema = edges.withColumnRenamed("other", "piece").schema
    # Sort on all columns so that a retried task produces the same batches and local components.
    return partitioned.sortWithinPartitions(
        *group_keys, "anchor", "node", "other"
    ).mapInArrow(find_local_components, schema)


def _union_find(edges: pa.Table, group_keys: Sequence[str]) -> pa.Table:
    key_columns = [*group_keys, "node"]
    endpoints = pa.concat_tables(
        edges.select([*group_keys, endpoint])
        .rename_columns(key_columns)
        .cast(edges.select(key_columns).schema)
        for endpoint in ("node", "other")
    )
    order = pc.sort_indices(
        endpoints, [(name, "ascending") for name in key_columns]
    ).to_numpy()
    node_ids = np.empty(len(order), dtype=np.int64)
    node_ids[order] = get_group_ids(endpoints.take(order), key_columns)
    nodes = endpoints.take(np.unique(node_ids, return_index=True)[1])
    root_ids = union_sets(np.arange(nodes.num_rows), *np.split(node_ids, 2))
    return nodes.append_column("piece", nodes["node"].take(root_ids))
