"""Cluster sectors with similar portfolios using k-means.

Clusters are initialized as equal-sized buckets by arrears rate, the split an analyst would make by
hand, and each iteration can only improve on it. This also makes the result deterministic. MLlib's
KMeans does not accept initial centroids, so each iteration is a plain aggregation that returns one
row per cluster.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row

from loanatlas.errors import JobError
from loanatlas.functions import risk
from loanatlas.functions.sql import to_select_exprs, to_aliased_columns
from loanatlas.operators.ordering import with_running_columns
from loanatlas.scratch import materialize, materialize_with_metrics

FEATURES = {
    "tasa_mora": "tasa_mora",
    "mora_share": f"{risk.sum_arrears_counts()} / clientes",
    "castigo_share": "castigado / clientes",
    "colocacion_share": "colocacion / clientes",
}
# Stop iterating once at most this fraction of sectors would be reassigned to another cluster.
CONVERGENCE_THRESHOLD = 0.01
# Each iteration lowers the sum of squares, so this limit can only be reached through rounding error.
MAX_PASSES = 1_000


def segment_sectors(portfolio_df: DataFrame, num_segments: int = 4) -> DataFrame:
    """Assign a ``segment`` to each sector with clients, numbered by ascending mean arrears rate.

    Features are scaled by their standard deviation, and constant features are ignored.
    """
    sectors_df, metrics = materialize_with_metrics(
        portfolio_df.filter("clientes > 0").selectExpr(
            "gforms", *to_select_exprs(**FEATURES)
        ),
        total="count(*)",
        **{
            name: f"IF(min({name}) < max({name}), stddev_pop({name}), NULL)"
            for name in FEATURES
        },
    )
    features = [f"{name} / {metrics[name]}D" for name in FEATURES if metrics[name]]
    if not features:
        return sectors_df.selectExpr("*", "0 AS segment")

    # Invariant: ``segment_expr`` assigns each sector a cluster, and ``clusters`` holds their stats.
    ranked_df = materialize(
        with_running_columns(sectors_df, (), ["tasa_mora", "gforms"], "place")
    )
    segment_expr = _assign_equal_groups(metrics["total"], num_segments)
    clusters = _summarise_groups(
        ranked_df,
        features,
        f"struct(0D AS distance, {segment_expr} AS label)",
        segment_expr,
    )
    for iteration in range(MAX_PASSES):
        centroids = _update_centroids(clusters, num_segments)
        nearest_expr = _find_nearest_centroid(features, centroids)
        new_clusters = _summarise_groups(
            ranked_df, features, nearest_expr, segment_expr
        )
        num_reassigned = sum(cluster.newcomers for cluster in new_clusters)
        # The initial buckets may separate identical sectors, so never return them as the result.
        if (
            iteration
            and len(centroids) == len(clusters)
            and num_reassigned <= CONVERGENCE_THRESHOLD * metrics["total"]
        ):
            return sectors_df.selectExpr("*", f"{segment_expr} AS segment")
        label_mapping = ", ".join(
            f"{cluster.label}, {index}" for index, cluster in enumerate(new_clusters)
        )
        segment_expr = f"map({label_mapping})[{nearest_expr}.label]"
        clusters = new_clusters
    raise JobError(f"the segments did not settle within {MAX_PASSES} passes")


def _assign_equal_groups(num_sectors: int, num_segments: int) -> str:
    """Build an expression that buckets sectors evenly by rank (``place``), larger buckets first."""
    bucket_size, remainder = divmod(num_sectors, num_segments)
    upper_bounds = [
        bucket * bucket_size + min(bucket, remainder)
        for bucket in range(1, num_segments)
    ]
    return " + ".join(["0", *(f"int(place > {bound})" for bound in upper_bounds)])


def _find_nearest_centroid(
    features: Sequence[str], centroids: Sequence[Sequence[float]]
) -> str:
    """Build a struct expression with the nearest centroid's squared ``distance`` and ``label``."""
    candidates = []
    for label, centroid in enumerate(centroids):
        squared_distance = " + ".join(
            f"pow({feature} - {value}D, 2)"
            for feature, value in zip(features, centroid)
        )
        candidates.append(f"struct({squared_distance} AS distance, {label} AS label)")
    return f"array_min(array({', '.join(candidates)}))"


def _summarise_groups(
    sectors_df: DataFrame, features: Sequence[str], assignment: str, prev_label: str
) -> list[Row]:
    """Collect each cluster's mean, reassignment count and farthest point, by ascending arrears rate."""
    cluster_aggs = to_aliased_columns(
        rate="avg(tasa_mora)",
        mean=f"array({', '.join(f'avg({feature})' for feature in features)})",
        newcomers=f"count_if(label != {prev_label})",
        worst=f"max(struct(distance, array({', '.join(features)}) AS point))",
        is_mixed=" OR ".join(
            f"min({feature}) < max({feature})" for feature in features
        ),
    )
    clusters_df = (
        sectors_df.selectExpr("*", f"inline(array({assignment}))")
        .groupBy("label")
        .agg(*cluster_aggs)
    )
    return sorted(
        clusters_df.collect(), key=lambda cluster: (cluster.rate, cluster.mean)
    )


def _update_centroids(
    clusters: Sequence[Row], num_segments: int
) -> list[Sequence[float]]:
    """Return the cluster means, reseeding empty clusters from the others' farthest points."""
    outliers = sorted(
        (cluster.worst for cluster in clusters if cluster.is_mixed), reverse=True
    )
    return [
        *(cluster.mean for cluster in clusters),
        *(outlier.point for outlier in outliers),
    ][:num_segments]
