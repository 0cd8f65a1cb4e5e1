"""DBSCAN clustering of clients: cluster labels, parameter sensitivity and lineage."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from loanatlas.functions.dates import date_literal
from loanatlas.functions.geo import ROW_POSITION, centroid
from loanatlas.functions.sql import to_select_exprs, to_column_map, to_aliased_columns
from loanatlas.operators.dbscan import (
    LOCATION_KEY,
    DensityParams,
    cluster_locations,
    count_neighbours,
    aggregate_locations,
    label_locations,
    build_location_key,
)
from loanatlas.operators.skew import equi_join, skew_join
from loanatlas.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_unless_scan,
)

NOISE = -1
CLUSTER_KEY = ("gforms", "cluster_id")
_SECTOR_KEY = ("gforms",)
# A client has one row per closing date, so the window partitions stay small.
_LATEST_FIRST_WINDOW = (
    "OVER (PARTITION BY dpi, gforms, tiene_coordenadas ORDER BY fecha DESC)"
)


def with_next_closing(assigned: DataFrame) -> DataFrame:
    """Add ``next_fecha``, the client's next closing date with the same sector and coordinates flag."""
    return assigned.selectExpr("*", f"lag(fecha) {_LATEST_FIRST_WINDOW} AS next_fecha")


def anchor_clients(assigned: DataFrame, as_of: date | None = None) -> DataFrame:
    """Give each polygon-assigned row the location key of the client's latest row in that sector.

    The latest row is flagged ``is_point``. Counting each client once, rather than once per closing,
    prevents three months of data from tripling the density.

    The output of :func:`with_next_closing` can be anchored ``as_of`` any closing date without a
    shuffle. Only the latest rows up to that date are then returned, which include all points and
    all rows for that closing.
    """
    by_polygon = "tiene_coordenadas AND gforms IS NOT NULL"
    location_exprs = {
        name: f"IF({by_polygon}, {expr}, NULL)"
        for name, expr in build_location_key(ROW_POSITION).items()
    }
    if as_of is not None:
        cutoff = date_literal(as_of)
        latest = assigned.filter(
            f"fecha <= {cutoff} AND (next_fecha IS NULL OR next_fecha > {cutoff})"
        )
        return latest.selectExpr(
            "*", *to_select_exprs(**location_exprs, is_point=by_polygon)
        )
    anchor_exprs = {
        name: f"first({expr}) {_LATEST_FIRST_WINDOW}"
        for name, expr in location_exprs.items()
    }
    is_point = f"{by_polygon} AND row_number() {_LATEST_FIRST_WINDOW} = 1"
    return assigned.selectExpr("*", *to_select_exprs(**anchor_exprs, is_point=is_point))


def _aggregate_sector_locations(anchored: DataFrame) -> DataFrame:
    return aggregate_locations(anchored.filter("is_point"), _SECTOR_KEY, "dpi")


def measure_density(
    anchored: DataFrame, params: DensityParams = DensityParams()
) -> DataFrame:
    """For each sector and client, count that sector's clients within the radius."""
    anchored = materialize_unless_scan(anchored)
    counts = count_neighbours(
        _aggregate_sector_locations(anchored), _SECTOR_KEY, params.radius_m
    )
    return skew_join(
        anchored.filter("is_point"), counts, [*_SECTOR_KEY, *LOCATION_KEY], "inner"
    ).selectExpr(
        *("gforms", "dpi", "fecha", "latitud", "longitud", "neighbours"),
        f"neighbours >= {params.min_points} AS is_core",
    )


def label_clients(
    anchored: DataFrame, params: DensityParams = DensityParams()
) -> DataFrame:
    """Cluster each sector and add ``cluster_id`` and ``role`` to all anchored rows.

    A client has the same label for every closing in the sector. Unclustered rows are labelled noise.
    """
    anchored = materialize_unless_scan(anchored)
    labels = label_locations(_aggregate_sector_locations(anchored), _SECTOR_KEY, params)
    return skew_join(anchored, labels, [*_SECTOR_KEY, *LOCATION_KEY]).selectExpr(
        *anchored.columns,
        f"coalesce(cluster_id, {NOISE}) AS cluster_id",
        "CASE is_core WHEN true THEN 'core' WHEN false THEN 'border' ELSE 'noise' END AS role",
    )


def compare_densities(
    anchored: DataFrame, param_sets: Sequence[DensityParams]
) -> DataFrame:
    """Count clusters and core, border and noise points across all sectors for each parameter set."""
    anchored, observed = materialize_with_metrics(
        anchored.filter("is_point"), points="count(*)"
    )
    clusters = (
        cluster_locations(
            _aggregate_sector_locations(anchored), _SECTOR_KEY, param_sets
        )
        .groupBy(*DensityParams._fields, *_SECTOR_KEY, "seed")
        .agg(
            *to_aliased_columns(
                cores="sum(IF(is_core, weight, 0))",
                borders="sum(IF(is_core, 0, weight))",
            )
        )
        .drop(*_SECTOR_KEY, "seed")
    )
    zero_counts = anchored.sparkSession.sql(
        "VALUES "
        + ", ".join(
            f"({radius}, {min_points}, 0L, 0L)" for radius, min_points in param_sets
        )
    )
    aggregations = to_aliased_columns(
        clusters="count_if(cores > 0)",
        core_points="sum(cores)",
        border_points="sum(borders)",
        noise_points=f"{observed['points']} - sum(cores + borders)",
        largest_core="max(cores)",
    )
    return (
        clusters.union(zero_counts).groupBy(*DensityParams._fields).agg(*aggregations)
    )


def cluster_country(
    located: DataFrame, params: DensityParams = DensityParams()
) -> DataFrame:
    """Cluster clients' latest positions, ignoring sector boundaries, and return one row per cluster."""
    points = materialize(
        located.groupBy("dpi")
        .agg(
            *to_aliased_columns(
                **{name: f"max_by({name}, fecha)" for name in (*ROW_POSITION, "gforms")}
            )
        )
        .withColumns(to_column_map(**build_location_key(ROW_POSITION)))
    )
    clustered = cluster_locations(aggregate_locations(points, (), "dpi"), (), [params])
    aggregations = to_aliased_columns(
        clientes="count(*)",
        core_points="count_if(is_core)",
        sectors="count(DISTINCT gforms)",
        unassigned="count_if(gforms IS NULL)",
        **centroid(ROW_POSITION),
    )
    labels = clustered.selectExpr(*LOCATION_KEY, "is_core", "seed AS first_dpi")
    return (
        skew_join(points, labels, LOCATION_KEY, "inner")
        .groupBy("first_dpi")
        .agg(*aggregations)
    )


def trace_lineage(
    sector_clients: DataFrame,
    closings: Sequence[date],
    params: DensityParams = DensityParams(),
) -> DataFrame:
    """Cluster each closing independently and match clusters in consecutive closings by shared clients.

    An unmatched cluster appears once, with null on the other side.
    """
    group_keys = ("fecha", *_SECTOR_KEY)
    points = materialize(
        sector_clients.withColumns(to_column_map(**build_location_key(ROW_POSITION)))
    )
    labels = label_locations(
        aggregate_locations(points, group_keys, "dpi"), group_keys, params
    )
    dates = list(map(date_literal, closings))
    transition_structs = ", ".join(
        f"""IF(fecha IN ({from_date}, {to_date}), named_struct(
            'from_fecha', {from_date},
            'from_cluster', IF(fecha = {from_date}, cluster_id, NULL),
            'to_cluster', IF(fecha = {to_date}, cluster_id, NULL)
        ), NULL)""" for from_date, to_date in zip(dates, dates[1:])
    )
    transition_key = ("from_fecha", *_SECTOR_KEY)
    transitions = materialize(
        skew_join(points, labels, [*group_keys, *LOCATION_KEY], "inner")
        .selectExpr(
            *_SECTOR_KEY, "dpi", f"inline(array_compact(array({transition_structs})))"
        )
        .groupBy(*transition_key, "dpi")
        .agg(
            *to_aliased_columns(
                from_cluster="max(from_cluster)", to_cluster="max(to_cluster)"
            )
        )
        .groupBy(*transition_key, "from_cluster", "to_cluster")
        .agg(
            *to_aliased_columns(
                clients="count(*)", shared="count(from_cluster, to_cluster)"
            )
        )
    )
    with_sizes = transitions
    for side in ("from", "to"):
        join_keys = [*transition_key, f"{side}_cluster"]
        totals = to_aliased_columns(
            **{f"{side}_size": "sum(clients)", f"{side}_shared": "sum(shared)"}
        )
        with_sizes = equi_join(
            with_sizes, transitions.groupBy(*join_keys).agg(*totals), join_keys
        )
    return with_sizes.filter(
        "shared > 0 OR coalesce(from_shared, to_shared) = 0"
    ).select(
        *transition_key, "from_cluster", "to_cluster", "shared", "from_size", "to_size"
    )
