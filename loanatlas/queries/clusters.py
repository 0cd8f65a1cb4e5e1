"""Queries for density-based client clustering, cluster metrics and the month-end pipeline."""

from collections.abc import Sequence
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanatlas.errors import MissingLayerError, NoClustersError
from loanatlas.functions.dates import get_due_month_ends
from loanatlas.operators import cluster_metrics as metrics
from loanatlas.operators import cluster_reports as reports
from loanatlas.operators import clusters
from loanatlas.operators.assignment import ASSIGNMENT_COLUMNS
from loanatlas.operators.cleaning import (
    AMOUNT_COLUMNS,
    POSITION_COLUMNS,
    CREDIT_STATE_COLUMNS,
)
from loanatlas.operators.clusters import CLUSTER_KEY
from loanatlas.operators.dbscan import DensityParams
from loanatlas.plans.archive import Archive, archive_reports, summarise_archive
from loanatlas.plans.clusters import CLIENT_COLUMNS, REPORT_METRICS, analyse_clusters
from loanatlas.plans.credits import backfill_credits
from loanatlas.plans.month_end import run_month_end
from loanatlas.plans.warehouse import Warehouse
from loanatlas.queries.inputs import (
    MAP_TABLES,
    DEFAULT_RUN_DAY,
    Origin,
    load_clients_and_sectors,
    load_clients,
    load_polygons,
    create_temp_warehouse,
)
from loanatlas.scratch import run_concurrently, materialize, new_scratch_path
from loanatlas.sources.extracts import ParquetSource

SWEEP_PARAMS = [
    DensityParams(radius, min_points)
    for radius in (50, 100, 150)
    for min_points in (5, 8, 12)
]

MONTH_END_METRICS = {
    "credit_refresh": (
        "records_extracted",
        "records_loaded",
        "records_dropped",
        "with_coordinates",
    ),
    "cluster_analysis": REPORT_METRICS,
}


def _load_clients_in_sectors(
    spark: SparkSession, origin: Origin, run_day: date, columns: Sequence[str] = ()
) -> DataFrame:
    """Load client rows located inside a sector, with their coordinates and any extra columns."""
    clients, sectors = load_clients_and_sectors(
        spark, origin, get_due_month_ends(run_day), (*POSITION_COLUMNS, *columns)
    )
    return sectors.inside_sectors(clients)


def _load_all_clients_with_sector(
    spark: SparkSession, origin: Origin, run_day: date, columns: Sequence[str] = ()
) -> DataFrame:
    """Load all client rows and assign sectors by location, falling back to promoter code."""
    clients, sectors = load_clients_and_sectors(
        spark, origin, get_due_month_ends(run_day), (*ASSIGNMENT_COLUMNS, *columns)
    )
    return sectors.assign(clients)


def _label_clusters(assigned_clients: DataFrame) -> DataFrame:
    return clusters.label_clients(clusters.anchor_clients(assigned_clients))


def cluster_analysis(
    spark: SparkSession, folder: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Run the cluster analysis and return the published table, empty if no clusters are found."""
    warehouse = Warehouse.temporary(spark)
    clients, *_ = run_concurrently(
        spark,
        lambda: materialize(
            load_clients(spark, folder, get_due_month_ends(run_day), CLIENT_COLUMNS)
        ),
        lambda: warehouse.sectors.replace(load_polygons(spark, folder)),
        lambda: warehouse.inherit(ParquetSource(spark, folder), *MAP_TABLES),
    )
    with suppress(NoClustersError, MissingLayerError):
        analyse_clusters(
            warehouse, get_due_month_ends(run_day), run_day, clients=clients
        )
    return warehouse.clusters.read()


def month_end_run(
    spark: SparkSession, folder: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Run both month-end jobs and return their input and output metrics."""
    warehouse = create_temp_warehouse(spark, folder, *MAP_TABLES)
    try:
        run_metrics = run_month_end(
            ParquetSource(spark, folder), warehouse, run_day
        ).figures
    except (NoClustersError, MissingLayerError) as error:
        run_metrics = error.figures
    values_sql = ", ".join(
        f"('{job}', '{metric}', {run_metrics[metric]}L)"
        for job, metric_names in MONTH_END_METRICS.items()
        for metric in metric_names
    )
    return spark.sql(f"VALUES {values_sql} AS figures(job, metric, value)")


def client_density(
    spark: SparkSession, origin: Origin, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Count each client's same-sector neighbours within 100 metres."""
    return clusters.measure_density(
        clusters.anchor_clients(_load_clients_in_sectors(spark, origin, run_day))
    )


def client_clusters(
    spark: SparkSession, origin: Origin, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Return each client's cluster within their sector and DBSCAN role (core, border or noise)."""
    points = _label_clusters(_load_clients_in_sectors(spark, origin, run_day)).filter(
        "is_point"
    )
    return points.select("gforms", "dpi", "cluster_id", "role")


def cluster_membership(
    spark: SparkSession, origin: Origin, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Return each cluster's members per month end, for drilling down into cluster metrics."""
    labelled = _label_clusters(
        _load_clients_in_sectors(spark, origin, run_day, CREDIT_STATE_COLUMNS)
    )
    members = labelled.filter(f"cluster_id != {clusters.NOISE}")
    return members.select(*CLUSTER_KEY, "fecha", "dpi", "role", *CREDIT_STATE_COLUMNS)


def cluster_month_metrics(
    spark: SparkSession, origin: Origin, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Compute portfolio metrics per cluster and month over the three-month window."""
    return metrics.compute_monthly_metrics(
        _label_clusters(
            _load_clients_in_sectors(spark, origin, run_day, CREDIT_STATE_COLUMNS)
        ),
        get_due_month_ends(run_day),
    )


def cluster_trends(
    spark: SparkSession, origin: Origin, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Compute trends, volatility, retention and churn per cluster over the three-month window."""
    labelled = _label_clusters(
        _load_clients_in_sectors(spark, origin, run_day, AMOUNT_COLUMNS)
    )
    trends = metrics.with_trends(
        metrics.compute_monthly_metrics(
            labelled, get_due_month_ends(run_day), metrics.FINANCIAL_METRICS
        )
    )
    return trends.selectExpr(*CLUSTER_KEY, *metrics.build_trend_columns(metrics.MONTHS))


def cluster_categories(
    spark: SparkSession, origin: Origin, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Return each cluster's category and impact level."""
    classified = reports.classify_clusters(
        _label_clusters(
            _load_clients_in_sectors(spark, origin, run_day, CREDIT_STATE_COLUMNS)
        ),
        get_due_month_ends(run_day),
    )
    return classified.select(*CLUSTER_KEY, "categoria", "nivel_impacto")


def cluster_circles(
    spark: SparkSession, origin: Origin, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Build the circle geometry that represents each cluster on the map."""
    monthly_centroids = metrics.compute_monthly_metrics(
        _label_clusters(_load_clients_in_sectors(spark, origin, run_day)),
        get_due_month_ends(run_day),
        metrics.CENTROID,
    )
    return metrics.with_circles(metrics.pivot_by_month(monthly_centroids)).selectExpr(
        *(*CLUSTER_KEY, *metrics.CENTROID, "radio_metros"),
        *("min_lon", "max_lon", "min_lat", "max_lat", "geometria", "srid"),
    )


def cluster_exact_retention(
    spark: SparkSession, origin: Origin, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Compute client-level retention per cluster; the cluster table only compares client counts."""
    return reports.compute_exact_retention(
        _label_clusters(_load_all_clients_with_sector(spark, origin, run_day)),
        get_due_month_ends(run_day)[-1],
    )


def cluster_circle_fit(
    spark: SparkSession, origin: Origin, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Measure how well each map circle fits its cluster."""
    return reports.compute_circle_fit(
        _label_clusters(_load_all_clients_with_sector(spark, origin, run_day)),
        get_due_month_ends(run_day),
    )


def cluster_parameter_sweep(
    spark: SparkSession, origin: Origin, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Compare nine combinations of DBSCAN radius and minimum points for parameter tuning."""
    return clusters.compare_densities(
        clusters.anchor_clients(_load_clients_in_sectors(spark, origin, run_day)),
        SWEEP_PARAMS,
    )


def cross_sector_clusters(
    spark: SparkSession, origin: Origin, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Find clusters nationwide, including those that per-sector clustering splits or misses."""
    clients, sectors = load_clients_and_sectors(
        spark, origin, get_due_month_ends(run_day), POSITION_COLUMNS
    )
    return clusters.cluster_country(
        sectors.grid.locate(clients.filter("tiene_coordenadas"))
    )


def cluster_lineage(
    spark: SparkSession, origin: Origin, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Cluster each month end and track how clusters continue, split, merge, appear or disappear."""
    return clusters.trace_lineage(
        _load_clients_in_sectors(spark, origin, run_day), get_due_month_ends(run_day)
    )


def branch_priority_clusters(
    spark: SparkSession, origin: Origin, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Return the five highest-priority clusters per branch."""
    columns = (*POSITION_COLUMNS, *CREDIT_STATE_COLUMNS)
    clients, sectors = load_clients_and_sectors(
        spark, origin, get_due_month_ends(run_day), columns, ["cod_sucursal"]
    )
    labelled = _label_clusters(sectors.inside_sectors(clients))
    return reports.rank_priority_clusters(
        reports.classify_clusters(labelled, get_due_month_ends(run_day)), sectors
    )


def collection_visit_list(
    spark: SparkSession, origin: Origin, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """List each promoter's clients in arrears, ranked in visit order."""
    labelled = _label_clusters(
        _load_all_clients_with_sector(
            spark, origin, run_day, (*CREDIT_STATE_COLUMNS, "tel_principal")
        )
    )
    month_ends = get_due_month_ends(run_day)
    return reports.build_visit_list(
        labelled, reports.classify_clusters(labelled, month_ends), month_ends[-1]
    )


def report_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the reports for every month end in the source and summarise them per sector."""
    warehouse = Warehouse.temporary(spark)
    archive = Archive(spark, new_scratch_path(spark, "archive"))
    run_concurrently(
        spark,
        lambda: backfill_credits(ParquetSource(spark, folder), warehouse),
        lambda: warehouse.sectors.replace(load_polygons(spark, folder)),
    )
    archive_reports(warehouse, archive)
    return summarise_archive(archive)
