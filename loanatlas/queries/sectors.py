"""Queries for sector polygons and client-to-sector assignment."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanatlas import schemas
from loanatlas.functions.dates import get_due_month_ends
from loanatlas.operators import polygons, quality, territory
from loanatlas.operators.assignment import ASSIGNMENT_COLUMNS
from loanatlas.operators.cleaning import POSITION_COLUMNS
from loanatlas.operators.overlaps import find_overlaps
from loanatlas.plans.sectors import open_export
from loanatlas.plans.warehouse import Warehouse
from loanatlas.queries.inputs import (
    DEFAULT_RUN_DAY,
    Origin,
    load_clients_and_sectors,
    get_latest_closing,
    load_polygons,
    read,
    restore_fallback_export,
)
from loanatlas.scratch import materialize_with_metrics
from loanatlas.sources.extracts import ParquetSource

log = logging.getLogger(__name__)


def sector_csv_read(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the fallback CSV export into typed vertex rows."""
    vertices, _ = open_export(spark, restore_fallback_export(spark, folder))
    return vertices


def sector_source_probe(spark: SparkSession, folder: str) -> DataFrame:
    """Check that the sector source is readable; return its size, columns and five sample rows."""
    return quality.probe_table(
        ParquetSource(spark, folder).read_as_found("sector_vertices")
    )


def sector_ring_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each sector's vertices, in drawing order, form a valid polygon."""
    return polygons.build_outlines(read(spark, folder, "sector_vertices")).select(
        "gforms", "source_rows", "unusable_rows", "ring_points", "was_closed", "verdict"
    )


def get_sector_polygons(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and return the polygon table, replacing self-intersecting rings with convex hulls."""
    table = Warehouse.temporary(spark).sectors
    polygon_count = table.replace(load_polygons(spark, folder))
    log.info("%d polygons built", polygon_count)
    return table.read().drop("ring")


def compare_sector_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the sectors in the fallback export with those in the primary source."""
    fallback_vertices, _ = open_export(spark, restore_fallback_export(spark, folder))
    return polygons.compare_sources(
        load_polygons(spark, folder), polygons.build_polygons(fallback_vertices)
    )


def get_sector_assignments(
    spark: SparkSession, origin: Origin, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Assign each client a sector per month end by location, falling back to promoter code."""
    clients, sectors = load_clients_and_sectors(
        spark,
        origin,
        get_due_month_ends(run_day),
        ASSIGNMENT_COLUMNS,
        schemas.SECTOR_LABELS,
    )
    assignments, row_counts = materialize_with_metrics(
        sectors.assign(clients).drop(*ASSIGNMENT_COLUMNS),
        assigned="count(gforms)",
        total="count(*)",
    )
    log.info("%(assigned)d of %(total)d rows assigned to a sector", row_counts)
    return sectors.describe_clients(assignments, schemas.SECTOR_LABELS)


def compute_sector_coverage(
    spark: SparkSession, origin: Origin, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Compute sector assignment coverage per month end and branch, with unassigned reasons."""
    columns = (*ASSIGNMENT_COLUMNS, "cod_sucursal", "capital_concedido")
    clients, sectors = load_clients_and_sectors(
        spark, origin, get_due_month_ends(run_day), columns
    )
    return territory.coverage(sectors.assign(clients))


def find_sector_overlaps(
    spark: SparkSession, origin: Origin, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Find pairs of overlapping sectors and the clients located in both."""
    clients, sectors = load_clients_and_sectors(
        spark,
        origin,
        get_latest_closing(run_day),
        (*POSITION_COLUMNS, "capital_concedido"),
    )
    return find_overlaps(sectors, clients)


def find_nearest_sectors(
    spark: SparkSession, origin: Origin, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Find the nearest sector for each geolocated client outside all sectors."""
    clients, sectors = load_clients_and_sectors(
        spark, origin, get_latest_closing(run_day), POSITION_COLUMNS
    )
    return territory.suggest_sectors(clients, sectors)
