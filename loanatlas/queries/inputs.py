"""Input loading and setup helpers shared by the queries."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanatlas import schemas
from loanatlas.functions.dates import get_due_month_ends
from loanatlas.operators.assignment import SectorMap
from loanatlas.operators.catalogue import unpivot_slots
from loanatlas.operators.cleaning import CLIENT_KEY, build_clients
from loanatlas.operators.columns import conform_to_schema
from loanatlas.operators.polygons import build_polygons
from loanatlas.plans.warehouse import Warehouse
from loanatlas.scratch import (
    run_concurrently,
    new_scratch_path,
    materialize_unless_scan,
)
from loanatlas.sources.extracts import ParquetSource
from loanatlas.sources.sector_export import restore_export

# Default as-of date for the queries.
DEFAULT_RUN_DAY = date(2026, 2, 10)
ALL_CLOSINGS = None

# A report's input: a folder of source tables, or a warehouse of tables published by the jobs.
Origin = str | Warehouse

MAP_TABLES = ("map_layers", "map_features")


def read(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return ParquetSource(spark, folder).read(table_name)


def get_latest_closing(run_day: date) -> list[date]:
    """Return the latest due month end as a single-element list."""
    return get_due_month_ends(run_day)[-1:]


def load_clients(
    spark: SparkSession,
    origin: Origin,
    month_ends: Iterable[date] | None,
    columns: Sequence[str],
) -> DataFrame:
    """Load the client key and requested columns for the given month ends (all if ``None``)."""
    if isinstance(origin, Warehouse):
        return origin.clients_at(month_ends).select(*CLIENT_KEY, *columns)
    return build_clients(read(spark, origin, "credit_snapshots"), month_ends, columns)


def load_polygons(spark: SparkSession, origin: Origin) -> DataFrame:
    """Read the sector polygons from a warehouse, or build them from the source vertices."""
    if isinstance(origin, Warehouse):
        return origin.sectors.required().read()
    return build_polygons(read(spark, origin, "sector_vertices"))


def load_agencies(spark: SparkSession, origin: Origin) -> DataFrame:
    """Load the agencies; a warehouse contains only those that are branches."""
    if isinstance(origin, Warehouse):
        return conform_to_schema(origin.branches.read(), schemas.AGENCIES)
    return read(spark, origin, "agencies")


def load_promoters(spark: SparkSession, origin: Origin) -> DataFrame:
    """Load the promoter catalogue, unpivoted to one row per slot."""
    if isinstance(origin, Warehouse):
        return origin.promoters.read()
    return unpivot_slots(ParquetSource(spark, origin).read_as_found("promoter_wide"))


def load_clients_and_sectors(
    spark: SparkSession,
    origin: Origin,
    month_ends: Iterable[date],
    client_columns: Sequence[str],
    sector_attributes: Sequence[str] = (),
) -> tuple[DataFrame, SectorMap]:
    """Run :func:`load_clients` and concurrently load the sectors with the given attributes."""

    def load_sector_map() -> SectorMap:
        polygons = load_polygons(spark, origin).selectExpr(
            "gforms", "ring", *sector_attributes
        )
        return SectorMap.of(materialize_unless_scan(polygons))

    clients, sectors = run_concurrently(
        spark,
        lambda: materialize_unless_scan(
            load_clients(spark, origin, month_ends, client_columns)
        ),
        load_sector_map,
    )
    return clients, sectors


def restore_fallback_export(spark: SparkSession, folder: str) -> str:
    """Restore the archived fallback export to files, byte for byte, and return its path."""
    return restore_export(
        read(spark, folder, "sector_csv_lines"), new_scratch_path(spark, "export")
    )


def create_temp_warehouse(
    spark: SparkSession, folder: str, *seed_tables: str
) -> Warehouse:
    """Create a temporary warehouse seeded with the named tables from ``folder``."""
    return Warehouse.temporary(spark).inherit(
        ParquetSource(spark, folder), *seed_tables
    )
