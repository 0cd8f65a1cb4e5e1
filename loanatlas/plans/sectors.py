"""Job that loads the sector boundaries and publishes them to the map."""

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from loanatlas import schemas
from loanatlas.errors import summarize_error
from loanatlas.operators.columns import Drift, require_columns
from loanatlas.operators.features import SECTOR_LAYER, build_sector_features
from loanatlas.operators.polygons import build_polygons
from loanatlas.plans.layers import replace_layer, require_layer
from loanatlas.plans.tracker import Job, JobReport
from loanatlas.plans.warehouse import Warehouse
from loanatlas.sources.deadline import extract_with_timeout
from loanatlas.sources.extracts import Source
from loanatlas.sources.sector_export import read_export_columns, read_export

log = logging.getLogger(__name__)

PRIMARY_TIMEOUT_SECONDS = 30.0
_REQUIRED_VERTEX_COLUMNS = ("gforms", "id_sector", "lon", "lat")


def open_export(spark: SparkSession, path: str) -> tuple[DataFrame, list[str]]:
    """Read the fallback export and return its vertices and any schema drift warnings."""
    header = read_export_columns(spark, path)
    expected = schemas.RAW_VERTICES.names
    warnings = Drift.between(header, expected).warn(path)
    if reordered := [
        name
        for i, name in enumerate(header)
        if name in expected and expected.index(name) != i
    ]:
        warnings.append(
            f"{path}: read in the usual order, though the header moves {', '.join(reordered)}"
        )
        log.warning(warnings[-1])
    return read_export(spark, path), warnings


def _open_vertices(
    spark: SparkSession, source: Source, export_path: str | None, timeout: float
) -> tuple[DataFrame, list[str], str]:
    """Return the vertices, any schema drift or fallback warnings, and the source used."""
    warnings: list[str] = []

    def read_primary() -> DataFrame:
        columns = source.columns("sector_vertices")
        require_columns(columns, _REQUIRED_VERTEX_COLUMNS, "sector_vertices")
        warnings.extend(
            Drift.between(columns, schemas.RAW_VERTICES.names).warn("sector_vertices")
        )
        return source.read("sector_vertices")

    if export_path is None:
        return read_primary(), warnings, "primary"
    try:
        return extract_with_timeout(spark, read_primary, timeout), warnings, "primary"
    except Exception as primary_error:
        cause = (
            f"the primary sector source failed with {summarize_error(primary_error)}"
        )
        log.warning("%s; trying %s", cause, export_path)
        try:
            vertices, export_warnings = open_export(spark, export_path)
        except AnalysisException as export_error:
            raise FileNotFoundError(
                f"{cause}; there is no export at {export_path}"
            ) from export_error
        return vertices, [cause, *export_warnings], "csv"


def refresh_sectors(
    source: Source,
    warehouse: Warehouse,
    export_path: str | None = None,
    timeout: float = PRIMARY_TIMEOUT_SECONDS,
) -> JobReport:
    """Overwrite the raw vertices, the polygons and the sector layer.

    Falls back to ``export_path``, if given, when the source fails or takes longer than ``timeout``
    seconds. The source used is stored as ``data_source`` in the polygon table's metadata. Features
    are enriched from the warehouse's promoter catalogue if it exists.
    """

    def run_attempt(job: Job) -> JobReport:
        job.status("extracting", "reading the sector vertices")
        vertices, warnings, data_source = _open_vertices(
            warehouse.spark, source, export_path, timeout
        )
        vertex_count = warehouse.sector_vertices.replace(vertices)

        job.status(
            "loading",
            f"building polygons from {vertex_count:,} vertices",
            total_records=vertex_count,
        )
        polygons = build_polygons(warehouse.sector_vertices.read())
        polygon_count = warehouse.sectors.replace(
            polygons, {"data_source": data_source}
        )

        layer_id = require_layer(warehouse, SECTOR_LAYER)
        has_catalogue = warehouse.promoters.exists()
        promoters = (
            warehouse.promoters.read() if has_catalogue else warehouse.spark.range(0)
        )
        features = build_sector_features(warehouse.sectors.read(), promoters)
        feature_count = replace_layer(warehouse, features, layer_id)

        message = f"{polygon_count:,} polygons from the {data_source} source, {feature_count:,} features in {SECTOR_LAYER}"
        metrics = {
            "vertices": vertex_count,
            "polygons": polygon_count,
            "features": feature_count,
        }
        return JobReport(message, metrics, vertex_count, vertex_count, warnings)

    return warehouse.tracker.run("sector_refresh", run_attempt, retries=2)
