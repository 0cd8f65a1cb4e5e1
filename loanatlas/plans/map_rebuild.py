"""Full rebuild of the map's underlying tables and its eight layers."""

from collections.abc import Callable
from datetime import date

from loanatlas.errors import MissingLayerError, NoClustersError
from loanatlas.functions.dates import get_due_month_ends
from loanatlas.plans.catalogues import refresh_branches, refresh_promoters
from loanatlas.plans.clusters import analyse_clusters
from loanatlas.plans.credits import refresh_credits
from loanatlas.plans.job_history import compact_job_events
from loanatlas.plans.layers import refresh_client_layers
from loanatlas.plans.sectors import refresh_sectors
from loanatlas.plans.tracker import JobReport
from loanatlas.plans.warehouse import Warehouse
from loanatlas.scratch import run_concurrently
from loanatlas.sources.extracts import Source


def rebuild_map(
    source: Source,
    warehouse: Warehouse,
    run_day: date | str,
    export_path: str | None = None,
) -> JobReport:
    """Run the six jobs that populate the map, each with its own retries and job history entry.

    Downstream jobs read the output of upstream jobs. A job whose layer is missing or that finds
    no clusters is recorded as failed and reported as a warning; any other failure aborts the run.
    The report's ``figures`` maps each rebuilt layer's id to its feature count.
    """
    previous_metadata = warehouse.layers.noted()
    warnings = []

    def run_job(job: Callable[..., JobReport], *args: object) -> None:
        try:
            warnings.extend(job(*args).warnings)
        except (MissingLayerError, NoClustersError) as error:
            warnings.append(str(error))

    def refresh_territory() -> None:
        run_job(refresh_promoters, source, warehouse)
        run_job(refresh_sectors, source, warehouse, export_path)
        run_job(refresh_branches, source, warehouse)

    try:
        # The credit refresh writes no features, so the feature table has no concurrent writers.
        run_concurrently(
            warehouse.spark,
            refresh_territory,
            lambda: run_job(refresh_credits, source, warehouse, run_day),
        )
        run_job(refresh_client_layers, warehouse)
        run_job(analyse_clusters, warehouse, get_due_month_ends(run_day), run_day)
    finally:
        compact_job_events(warehouse)

    feature_counts = {
        layer_id: metadata["total_features"]
        for layer_id, metadata in warehouse.layers.noted().items()
        if metadata != previous_metadata.get(layer_id)
    }
    total = sum(feature_counts.values())
    return JobReport(
        f"{total:,} features in {len(feature_counts)} layers",
        feature_counts,
        total,
        total,
        warnings,
    )
