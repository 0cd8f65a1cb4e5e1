"""Job that merges tracker events into the job history table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame

from loanatlas.operators.job_log import build_job_upserts, summarise_jobs
from loanatlas.plans.tracker import JobReport
from loanatlas.plans.warehouse import COMPACTED_UNTIL, Warehouse
from loanatlas.sources.tables import TableMetadata


def upsert_job_history(
    events: DataFrame, warehouse: Warehouse, metadata: TableMetadata | None = None
) -> JobReport:
    """Insert jobs created by the events and update existing jobs that the events reference."""
    history = warehouse.job_history
    upserted = history.upsert(
        build_job_upserts(history.read(), summarise_jobs(events)), notes=metadata
    )
    return JobReport(
        f"{upserted:,} jobs inserted or updated", {"jobs": upserted}, upserted, upserted
    )


def compact_job_events(warehouse: Warehouse) -> JobReport:
    """Merge the warehouse's job events into its history so later reads can skip older days."""
    today = datetime.now(UTC).date()
    return upsert_job_history(
        warehouse.recent_events(), warehouse, {COMPACTED_UNTIL: str(today)}
    )
