"""Month-end pipeline: the credit refresh followed by the cluster analysis."""

from dataclasses import asdict
from datetime import date

from loanatlas.errors import JobError
from loanatlas.functions.dates import as_date, get_due_month_ends
from loanatlas.operators.polygons import build_polygons
from loanatlas.plans.clusters import analyse_clusters
from loanatlas.plans.credits import refresh_credits
from loanatlas.plans.job_history import compact_job_events
from loanatlas.plans.tracker import JobReport
from loanatlas.plans.warehouse import Warehouse
from loanatlas.sources.extracts import Source
from loanatlas.sources.text_service import TextService

# Client table metadata key, set between the two jobs. Any other refresh of that table clears it.
_UNFINISHED_RUN_MARKER = "unfinished_month_end"


def run_month_end(
    source: Source,
    warehouse: Warehouse,
    run_day: date | str,
    service: TextService | None = None,
    resume: bool = True,
) -> JobReport:
    """Run the refresh and the analysis, each with its own retries and job history entry.

    If a previous run for the same closing dates stopped after the refresh, that refresh is reused
    unless ``resume`` is false. A missing sector table is built from the source before the analysis.
    """
    try:
        refresh_report = _run_or_reuse_refresh(
            source, warehouse, as_date(run_day), resume
        )
        return _analyse_after_refresh(
            refresh_report, source, warehouse, as_date(run_day), service
        )
    finally:
        compact_job_events(warehouse)


def _run_or_reuse_refresh(
    source: Source, warehouse: Warehouse, run_day: date, resume: bool
) -> JobReport:
    period = f"{run_day:%Y-%m}"
    unfinished_run = warehouse.clients.notes().get(_UNFINISHED_RUN_MARKER)
    if resume and unfinished_run and unfinished_run["period"] == period:
        return JobReport(**unfinished_run["refresh"])
    refresh_report = refresh_credits(source, warehouse, run_day)
    warehouse.clients.annotate(
        {_UNFINISHED_RUN_MARKER: {"period": period, "refresh": asdict(refresh_report)}}
    )
    return refresh_report


def _analyse_after_refresh(
    refresh_report: JobReport,
    source: Source,
    warehouse: Warehouse,
    run_day: date,
    service: TextService | None,
) -> JobReport:
    if not warehouse.sectors.exists():
        warehouse.sectors.replace(build_polygons(source.read("sector_vertices")))
    try:
        analysis_report = analyse_clusters(
            warehouse, get_due_month_ends(run_day), run_day, service=service
        )
    except JobError as error:
        error.figures |= refresh_report.figures
        raise
    warehouse.clients.annotate({_UNFINISHED_RUN_MARKER: None})
    return JobReport(
        f"{refresh_report.message}; {analysis_report.message}",
        {**refresh_report.figures, **analysis_report.figures},
        refresh_report.total,
        refresh_report.processed,
        refresh_report.warnings,
    )
