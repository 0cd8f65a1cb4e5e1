"""Monthly reports built from the published tables and partitioned by closing date."""

from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from functools import partial, reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from loanatlas.functions.dates import as_date, date_literal, get_due_month_ends
from loanatlas.functions.sql import to_aliased_columns
from loanatlas.operators import cluster_reports, territory
from loanatlas.operators.assignment import ASSIGNMENT_COLUMNS, SectorMap
from loanatlas.operators.cleaning import CLIENT_KEY, CREDIT_STATE_COLUMNS
from loanatlas.operators.clusters import (
    CLUSTER_KEY,
    anchor_clients,
    label_clients,
    with_next_closing,
)
from loanatlas.plans.tracker import Job, JobReport
from loanatlas.plans.warehouse import Warehouse
from loanatlas.scratch import (
    run_concurrently,
    materialize,
    materialize_partitioned,
    workspace,
)
from loanatlas.sources.tables import Table

REPORTS = ("sector_portfolio", "priority_clusters", "visit_list", "cluster_counts")
# Number of months computed concurrently and published as one batch.
MONTHS_AT_ONCE = 6


class Archive:
    """The :data:`REPORTS` tables under ``root``, each partitioned by closing date."""

    def __init__(self, spark: SparkSession, root: str):
        self.tables = {
            name: Table(spark, f"{root}/{name}", partition_by="fecha")
            for name in REPORTS
        }

    def read(
        self, report_name: str, closings: Iterable[date] | None = None
    ) -> DataFrame:
        """Read a report for the given closing dates, or for all dates by default."""
        return self.tables[report_name].read(closings)


def archive_reports(
    warehouse: Warehouse, archive: Archive, run_days: Iterable[date | str] | None = None
) -> JobReport:
    """Write the reports as of each run day, by default the day after each closing date.

    Reads only the client history and the sector table, and overwrites only the partitions of the
    reported months. Clients are assigned to sectors once; each month is clustered independently.
    """
    history = warehouse.client_history.required()
    sectors = warehouse.sectors.required()
    if run_days is None:
        run_days = (
            as_date(closing) + timedelta(days=1) for closing in history.partitions()
        )
    periods = sorted({tuple(get_due_month_ends(day)) for day in run_days})

    def run_attempt(job: Job) -> JobReport:
        job.status("clustering", f"reporting on {len(periods)} months")
        sector_map = SectorMap.of(sectors.read())
        clients = history.read({closing for period in periods for closing in period})
        projected = clients.select(
            *CLIENT_KEY, *ASSIGNMENT_COLUMNS, *CREDIT_STATE_COLUMNS, "tel_principal"
        )
        assigned = materialize(sector_map.assign(projected))
        in_sectors = assigned.filter("gforms IS NOT NULL").drop("route", "cod_promotor")
        snapshots = materialize_partitioned(with_next_closing(in_sectors), "fecha")
        row_counts = dict.fromkeys(REPORTS, 0)
        processed = 0
        # Publish empty reports if there are no months to process.
        for batch in batched(periods, MONTHS_AT_ONCE) if periods else [()]:
            with workspace(warehouse.spark):
                for name, df in _build_reports(
                    assigned, snapshots, sector_map, batch
                ).items():
                    closings = [period[-1] for period in batch]
                    row_counts[name] += archive.tables[name].replace_partitions(
                        df, closings
                    )
            processed += len(batch)
            job.progress(
                processed,
                len(periods),
                f"{processed} of {len(periods)} months reported",
            )
        total = sum(row_counts.values())
        return JobReport(
            f"{total:,} report rows for {len(periods)} months", row_counts, total, total
        )

    return warehouse.tracker.run("report_archive", run_attempt, retries=2)


def _build_reports(
    placed: DataFrame,
    dated: DataFrame,
    sector_map: SectorMap,
    periods: Sequence[Sequence[date]],
) -> dict[str, DataFrame]:
    if not periods:
        templates = _build_month_reports(
            placed, dated, sector_map, get_due_month_ends(date.today())
        )
        return {name: df.limit(0) for name, df in zip(REPORTS, templates)}
    tasks = (
        partial(_build_month_reports, placed, dated, sector_map, closings)
        for closings in periods
    )
    by_report = zip(*run_concurrently(placed.sparkSession, *tasks))
    return {name: reduce(DataFrame.union, dfs) for name, dfs in zip(REPORTS, by_report)}


def _build_month_reports(
    placed: DataFrame, dated: DataFrame, sector_map: SectorMap, closings: Sequence[date]
) -> list[DataFrame]:
    """Build the reports for the last of three closing dates.

    Each row of ``dated`` must include its next closing date.
    """
    date_literals = list(map(date_literal, closings))
    clients = dated.filter(f"fecha IN ({', '.join(date_literals)})")
    labelled = label_clients(anchor_clients(clients, as_of=closings[-1]))
    # The reports evaluate each cluster on its last month, in which every row is labelled.
    classified = materialize(
        cluster_reports.classify_clusters(labelled, closings).select(
            *CLUSTER_KEY, "categoria", "nivel_impacto", "clientes_m3", "mora_total_m3"
        )
    )
    reports = (
        territory.portfolio_by_sector(
            placed.filter(f"fecha = {date_literals[-1]}"), sector_map
        ),
        cluster_reports.rank_priority_clusters(classified, sector_map),
        cluster_reports.build_visit_list(labelled, classified, closings[-1]),
        classified.groupBy("gforms").agg(*to_aliased_columns(clusters="count(*)")),
    )
    return [
        report.selectExpr(f"{date_literals[-1]} AS fecha", "*") for report in reports
    ]


def summarise_archive(archive: Archive) -> DataFrame:
    """Return portfolio metrics with cluster and visit counts per closing date and sector."""
    join_keys = ["fecha", "gforms"]
    portfolio, priorities, visits, clusters = map(archive.read, REPORTS)
    priority_counts = priorities.groupBy(*join_keys).agg(
        *to_aliased_columns(priority_clusters="count(*)")
    )
    visit_summary = visits.groupBy(*join_keys).agg(
        *to_aliased_columns(visits="count(*)", first_visit="min_by(dpi, visit_order)")
    )
    count_exprs = (
        f"coalesce({name}, 0) AS {name}"
        for name in ("clusters", "priority_clusters", "visits")
    )
    return (
        portfolio.join(clusters, join_keys, "left")
        .join(priority_counts, join_keys, "left")
        .join(visit_summary, join_keys, "left")
        .selectExpr(
            *(
                *join_keys,
                "clientes",
                "mora_total",
                "capital_total",
                "categoria",
                "nivel_impacto",
            ),
            *(*count_exprs, "first_visit"),
        )
    )
