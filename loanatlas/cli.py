"""Command-line interface for batch jobs, streaming jobs, reports and the job history."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanatlas.errors import JobError
from loanatlas.functions.dates import as_date, get_due_month_ends
from loanatlas.operators import job_log
from loanatlas.operators.dbscan import DensityParams
from loanatlas.operators.features import CLUSTER_LAYER
from loanatlas.plans import catalogues, credits, layers
from loanatlas.plans.advice import BATCH_SIZE, write_advice
from loanatlas.plans.archive import REPORTS, Archive, archive_reports
from loanatlas.plans.clusters import analyse_clusters
from loanatlas.plans.job_history import upsert_job_history
from loanatlas.plans.map_rebuild import rebuild_map
from loanatlas.plans.month_end import run_month_end
from loanatlas.plans.sectors import PRIMARY_TIMEOUT_SECONDS, refresh_sectors
from loanatlas.plans.tracker import JobReport
from loanatlas.plans.transfer import transfer
from loanatlas.plans.warehouse import SEED_TABLES, Warehouse
from loanatlas.queries.listing import all_queries, run_as_of
from loanatlas.session import build_session
from loanatlas.sources import text_service
from loanatlas.sources.database import Database
from loanatlas.sources.extracts import ParquetSource, Source
from loanatlas.streaming.advice import write_back
from loanatlas.streaming.credits import ingest_credits, total_by_sector
from loanatlas.streaming.jobs import (
    count_activity,
    follow_jobs,
    keep_history,
    keep_live_jobs,
    watch_silences,
)
from loanatlas.streaming.runner import arriving

log = logging.getLogger(__name__)

# Stream name -> (streaming job, source table that its input files belong to).
STREAMS = {
    "credit-ingest": (ingest_credits, "credit_snapshots"),
    "sector-totals": (total_by_sector, "credit_snapshots"),
    "job-history": (keep_history, "job_events"),
    "job-follow": (follow_jobs, "job_events"),
    "job-expiry": (keep_live_jobs, "job_events"),
    "job-silences": (watch_silences, "job_events"),
    "job-activity": (count_activity, "job_events"),
    "advice-writeback": (write_back, "advice_replies"),
}

OPTIONS = {
    "source": {"required": True, "help": "folder of Parquet tables, or a JDBC URL"},
    "warehouse": {"required": True, "help": "folder of the published tables"},
    "target": {"required": True, "help": "JDBC URL of the target database"},
    "run-day": {"type": as_date, "default": date.today(), "help": "default: today"},
    "run-days": {
        "nargs": "+",
        "type": as_date,
        "help": "default: one after each closing",
    },
    "closings": {"nargs": "+", "type": as_date, "help": "DD/MM/YYYY or YYYY-MM-DD"},
    "batches": {"nargs": "+", "required": True, "help": "CSV files or folders"},
    "tables": {
        "nargs": "+",
        "choices": list(SEED_TABLES),
        "default": list(SEED_TABLES),
    },
    "export": {"help": "the CSV export to fall back on"},
    "timeout": {"type": float, "default": PRIMARY_TIMEOUT_SECONDS, "help": "seconds"},
    "layer": {"default": CLUSTER_LAYER},
    "radius": {"type": int, "default": DensityParams().radius_m, "help": "metres"},
    "min-points": {"type": int, "default": DensityParams().min_points},
    "afresh": {
        "action": "store_true",
        "help": "also redo what an earlier run finished",
    },
    "batch-size": {
        "type": int,
        "default": BATCH_SIZE,
        "help": "clusters to save at a time",
    },
    "archive": {"required": True, "help": "folder of the archived reports"},
    "report": {"required": True, "choices": REPORTS},
    "limit": {"type": int, "default": 10, "help": f"1 to {job_log.MAX_RECENT_JOBS}"},
    "job-id": {"required": True},
    "stream": {"required": True, "choices": list(STREAMS)},
    "inbox": {"required": True, "help": "folder in which the files arrive"},
    "file-format": {"default": "parquet", "choices": ["parquet", "json"]},
    "every": {"help": 'keep running, with a batch every "1 minute" or the like'},
    "query": {"required": True, "choices": list(all_queries()), "metavar": "NAME"},
    "table": {"required": True, "help": "such as clients, clusters or features"},
    "output": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
}


class Commands:
    """CLI subcommands. Each public method is a command, and its parameters are the options."""

    def __init__(self, spark: SparkSession):
        self._spark = spark

    def _source(self, location: str) -> Source:
        if location.startswith("jdbc:"):
            return Database.configured(self._spark, location, "source")
        return ParquetSource(self._spark, location)

    def _warehouse(self, root: str) -> Warehouse:
        return Warehouse(self._spark, root)

    def _service(self) -> text_service.TextService | None:
        model = text_service.configured_model(self._spark)
        return text_service.make_concurrent_service(model) if model else None

    def inherit(self, source: str, warehouse: str, tables: list[str]) -> JobReport:
        """Seed the warehouse with the map, clusters and job history from a legacy system."""
        self._warehouse(warehouse).inherit(self._source(source), *tables)
        return JobReport(f"the warehouse holds {', '.join(tables)}")

    def month_end(
        self, source: str, warehouse: str, run_day: date, afresh: bool
    ) -> JobReport:
        """Refresh the credits, then analyse the clusters and publish their layer."""
        return run_month_end(
            self._source(source),
            self._warehouse(warehouse),
            run_day,
            self._service(),
            not afresh,
        )

    def rebuild_map(
        self, source: str, warehouse: str, run_day: date, export: str | None
    ) -> JobReport:
        """Reload all tables used by the map and rebuild its eight layers."""
        return rebuild_map(
            self._source(source), self._warehouse(warehouse), run_day, export
        )

    def refresh_credits(self, source: str, warehouse: str, run_day: date) -> JobReport:
        """Reload the client table with the three month-end snapshots before the run date."""
        return credits.refresh_credits(
            self._source(source), self._warehouse(warehouse), run_day
        )

    def backfill_credits(
        self, source: str, warehouse: str, closings: list[date] | None
    ) -> JobReport:
        """Backfill the client history for the given month ends (default: all)."""
        return credits.backfill_credits(
            self._source(source), self._warehouse(warehouse), closings
        )

    def append_batches(self, batches: list[str], warehouse: str) -> JobReport:
        """Append CSV batches to the client table, matching columns by name."""
        return credits.append_batches(batches, self._warehouse(warehouse))

    def refresh_monthly(self, source: str, warehouse: str) -> JobReport:
        """Load the latest month of the typed feed with strict validation."""
        return credits.refresh_monthly(self._source(source), self._warehouse(warehouse))

    def refresh_promoters(self, source: str, warehouse: str) -> JobReport:
        """Reload the promoter catalogue."""
        return catalogues.refresh_promoters(
            self._source(source), self._warehouse(warehouse)
        )

    def refresh_branches(self, source: str, warehouse: str) -> JobReport:
        """Reload the branches and their layer."""
        return catalogues.refresh_branches(
            self._source(source), self._warehouse(warehouse)
        )

    def refresh_sectors(
        self, source: str, warehouse: str, export: str | None, timeout: float
    ) -> JobReport:
        """Reload the sector boundaries, their polygons and their layer."""
        return refresh_sectors(
            self._source(source), self._warehouse(warehouse), export, timeout
        )

    def refresh_client_layers(self, warehouse: str) -> JobReport:
        """Rebuild the five status layers from the client table."""
        return layers.refresh_client_layers(self._warehouse(warehouse))

    def analyse_clusters(
        self,
        warehouse: str,
        run_day: date,
        closings: list[date] | None,
        radius: int,
        min_points: int,
        layer: str,
    ) -> JobReport:
        """Cluster three month-end snapshots of the client table and publish the result."""
        return analyse_clusters(
            self._warehouse(warehouse),
            closings or get_due_month_ends(run_day),
            run_day,
            density=DensityParams(radius, min_points),
            layer_name=layer,
            service=self._service(),
        )

    def sync_cluster_layer(self, warehouse: str, layer: str) -> JobReport:
        """Republish the stored clusters without recomputing them."""
        return layers.sync_cluster_layer(self._warehouse(warehouse), layer)

    def recount_layers(self, warehouse: str) -> DataFrame:
        """Recompute the stored feature count of every layer."""
        return layers.recount_layers(self._warehouse(warehouse))

    def write_advice(self, warehouse: str, afresh: bool, batch_size: int) -> JobReport:
        """Generate advice with the configured language model for clusters that have none."""
        return write_advice(
            self._warehouse(warehouse), self._service(), not afresh, batch_size
        )

    def transfer(
        self, source: str, target: str, warehouse: str, run_day: date
    ) -> JobReport:
        """Load clients, sectors, branches and promoters into a target database."""
        database = Database.configured(self._spark, target, "target")
        tracker = self._warehouse(warehouse).tracker
        return transfer(
            self._source(source), database, get_due_month_ends(run_day), tracker
        )

    def upsert_job_history(self, source: str, warehouse: str) -> JobReport:
        """Merge the source's job events into the job history."""
        events_df = self._source(source).read("job_events")
        return upsert_job_history(events_df, self._warehouse(warehouse))

    def recent_jobs(self, warehouse: str, limit: int) -> DataFrame:
        """List the most recently created jobs."""
        return job_log.get_recent_jobs(self._warehouse(warehouse).jobs(), limit)

    def show_job(self, warehouse: str, job_id: str) -> DataFrame:
        """Show the state of one job."""
        tables = self._warehouse(warehouse)
        return job_log.look_up_jobs(
            tables.job_history.read(), tables.recent_events(), job_id
        )

    def run_stream(
        self,
        stream: str,
        inbox: str,
        file_format: str,
        warehouse: str,
        every: str | None,
    ) -> JobReport:
        """Run a streaming job on the files in an input directory."""
        job, table = STREAMS[stream]
        stream_df = arriving(self._spark, table, inbox, kind=file_format)
        job(stream_df, self._warehouse(warehouse), every).awaitTermination()
        return JobReport(f"{stream} has caught up with {inbox}")

    def run_query(
        self, query: str, source: str, run_day: date, output: str | None
    ) -> DataFrame | JobReport:
        """Run a named query against a directory of source tables."""
        return _write_or_return(run_as_of(query, self._spark, source, run_day), output)

    def run_report(
        self, query: str, warehouse: str, run_day: date, output: str | None
    ) -> DataFrame | JobReport:
        """Run a cluster or portfolio report on the published clients and sectors."""
        return _write_or_return(
            run_as_of(query, self._spark, self._warehouse(warehouse), run_day), output
        )

    def archive_reports(
        self, warehouse: str, archive: str, run_days: list[date] | None
    ) -> JobReport:
        """Write the monthly reports from the published client history and sectors."""
        return archive_reports(
            self._warehouse(warehouse), Archive(self._spark, archive), run_days
        )

    def read_report(
        self, report: str, archive: str, closings: list[date] | None, output: str | None
    ) -> DataFrame | JobReport:
        """Show an archived report for some or all month ends, or export it as plain Parquet."""
        return _write_or_return(
            Archive(self._spark, archive).read(report, closings), output
        )

    def read_table(
        self, table: str, warehouse: str, output: str | None
    ) -> DataFrame | JobReport:
        """Show a published table, or export it as plain Parquet."""
        tables = self._warehouse(warehouse).tables
        if table not in tables:
            raise JobError(
                f"there is no table {table}; choose from {', '.join(tables)}"
            )
        return _write_or_return(tables[table].read(), output)


def _write_or_return(df: DataFrame, output: str | None) -> DataFrame | JobReport:
    if output is None:
        return df
    df.write.parquet(output)
    return JobReport(f"written to {output}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="loanatlas", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, method in vars(Commands).items():
        if not name.startswith("_"):
            subparser = subparsers.add_parser(
                name.replace("_", "-"), help=method.__doc__
            )
            subparser.set_defaults(method=method)
            for parameter in list(inspect.signature(method).parameters)[1:]:
                option = parameter.replace("_", "-")
                subparser.add_argument(f"--{option}", **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code (1 on failure). Job reports are printed as JSON."""
    options = vars(_build_parser().parse_args(argv))
    method: Callable[..., JobReport | DataFrame] = options.pop("method")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("loanatlas").setLevel(logging.INFO)
    try:
        result = method(
            Commands(SparkSession.getActiveSession() or build_session()), **options
        )
    except JobError as error:
        log.error("%s", error)
        return 1
    if isinstance(result, JobReport):
        print(json.dumps(asdict(result), ensure_ascii=False))
    else:
        result.show(job_log.MAX_RECENT_JOBS, truncate=80)
    return 0
