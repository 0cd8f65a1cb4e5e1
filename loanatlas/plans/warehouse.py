"""The warehouse: all output tables published by the jobs, under one root directory."""

from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanatlas import schemas
from loanatlas.functions.dates import as_date
from loanatlas.operators.cleaning import CLIENT_SORT_KEY
from loanatlas.operators.job_log import merge_history
from loanatlas.plans.tracker import JobTracker
from loanatlas.scratch import run_concurrently, new_scratch_path
from loanatlas.sources.extracts import Source
from loanatlas.sources.layer_table import LayerTable
from loanatlas.sources.tables import Table

# Tables that persist across runs, keyed by their name in the legacy system.
SEED_TABLES = {
    "map_layers": "layers",
    "map_features": "features",
    "stored_clusters": "clusters",
    "job_executions": "job_history",
}

# Job history metadata key: all of the warehouse's own events before this date have been merged.
COMPACTED_UNTIL = "folded_until"


class Warehouse:
    """The published tables and job events stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str, retry_delay: float = 60.0):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.tracker = JobTracker(spark, f"{self.root}/job_events", retry_delay)
        self.tables: dict[str, Table] = {}

        self.clients = self._table("clients", schemas.CLIENTS, "fecha")
        self.client_history = self._table(
            "client_history", schemas.CLIENTS, "fecha", CLIENT_SORT_KEY
        )
        self.monthly_clients = self._table("monthly_clients")
        self.sector_vertices = self._table("sector_vertices", schemas.RAW_VERTICES)
        self.sectors = self._table("sectors", schemas.SECTORS)
        self.promoters = self._table("promoters")
        self.branches = self._table("branches")
        self.clusters = self._table("clusters", schemas.CLUSTERS, key=["cluster_key"])
        self.features = self._table("features", schemas.MAP_FEATURES, "layer_id")
        self.layers = self.tables["layers"] = LayerTable(
            f"{self.root}/layers", self.features
        )
        self.job_history = self._table(
            "job_history", schemas.JOB_HISTORY, key=["job_id"]
        )

        # Streaming output tables.
        self.sector_totals = self._table(
            "sector_totals", schemas.SECTOR_TOTALS, key=["fecha", "gforms"]
        )
        self.job_states = self._table("job_states", schemas.JOB_STATES, key=["job_id"])
        self.live_jobs = self._table("live_jobs", schemas.JOB_STATES)
        self.followed_events = self._table(
            "followed_events", schemas.JOB_PROGRESS_EVENTS, "day", ["event_id"]
        )
        self.silence_alerts = self._table(
            "silence_alerts", schemas.HEARTBEAT_GAPS, "day", ["event_id"]
        )
        self.job_activity = self._table(
            "job_activity", schemas.JOB_ACTIVITY, key=["hour_start"]
        )
        self.applied_replies = self._table(
            "applied_replies", schemas.APPLIED_REPLIES, key=["cluster_key"]
        )

        # Streaming state persisted outside Spark's state store.
        self.job_history_start = self._table("job_history_start", schemas.JOB_HISTORY)
        self.heard_events = self._table("heard_events", schemas.HEARTBEAT_EVENTS, "day")
        self.young_silences = self._table("young_silences", schemas.HEARTBEAT_GAPS)
        self.events_by_day = self._table("events_by_day", schemas.EVENTS_BY_DAY, "day")

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared checkpoint directory, deleted on application exit."""
        return cls(spark, new_scratch_path(spark, "warehouse"), retry_delay=0.0)

    def _table(
        self,
        name: str,
        schema: StructType | None = None,
        partition_by: str | None = None,
        key: Sequence[str] = (),
    ) -> Table:
        self.tables[name] = Table(
            self.spark, f"{self.root}/{name}", schema, partition_by, key
        )
        return self.tables[name]

    def inherit(self, source: Source, *names: str) -> "Warehouse":
        """Seed the named :data:`SEED_TABLES` from the source, skipping any that already exist."""

        def seed_table(name: str) -> None:
            table = self.tables[SEED_TABLES[name]]
            if not table.exists():
                table.replace(source.read(name))

        run_concurrently(self.spark, *(partial(seed_table, name) for name in names))
        return self

    def clients_at(self, closings: Iterable[date] | None) -> DataFrame:
        """Read the clients for the given closing dates, or for all dates if ``None``.

        Dates missing from the client table are read from the client history.
        """
        if not self.clients.exists():
            return self.client_history.required().read(closings)
        requested_dates = None if closings is None else set(map(str, closings))
        history_dates = set(self.client_history.partitions()) - set(
            self.clients.partitions()
        )
        history_dates = (
            history_dates
            if requested_dates is None
            else history_dates & requested_dates
        )
        current = self.clients.read(requested_dates)
        return (
            current.union(self.client_history.read(history_dates))
            if history_dates
            else current
        )

    def recent_events(self) -> DataFrame:
        """Read this warehouse's job events, starting a week before the last compaction, if any."""
        compacted_until = self.job_history.notes().get(COMPACTED_UNTIL)
        return self.tracker.events(
            as_date(compacted_until) - timedelta(weeks=1)
            if compacted_until
            else date.min
        )

    def jobs(self) -> DataFrame:
        """Return the job history merged with this warehouse's latest job events."""
        return merge_history(self.job_history.read(), self.recent_events())
