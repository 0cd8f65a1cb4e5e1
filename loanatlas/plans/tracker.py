"""Job execution with retries and event logging."""

import json
import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from time import sleep, time_ns

from pyspark.sql import DataFrame, SparkSession

from loanatlas import schemas
from loanatlas.errors import JobError, summarize_error
from loanatlas.files import Folder
from loanatlas.operators.columns import conform_to_schema
from loanatlas.scratch import workspace

log = logging.getLogger(__name__)

MAX_RETRY_DELAY = 600.0


@dataclass(frozen=True)
class JobReport:
    """The result of a job run. ``total`` and ``processed`` are stored in the job history."""

    message: str
    figures: Mapping[str, int] = field(default_factory=dict)
    total: int = 0
    processed: int = 0
    warnings: Sequence[str] = ()


class Job:
    """A running job. Each event is written as a small JSON file to avoid triggering a Spark job."""

    def __init__(self, events_dir: Folder, name: str):
        self._events = events_dir
        self.job_id = f"{name}-{uuid.uuid4()}"
        self._record("create", status="queued", message=f"{name} is queued")

    def status(self, status: str, message: str, **counters: int) -> None:
        """Record a status change with optional job history counters."""
        self._record("status", status=status, message=message, **counters)

    def progress(self, processed: int, total: int, message: str) -> None:
        """Record the progress of the current stage."""
        counters = {"total_records": total, "processed_records": processed}
        self._record(
            "progress",
            progress=100 * processed / max(total, 1),
            message=message,
            **counters,
        )

    def _record(self, kind: str, message: str, **changes: object) -> None:
        now = datetime.now(UTC).replace(tzinfo=None).isoformat()
        event_id = time_ns()
        event = {"event_id": event_id, "job_id": self.job_id, "ts": now, "kind": kind}
        event |= {"message": message, "updated_at": now, **changes}
        self._events.create_text(
            f"{now[:10]}/{event_id}-{self.job_id}.json", json.dumps(event)
        )
        log.info("%s: %s", self.job_id, message)


class JobTracker:
    """Runs jobs and logs their events by day. Retries back off exponentially from ``retry_delay``."""

    def __init__(self, spark: SparkSession, path: str, retry_delay: float):
        self.spark = spark
        self.path = path
        self.retry_delay = retry_delay

    def run(
        self, name: str, run_attempt: Callable[[Job], JobReport], retries: int = 0
    ) -> JobReport:
        """Run a job and return its report, re-raising the last error once retries are exhausted.

        A :class:`JobError` is never retried.
        """
        job = Job(Folder(self.spark, self.path), name)
        for attempt in range(retries + 1):
            try:
                with workspace(self.spark):
                    report = run_attempt(job)
                break
            except KeyboardInterrupt:
                job.status("cancelled", "the job was interrupted")
                raise
            except Exception as error:
                cause = summarize_error(error)
                if attempt == retries or isinstance(error, JobError):
                    job.status("failed", cause, errors=attempt + 1)
                    raise
                job.status(
                    "retrying",
                    f"attempt {attempt + 1} of {retries + 1} failed: {cause}",
                )
                sleep(min(self.retry_delay * 2**attempt, MAX_RETRY_DELAY))
        summary = "; ".join([report.message, *report.warnings])
        job.status(
            "completed",
            summary,
            total_records=report.total,
            processed_records=report.processed,
        )
        return report

    def events(self, since: date = date.min) -> DataFrame:
        """Read the events recorded on or after ``since``, or all events by default."""
        days = [
            day
            for day in Folder(self.spark, self.path).names("????-??-??")
            if day >= str(since)
        ]
        if not days:
            return conform_to_schema(self.spark.range(0), schemas.JOB_EVENTS)
        return self.spark.read.schema(schemas.JOB_EVENTS).json(
            [f"{self.path}/{day}" for day in days]
        )
