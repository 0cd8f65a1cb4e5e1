"""Queries over the job history and job tracker events."""

from pyspark.sql import DataFrame, SparkSession

from loanatlas.operators import job_log
from loanatlas.plans.job_history import upsert_job_history
from loanatlas.queries.inputs import read, create_temp_warehouse


def _read_history_and_events(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return read(spark, folder, "job_executions"), read(spark, folder, "job_events")


def job_history_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the tracker's events into the job history and return the updated table."""
    warehouse = create_temp_warehouse(spark, folder, "job_executions")
    upsert_job_history(read(spark, folder, "job_events"), warehouse)
    return warehouse.job_history.read()


def job_state_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Return each job's full state after each of its events."""
    return job_log.build_state_timeline(*_read_history_and_events(spark, folder))


def recent_jobs(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    """Return the most recently created jobs; ``limit`` must be between 1 and 100."""
    return job_log.get_recent_jobs(
        job_log.merge_history(*_read_history_and_events(spark, folder)), limit
    )


def job_lookup(
    spark: SparkSession, folder: str, job_id: str | None = None
) -> DataFrame:
    """Return the state of all jobs, or only ``job_id``, flagging those still in the live view."""
    return job_log.look_up_jobs(*_read_history_and_events(spark, folder), job_id)


def job_stage_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how long jobs spend in each status."""
    return job_log.compute_stage_durations(*_read_history_and_events(spark, folder))


def job_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find jobs whose events violate the tracker's rules."""
    return job_log.find_rule_violations(*_read_history_and_events(spark, folder))
