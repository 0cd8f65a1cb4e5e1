"""Test the outputs, reports and job logs of credit load jobs, including on failure."""

import pytest
from loanatlas.plans import tracker
from loanatlas.plans.tracker import JobReport, JobTracker
from tests.tables import (
    get_job_statuses,
)


def test_job_retries_with_backoff_then_fails(spark, tmp_path, monkeypatch):
    delays = []
    monkeypatch.setattr(tracker, "sleep", delays.append)
    job_tracker = JobTracker(spark, str(tmp_path), retry_delay=200)

    def failing_job(_) -> JobReport:
        raise ConnectionError("source is down")

    with pytest.raises(ConnectionError):
        job_tracker.run("doomed", failing_job, retries=3)
    assert delays == [200, 400, 600]
    assert get_job_statuses(job_tracker) == [
        "queued",
        "retrying",
        "retrying",
        "retrying",
        "failed",
    ]
