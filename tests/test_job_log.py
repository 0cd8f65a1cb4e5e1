import pytest

from loanatlas import schemas
from loanatlas.functions.dates import format_iso_timestamp, parse_timestamp
from loanatlas.operators import job_log
from loanatlas.plans.job_history import upsert_job_history
from tests.tables import (
    timestamp_at,
    make_event,
    make_df,
    collect_sorted,
    settings,
    make_stored_job,
)

WEEK_SECONDS = 7 * 86_400


@pytest.fixture
def log(spark):
    stored_jobs = [
        make_stored_job("old", message="kept", errors=2),
        make_stored_job("quiet"),
    ]
    events = [
        make_event(
            3, "new", 5, "completed", message="", total_records=8, processed_records=10
        ),
        make_event(1, "new", 0, kind="create", message="first"),
        make_event(2, "new", 5, "LOADING"),
        make_event(2, "new", 5, "LOADING"),
        make_event(4, "old", 10, "Completed"),
        make_event(
            5, "old", WEEK_SECONDS + 5, "paused", updated_at="2026-01-01T00:00:00-06:00"
        ),
        make_event(6, "stray", 20, "completed", errors=1),
    ]
    return make_df(spark, schemas.JOB_HISTORY, stored_jobs), make_df(
        spark, schemas.JOB_EVENTS, events
    )


def test_timestamp_parsing_is_strict_and_ignores_session_time_zone(spark):
    cases = {
        "2026-03-08T02:30:00": "2026-03-08T02:30:00",
        "2026-03-08 02:30:00.5Z": "2026-03-08T02:30:00.500000",
        "2026-01-01T00:00:00+05:30": "2025-12-31T18:30:00",
        "2026-01-01T00:00:00-00:30": "2026-01-01T00:30:00",
    }
    invalid = [
        "2026-02-30T10:00:00",
        "2026-01-01",
        "2026-01-01T24:00:00",
        "ayer",
        "",
        None,
    ]
    cases |= dict.fromkeys(
        [*invalid, "2026-01-01T00:00:00.1234567", "2026-01-01T00:00:00+99:00"]
    )
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        input_df = make_df(spark, "clock STRING", [(text,) for text in cases])
        assert (
            dict(
                collect_sorted(
                    input_df, "clock", format_iso_timestamp(parse_timestamp("clock"))
                )
            )
            == cases
        )


def test_job_history_upsert_is_idempotent(warehouse, log):
    history_df, events_df = log
    warehouse.job_history.replace(history_df)
    for _ in range(2):
        upsert_job_history(events_df, warehouse)
        assert collect_sorted(warehouse.job_history.read()) == [
            (
                "new",
                "completed",
                "first",
                8,
                10,
                0,
                timestamp_at(0),
                timestamp_at(5),
                timestamp_at(5),
            ),
            (
                "old",
                "paused",
                "kept",
                0,
                0,
                2,
                timestamp_at(-86_400),
                timestamp_at(6 * 3_600),
                None,
            ),
            (
                "quiet",
                "loading",
                None,
                0,
                0,
                0,
                timestamp_at(-86_400),
                timestamp_at(-86_400),
                None,
            ),
        ]


def test_timeline_starts_from_stored_state(log):
    columns = ("event_id", "step", "status", "message", "errors", "percent_processed")
    assert collect_sorted(job_log.build_state_timeline(*log), *columns) == [
        (1, 1, "queued", "first", 0, 0),
        (2, 2, "LOADING", "first", 0, 0),
        (3, 3, "completed", "first", 0, 125),
        (4, 1, "Completed", "kept", 2, 0),
        (5, 2, "paused", "kept", 2, 0),
    ]


def test_cached_job_expires_after_exactly_one_week(log):
    expected_sources = {
        "new": "history",
        "old": "cache",
        "quiet": "history",
        "stray": "none",
    }
    assert (
        dict(collect_sorted(job_log.look_up_jobs(*log), "job_id", "found_in"))
        == expected_sources
    )
    assert collect_sorted(job_log.look_up_jobs(*log, "new")) == [
        ("new", "history", "completed", "first", 125)
    ]
    assert collect_sorted(job_log.look_up_jobs(*log, "who's")) == [
        ("who's", "none", None, None, None)
    ]


def test_recent_jobs_break_ties_by_id_and_reject_invalid_limits(log):
    history_df = job_log.merge_history(*log)
    assert collect_sorted(
        job_log.get_recent_jobs(history_df, 2), "place", "job_id"
    ) == [(1, "new"), (2, "old")]
    for limit in (0, 101, 2.5, True):
        with pytest.raises(ValueError):
            job_log.get_recent_jobs(history_df, limit)


@pytest.mark.usefixtures("either_size")
def test_reports_rule_violations_and_stage_durations(log):
    assert collect_sorted(job_log.find_rule_violations(*log)) == [
        ("old", "after_terminal", 1, 5),
        ("old", "completed_with_errors", 1, 4),
        ("old", "unknown_status", 1, 5),
        ("stray", "unknown_job", 1, 6),
    ]
    durations_df = job_log.compute_stage_durations(*log)
    assert collect_sorted(
        durations_df, "status", "ended", "unended", "median_seconds"
    ) == [
        ("completed", 1, 1, WEEK_SECONDS - 5),
        ("loading", 1, 0, 0),
        ("paused", 0, 1, None),
        ("queued", 1, 0, 5),
    ]
