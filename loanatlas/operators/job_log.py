"""Derive job state and metrics from the tracker's event log.

Events are partial updates that carry only the changed fields. They are applied in ``ts``, then
``event_id`` order, never in arrival order, and a redelivered event is an exact duplicate. Events
may be arbitrarily skewed by job.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanatlas import schemas
from loanatlas.functions.dates import (
    format_iso_timestamp,
    parse_timestamp,
    seconds_between,
    start_of_hour,
)
from loanatlas.functions.numbers import safe_divide
from loanatlas.functions.sql import to_select_exprs, to_aliased_columns, is_in
from loanatlas.functions.text import empty_to_null
from loanatlas.operators.ordering import with_running_columns
from loanatlas.operators.skew import skew_join
from loanatlas.scratch import materialize

TERMINAL_STATUSES = ("completed", "failed", "cancelled")
STATUSES = (
    *("pending", "queued", "extracting", "transforming", "loading"),
    *("retrying", "clustering", "generating_ai"),
    *TERMINAL_STATUSES,
)
COUNTER_COLUMNS = ("total_records", "processed_records", "errors")
TIMESTAMP_COLUMNS = ("created_at", "updated_at", "completed_at")

# How long a job stays in the live view after its last event.
RETENTION = "INTERVAL 168 HOURS"
# How long a running job may go without an event.
TASK_TIMEOUT = "INTERVAL 600 SECONDS"
MAX_RECENT_JOBS = 100

_JOB_KEY = ("job_id",)
_EVENT_SORT_KEY = ("ts", "event_id")
# An event's update expression for each history field; null leaves the field unchanged.
_STATE_UPDATES = {"status": "status", "message": empty_to_null("message")} | {
    name: name for name in COUNTER_COLUMNS
}
_INITIAL_STATE = {"status": "'queued'", "message": "NULL"} | dict.fromkeys(
    COUNTER_COLUMNS, "0"
)
_PROGRESS_PERCENT = safe_divide("100D * processed_records", "total_records")


def _is_terminal(status: str) -> str:
    return f"({is_in(f'lower({status})', TERMINAL_STATUSES)} IS TRUE)"


# Aggregate expression for the sort key of a job's first terminal event, or null if it has none.
FIRST_TERMINAL_EVENT = (
    f"min(IF({_is_terminal('status')}, struct({', '.join(_EVENT_SORT_KEY)}), NULL))"
)


def _deduplicate_events(events: DataFrame, *columns: str) -> DataFrame:
    return events.selectExpr("event_id", "job_id", "ts", *columns).distinct()


def _get_max_timestamp_literal(df: DataFrame, column: str) -> str:
    """Return a column's maximum timestamp as a SQL literal, or SQL NULL if there are no rows."""
    latest = df.selectExpr(f"string(max({column}))").first()[0]
    return f"TIMESTAMP_NTZ '{latest}'" if latest else "CAST(NULL AS TIMESTAMP_NTZ)"


def summarise_jobs(events: DataFrame) -> DataFrame:
    """Return each job's latest non-null field values, creation time and last event time.

    The result is unaffected by arrival order and duplicates, so this also works on a stream.
    """
    sort_key = f"struct({', '.join(_EVENT_SORT_KEY)})"
    last_values = {
        name: f"max_by({expr}, IF({expr} IS NULL, NULL, {sort_key}))"
        for name, expr in _STATE_UPDATES.items()
    }
    return events.groupBy(*_JOB_KEY).agg(
        *to_aliased_columns(
            **last_values,
            created_at="min(IF(kind = 'create', ts, NULL))",
            last_ts="max(ts)",
            sender_clock=f"max_by(updated_at, {sort_key})",
        )
    )


def _merge_summaries(history: DataFrame, summaries: DataFrame, how: str) -> DataFrame:
    """Merge summaries into the history, keeping ``last_ts``.

    ``created_at`` is null for jobs with neither a history row nor a create event.
    """
    merge_exprs = {
        name: f"coalesce({name}, stored.{name}, {default})"
        for name, default in _INITIAL_STATE.items()
    }
    merge_exprs["created_at"] = "coalesce(stored.created_at, created_at)"
    merge_exprs["updated_at"] = (
        f"coalesce({parse_timestamp('sender_clock')}, last_ts, stored.updated_at)"
    )
    completed_at = f"""CASE
        WHEN last_ts IS NULL THEN stored.completed_at
        WHEN {is_in("status", TERMINAL_STATUSES)} THEN updated_at
    END"""
    return (
        summaries.join(
            history.selectExpr(*_JOB_KEY, "struct(*) AS stored"), list(_JOB_KEY), how
        )
        .selectExpr(*_JOB_KEY, *to_select_exprs(**merge_exprs), "last_ts", "stored")
        .selectExpr(
            *_JOB_KEY, *merge_exprs, f"{completed_at} AS completed_at", "last_ts"
        )
    )


def build_job_upserts(history: DataFrame, summaries: DataFrame) -> DataFrame:
    """Build upserts for the summarised jobs, skipping those with no history row or create event."""
    return (
        _merge_summaries(history, summaries, "left")
        .filter("created_at IS NOT NULL")
        .drop("last_ts")
    )


def merge_history(history: DataFrame, events: DataFrame) -> DataFrame:
    """Return the full job history with the events applied."""
    jobs = _merge_summaries(history, summarise_jobs(events), "full")
    return jobs.filter("created_at IS NOT NULL").drop("last_ts")


def get_recent_jobs(history: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most recently created jobs, newest first, with timestamps as ISO strings."""
    if type(limit) is not int or not 1 <= limit <= MAX_RECENT_JOBS:
        raise ValueError(
            f"limit must be a whole number from 1 to {MAX_RECENT_JOBS}, not {limit!r}"
        )
    return (
        history.orderBy(F.desc("created_at"), "job_id")
        .limit(limit)
        .selectExpr(
            "row_number() OVER (ORDER BY created_at DESC, job_id) AS place",
            *(
                name
                for name in schemas.JOB_HISTORY.names
                if name not in TIMESTAMP_COLUMNS
            ),
            *to_select_exprs(
                **{name: format_iso_timestamp(name) for name in TIMESTAMP_COLUMNS}
            ),
        )
    )


def look_up_jobs(
    history: DataFrame, events: DataFrame, job_id: str | None = None
) -> DataFrame:
    """Return the state of every job, or only of ``job_id`` if given.

    ``found_in`` gives the source: ``cache`` (the live view), ``history`` or ``none``.
    """
    now = _get_max_timestamp_literal(events, "ts")
    if job_id is not None:
        history, events = (
            df.filter(F.col("job_id") == job_id) for df in (history, events)
        )
    jobs = _merge_summaries(history, summarise_jobs(events), "full")
    if job_id is not None:
        requested_job = events.sparkSession.sql(
            "SELECT :job_id AS job_id", {"job_id": job_id}
        )
        jobs = requested_job.join(jobs, list(_JOB_KEY), "left")
    found_in = f"""CASE
        WHEN created_at IS NULL THEN 'none'
        WHEN last_ts + {RETENTION} > {now} THEN 'cache'
        ELSE 'history'
    END"""
    state = {
        "status": "status",
        "message": "message",
        "percent_processed": _PROGRESS_PERCENT,
    }
    output_exprs = {
        name: f"IF(created_at IS NULL, NULL, {expr})" for name, expr in state.items()
    }
    return jobs.selectExpr(
        *_JOB_KEY, *to_select_exprs(found_in=found_in, **output_exprs)
    )


def _get_known_jobs(history: DataFrame, events: DataFrame) -> DataFrame:
    """Return jobs with a history row or create event, and their pre-event ``initial`` state."""
    created = events.filter("kind = 'create'").select(*_JOB_KEY).distinct()
    state = to_select_exprs(
        **{
            name: f"coalesce({name}, {default})"
            for name, default in _INITIAL_STATE.items()
        }
    )
    return history.join(created, list(_JOB_KEY), "full").selectExpr(
        *_JOB_KEY, f"struct({', '.join(state)}) AS initial"
    )


def build_state_timeline(history: DataFrame, events: DataFrame) -> DataFrame:
    """Reconstruct the full state of each known job after each of its events."""
    updates = _STATE_UPDATES | {"progress": "progress"}
    forward_fill_exprs = {f"last_{name}": expr for name, expr in updates.items()}
    steps = with_running_columns(
        _deduplicate_events(events, *updates),
        _JOB_KEY,
        _EVENT_SORT_KEY,
        "step",
        forward_fill_exprs,
    )
    state = {
        name: f"coalesce(last_{name}, initial.{name})" for name in ("status", "message")
    }
    state["progress"] = "coalesce(last_progress, 0)"
    state |= {
        name: f"coalesce(last_{name}, initial.{name})" for name in COUNTER_COLUMNS
    }
    return (
        skew_join(steps, _get_known_jobs(history, events), _JOB_KEY, "inner")
        .selectExpr("event_id", "job_id", "ts", "step", *to_select_exprs(**state))
        .selectExpr("*", f"{_PROGRESS_PERCENT} AS percent_processed")
    )


def compute_stage_durations(history: DataFrame, events: DataFrame) -> DataFrame:
    """Count the stages per status and compute duration statistics for the finished ones.

    A stage is a contiguous interval that a job spends in one status. The median is exact. It is
    selected by rank, because Spark's built-in would collect all durations of a status in one task.
    """
    status = "lower(status)"
    steps = with_running_columns(
        _deduplicate_events(events, "status"),
        _JOB_KEY,
        _EVENT_SORT_KEY,
        "step",
        {"now": status},
        {"was": status},
    )
    current_status, previous_status = (
        f"coalesce({name}, lower(initial.status))" for name in ("now", "was")
    )
    stage_starts = (
        skew_join(steps, _get_known_jobs(history, events), _JOB_KEY, "inner")
        .filter(f"step = 1 OR {current_status} != {previous_status}")
        .selectExpr(*_JOB_KEY, "step", "ts", f"{current_status} AS status")
    )
    # The start of a stage is also the end of the previous one.
    stage_boundaries = materialize(
        with_running_columns(
            stage_starts,
            _JOB_KEY,
            ["step"],
            "spell",
            before={"previous": "struct(status, ts)"},
        )
        .selectExpr(
            f"stack(2, status, NULL, previous.status, {seconds_between('previous.ts', 'ts')})"
            " AS (status, seconds)"
        )
        .filter("status IS NOT NULL")
    )
    counts = stage_boundaries.groupBy("status").agg(
        *to_aliased_columns(
            ended="count(seconds)", unended="count_if(seconds IS NULL) - count(seconds)"
        )
    )
    ranked = with_running_columns(
        stage_boundaries, ["status"], ["seconds IS NULL", "seconds"], "place"
    )
    middle_values = "IF(2 * place BETWEEN ended AND ended + 2, double(seconds), NULL)"
    return (
        skew_join(ranked, counts, ["status"], "inner")
        .groupBy(*counts.columns)
        .agg(
            *to_aliased_columns(
                total_seconds="double(sum(seconds))",
                median_seconds=f"avg({middle_values})",
                max_seconds="double(max(seconds))",
            )
        )
    )


def _with_terminal_flag(events: DataFrame, **forward_fill_exprs: str) -> DataFrame:
    """Number each job's events; ``is_over`` is non-null after the first terminal one."""
    terminal_flag = {"is_over": f"IF({_is_terminal('status')}, true, NULL)"}
    return with_running_columns(
        events, _JOB_KEY, _EVENT_SORT_KEY, "step", forward_fill_exprs, terminal_flag
    )


def find_rule_violations(history: DataFrame, events: DataFrame) -> DataFrame:
    """Return the violation count and first violating event per job and tracker rule."""
    rules = {
        "unknown_job": "initial IS NULL",
        "unknown_status": f"NOT {is_in('lower(status)', STATUSES)}",
        "after_terminal": "is_over",
        "completed_with_errors": (
            "lower(status) = 'completed' AND initial IS NOT NULL"
            " AND coalesce(last_errors, initial.errors) > 0"
        ),
    }
    violations = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in rules.items()
    )
    steps = _with_terminal_flag(
        _deduplicate_events(events, "status", "errors"), last_errors="errors"
    )
    return (
        skew_join(steps, _get_known_jobs(history, events), _JOB_KEY)
        .selectExpr("*", f"explode(array_compact(array({violations}))) AS violation")
        .groupBy(*_JOB_KEY, "violation")
        .agg(
            *to_aliased_columns(
                event_count="count(*)", first_event_id="min_by(event_id, step)"
            )
        )
    )


def sequence_events_incrementally(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each job's numbered events from ``since`` to ``ending``, and the events to retract.

    Both bounds are columns of ``events``; see :data:`FIRST_TERMINAL_EVENT`. Previously sequenced
    events carry their existing ``step``, and must include the job's last one before ``since``.
    """
    not_after_terminal = (
        f"ending IS NULL OR struct({', '.join(_EVENT_SORT_KEY)}) <= ending"
    )
    step_offsets = (
        events.filter("ts < since")
        .groupBy(*_JOB_KEY)
        .agg(*to_aliased_columns(ts="max(ts)", steps="max(step)"))
    )
    pending_events = _deduplicate_events(
        events.filter(f"ts >= since AND ({not_after_terminal})"),
        "status",
        "message",
        "1L AS steps",
    )
    combined = pending_events.unionByName(step_offsets, allowMissingColumns=True)
    numbered = with_running_columns(
        combined, _JOB_KEY, _EVENT_SORT_KEY, "place", totals={"step": "steps"}
    ).selectExpr(
        *("event_id", "job_id", "step", "ts", "status", "message"),
        f"{_is_terminal('status')} AS is_terminal",
    )
    retractions = events.filter(f"step IS NOT NULL AND NOT ({not_after_terminal})")
    return numbered.filter("event_id IS NOT NULL"), retractions


def get_events_since_with_predecessor(events: DataFrame) -> DataFrame:
    """Return events from ``since`` onwards, plus each job's last earlier event.

    The earlier event's status is forward-filled.
    """
    sort_key = f"struct({', '.join(_EVENT_SORT_KEY)})"
    latest_aggs = to_aliased_columns(
        last=f"max({sort_key})",
        status=f"max_by(status, IF(status IS NULL, NULL, {sort_key}))",
    )
    # All of a job's earlier events fall into one group, and each later one into its own.
    groups = events.groupBy(
        *_JOB_KEY, *to_aliased_columns(own="IF(ts < since, NULL, event_id)")
    )
    return groups.agg(*latest_aggs).select("last.*", "job_id", "status")


def find_inactivity_gaps(events: DataFrame) -> DataFrame:
    """Find events after which a running job exceeded ``TASK_TIMEOUT`` or sent no further events.

    Open gaps have a null ``resumed_at``; whether they are overdue depends on the current time, see
    :func:`is_overdue`.
    """
    sort_key = "struct(ts, event_id)"
    closed_gaps = with_running_columns(
        _deduplicate_events(events, "status"),
        _JOB_KEY,
        _EVENT_SORT_KEY,
        "step",
        before={"was": "status", "last": sort_key},
    ).selectExpr(*_JOB_KEY, "was", "last", "ts AS resumed_at")
    open_gaps = events.groupBy(*_JOB_KEY).agg(
        *to_aliased_columns(
            was=f"max_by(status, IF(status IS NULL, NULL, {sort_key}))",
            last=f"max({sort_key})",
        )
    )
    return (
        closed_gaps.filter(f"resumed_at > last.ts + {TASK_TIMEOUT}")
        .unionByName(open_gaps, allowMissingColumns=True)
        .filter(f"NOT {_is_terminal('was')}")
        .selectExpr(
            *("last.event_id", "job_id"),
            *to_select_exprs(
                status=f"coalesce(lower(was), {_INITIAL_STATE['status']})",
                silent_since="last.ts",
            ),
            "resumed_at",
        )
    )


def is_overdue(now: str) -> str:
    """Return a SQL predicate for gaps that exceed ``TASK_TIMEOUT`` as of the SQL timestamp ``now``.

    Applies to the output of :func:`find_inactivity_gaps`.
    """
    return f"(coalesce(resumed_at, {now}) > silent_since + {TASK_TIMEOUT})"


def compute_hourly_activity(events: DataFrame) -> DataFrame:
    """Count events, distinct jobs, creations, completions, failures and retries per hour."""
    outcomes = ("completed", "failed", "retrying")
    return (
        _deduplicate_events(events, "kind", "status")
        .groupBy(*to_aliased_columns(hour_start=start_of_hour("ts")))
        .agg(
            *to_aliased_columns(
                event_count="count(*)",
                jobs="count(DISTINCT job_id)",
                created="count_if(kind = 'create')",
                **{
                    status: f"count_if(lower(status) = '{status}')"
                    for status in outcomes
                },
            )
        )
    )
