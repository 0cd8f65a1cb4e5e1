"""Streaming queries over job tracker events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanatlas.functions.dates import start_of_hour
from loanatlas.functions.sql import to_select_exprs, to_aliased_columns
from loanatlas.operators import job_log
from loanatlas.operators.skew import skew_join
from loanatlas.plans.warehouse import Warehouse
from loanatlas.scratch import materialize, materialize_with_metrics
from loanatlas.sources.tables import Table
from loanatlas.streaming.runner import add_once, start, written_down

# Metadata key under which time-dependent views store the latest event time they have seen.
_CLOCK_METADATA_KEY = "clock"


def _deduplicate_batch(batch: DataFrame, target_table: Table) -> DataFrame:
    return batch.select(*target_table.schema.names).distinct()


def _advance_clock(view: Table, latest_ts: str) -> tuple[str, dict[str, str]]:
    """Return the monotonic event time after a batch, as a SQL literal and as view metadata."""
    now = max(latest_ts, view.notes().get(_CLOCK_METADATA_KEY, latest_ts))
    return f"TIMESTAMP_NTZ '{now}'", {_CLOCK_METADATA_KEY: now}


def keep_history(
    events: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert the job history after each batch. The state store holds one summary per job.

    Summaries are merged with a snapshot of the history from the stream's first start: an existing
    job keeps its creation time, while a new job's is backdated if an earlier create arrives late.
    """
    if not warehouse.job_history_start.exists():
        warehouse.job_history_start.replace(warehouse.job_history.read())
    initial_history = warehouse.job_history_start.read()

    def process_batch(summaries: DataFrame, _: int) -> None:
        warehouse.job_history.upsert(
            job_log.build_job_upserts(initial_history, summaries)
        )

    return start(
        job_log.summarise_jobs(events), warehouse, "job_history", process_batch, every
    )


def keep_live_jobs(
    events: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain each job's latest state and a live view of jobs with events in the last week."""
    live_jobs = warehouse.live_jobs

    def process_batch(summaries: DataFrame, _: int) -> None:
        updates, metrics = materialize_with_metrics(
            summaries, latest="string(max(last_ts))"
        )
        if metrics["latest"] is None:
            return
        warehouse.job_states.upsert(updates)
        now, metadata = _advance_clock(live_jobs, metrics["latest"])
        merged = (
            live_jobs.read().join(updates, "job_id", "left_anti").unionByName(updates)
        )
        live_jobs.replace(merged.filter(f"expires_at > {now}"), metadata)

    states = job_log.summarise_jobs(events).selectExpr(
        "job_id",
        "status",
        "message",
        "last_ts",
        f"last_ts + {job_log.RETENTION} AS expires_at",
    )
    return start(states, warehouse, "live_jobs", process_batch, every)


def _with_job_summaries(events: DataFrame, **agg_exprs: str) -> DataFrame:
    """Union the events with a cumulative summary (``outline``) for each job in the batch.

    Summaries are kept in the state store. They list each job's event dates, which are used to
    prune date-partitioned tables to the partitions relevant to the batch.
    """
    agg_exprs = {"days": "collect_set(day)", **agg_exprs}
    dated_events = events.selectExpr(
        "event_id", "job_id", "ts", "status", "message", "date(ts) AS day"
    )
    summaries = dated_events.groupBy("job_id").agg(
        *to_aliased_columns(
            outline=f"struct({', '.join(to_select_exprs(**agg_exprs))})"
        )
    )
    return dated_events.unionByName(summaries, allowMissingColumns=True)


def _previous_day_sql(days_column: str) -> str:
    return f"array_max(filter({days_column}, day -> day < date(since)))"


def _get_affected_jobs_and_days(
    batch: DataFrame, condition: str, *extra_day_exprs: str
) -> tuple[DataFrame, list[str]]:
    """Return the affected jobs' summaries and the day partitions to read.

    ``since`` is a job's earliest event time in the batch. The partitions cover each job's event
    dates from then on, its last event date before that, and any ``extra_day_exprs``.
    """
    days_expr = (
        "filter(days, day -> day >= date(since))"
        f" || array_compact(array({', '.join([_previous_day_sql('days'), *extra_day_exprs])}))"
    )
    jobs = materialize(
        batch.groupBy("job_id")
        .agg(*to_aliased_columns(since="min(ts)", outline="any_value(outline, true)"))
        .select("job_id", "since", "outline.*")
        .filter(condition)
    )
    return jobs, [
        day for (day,) in jobs.selectExpr(f"explode({days_expr})").distinct().collect()
    ]


def follow_jobs(
    events: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Publish each job's events up to its terminal event, partitioned by day.

    Sequence numbers are recomputed only from the job's earliest event in the batch onward.
    """
    followed_events = warehouse.followed_events

    def process_batch(batch: DataFrame, _: int) -> None:
        batch = written_down(batch, warehouse)
        jobs, days = _get_affected_jobs_and_days(
            batch, "ending IS NULL OR since <= ending.ts"
        )
        jobs = jobs.drop("days")
        existing_events = followed_events.read(
            days, lambda df: skew_join(df, jobs, ["job_id"], "left_semi")
        )
        new_events = batch.filter("outline IS NULL").drop("outline")
        combined_events = existing_events.unionByName(
            new_events, allowMissingColumns=True
        )
        job_events = materialize(skew_join(combined_events, jobs, ["job_id"], "inner"))
        upserts, deletes = job_log.sequence_events_incrementally(job_events)
        followed_events.upsert(
            upserts.withColumn("day", F.to_date("ts")), remove=deletes
        )

    events_with_summaries = _with_job_summaries(
        events, ending=job_log.FIRST_TERMINAL_EVENT
    )
    return start(
        events_with_summaries, warehouse, "followed_events", process_batch, every
    )


def watch_silences(
    events: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Publish an alert whenever a running job is inactive for longer than the task limit.

    Alerts are partitioned by day. Each batch recomputes a job's inactivity gaps, starting at the
    last event before its new ones. It also advances the event-time clock, so pending gaps become
    alerts even for jobs that emit no further events.
    """
    event_log = warehouse.heard_events
    alerts = warehouse.silence_alerts
    pending_gaps = warehouse.young_silences

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch = written_down(batch, warehouse)
        latest_ts = batch.selectExpr("string(max(ts))").first()[0]
        if latest_ts is None:
            return
        add_once(
            event_log,
            _deduplicate_batch(batch.filter("outline IS NULL"), event_log),
            batch_id,
        )
        jobs, days = _get_affected_jobs_and_days(
            batch, "true", _previous_day_sql("status_days")
        )
        job_events = skew_join(
            event_log.read(days), jobs.select("job_id", "since"), ["job_id"], "inner"
        )
        affected_events = materialize(
            job_log.get_events_since_with_predecessor(job_events)
        )

        now, metadata = _advance_clock(pending_gaps, latest_ts)
        recomputed_gaps = job_log.find_inactivity_gaps(affected_events).withColumn(
            "day", F.to_date("silent_since")
        )
        gaps = materialize(
            recomputed_gaps.unionByName(
                pending_gaps.read().join(jobs, "job_id", "left_anti")
            )
        )
        overdue = gaps.filter(job_log.is_overdue(now))
        existing_alerts = alerts.read(
            days, lambda df: df.join(affected_events, "event_id", "left_semi")
        )
        alerts.upsert(
            overdue.subtract(existing_alerts),
            remove=existing_alerts.join(overdue, "event_id", "left_anti"),
        )
        pending_gaps.replace(gaps.filter(f"NOT {job_log.is_overdue(now)}"), metadata)

    events_with_summaries = _with_job_summaries(
        events, status_days="collect_set(IF(status IS NULL, NULL, day))"
    )
    return start(
        events_with_summaries, warehouse, "silence_alerts", process_batch, every
    )


def count_activity(
    events: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Recompute and upsert the activity counts for each hour affected by a batch.

    Duplicates can arrive at any time, so events are stored partitioned by day and only the
    batch's partitions are reread.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        add_once(
            warehouse.events_by_day,
            _deduplicate_batch(batch, warehouse.events_by_day),
            batch_id,
        )
        hours, metrics = materialize_with_metrics(
            batch.select("hour_start").distinct(),
            days="collect_set(string(date(hour_start)))",
        )
        stored_events = warehouse.events_by_day.read(metrics["days"])
        affected_events = skew_join(stored_events, hours, ["hour_start"], "left_semi")
        warehouse.job_activity.upsert(job_log.compute_hourly_activity(affected_events))

    dated_events = events.selectExpr(
        "*", "date(ts) AS day", f"{start_of_hour('ts')} AS hour_start"
    )
    return start(dated_events, warehouse, "job_activity", process_batch, every)
