"""Job that generates cluster advice with a text service."""

import logging

from loanatlas.operators import advice
from loanatlas.operators.ordering import with_row_index
from loanatlas.plans.tracker import Job, JobReport
from loanatlas.plans.warehouse import Warehouse
from loanatlas.scratch import materialize_with_metrics, new_scratch_path, write_parquet
from loanatlas.sources.text_service import TextService

log = logging.getLogger(__name__)

# Limits how many service replies can be lost if the job is interrupted.
BATCH_SIZE = 200


def write_advice(
    warehouse: Warehouse,
    service: TextService | None,
    only_pending: bool = True,
    batch_size: int = BATCH_SIZE,
) -> JobReport:
    """Generate advice for pending clusters, or regenerate it for all clusters.

    Each batch is upserted as soon as its replies arrive, so rerunning an interrupted job resumes
    with the clusters still pending. Nothing changes without a service. When regenerating, a call
    that returns no insight leaves the cluster's existing advice unchanged.
    """
    if batch_size < 1:
        raise ValueError(f"batch_size must be at least 1, not {batch_size}")

    def run_attempt(job: Job) -> JobReport:
        return advise_clusters(job, warehouse, service, only_pending, batch_size)

    return warehouse.tracker.run("advice", run_attempt, retries=1)


def advise_clusters(
    job: Job,
    warehouse: Warehouse,
    service: TextService | None,
    only_pending: bool = True,
    batch_size: int = BATCH_SIZE,
) -> JobReport:
    """Generate advice as a stage of an already running job. See :func:`write_advice`."""
    if service is None:
        return JobReport("no text service is set, so no advice was written")
    selected = warehouse.clusters.read().filter(
        advice.IS_PENDING if only_pending else "true"
    )
    indexed = with_row_index(selected, (), ["cluster_key"], "place")
    staging_path = new_scratch_path(warehouse.spark, "advice")
    batched = indexed.selectExpr(*selected.columns, f"place DIV {batch_size} AS batch")
    total = write_parquet(
        batched, staging_path, partition_by="batch", total="count(*)"
    )["total"]
    job.status(
        "generating_ai", f"writing advice for {total:,} clusters", total_records=total
    )

    failed = 0
    for batch_id, offset in enumerate(range(0, total, batch_size)):
        clusters = warehouse.spark.read.schema(selected.schema).parquet(
            f"{staging_path}/batch={batch_id}"
        )
        # Materialize the replies so downstream actions do not call the service again.
        replies, metrics = materialize_with_metrics(
            advice.parse_replies(service(advice.build_prompts(clusters))),
            failed=f"count_if({advice.IS_PENDING})",
        )
        updates = (
            replies if only_pending else replies.filter(f"NOT {advice.IS_PENDING}")
        )
        warehouse.clusters.upsert(advice.apply_advice(clusters, updates))
        failed = failed + metrics["failed"]
        processed = min(offset + batch_size, total)
        job.progress(processed, total, f"{processed:,} of {total:,} clusters answered")

    error_rate = failed / max(total, 1)
    message = (
        f"{total:,} clusters attempted, {failed:,} ({error_rate:.0%}) got no insight"
    )
    if failed:
        log.log(
            (
                logging.ERROR
                if error_rate > advice.ERROR_RATE_THRESHOLD
                else logging.WARNING
            ),
            message,
        )
    return JobReport(
        message, {"attempted": total, "failed": failed}, total, total - failed
    )
