"""Streaming write-back of text service replies."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loanatlas.operators import advice
from loanatlas.plans.warehouse import Warehouse
from loanatlas.scratch import materialize, observe_metrics
from loanatlas.streaming.runner import start

log = logging.getLogger(__name__)


def write_back(
    replies: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Update each cluster with the advice from its latest reply and record the applied reply.

    The state store holds the latest reply per cluster, so a late, older reply never overwrites it.
    Clusters with advice are counted once at startup; each batch updates the count incrementally.
    """
    has_advice = f"NOT {advice.IS_PENDING}"
    count_exprs = (f"count_if({has_advice})", "count(*)")
    advised_count, total_count = (
        warehouse.clusters.read().selectExpr(*count_exprs).first()
    )

    def process_batch(latest_replies: DataFrame, _: int) -> None:
        nonlocal advised_count
        parsed_replies = materialize(advice.parse_replies(latest_replies))
        clusters = warehouse.clusters.read(
            narrow=lambda df: df.join(parsed_replies, "cluster_key", "left_semi")
        )
        updates, observation = observe_metrics(
            advice.apply_advice(
                clusters.selectExpr("*", f"{has_advice} AS had_advice"), parsed_replies
            ),
            gained=f"count_if({has_advice}) - count_if(had_advice)",
        )
        warehouse.clusters.upsert(updates)
        warehouse.applied_replies.upsert(parsed_replies)
        advised_count += observation.get["gained"]
        log.info("%d of %d clusters have advice", advised_count, total_count)

    return start(
        advice.get_latest_replies(replies),
        warehouse,
        "advice_writeback",
        process_batch,
        every,
    )
