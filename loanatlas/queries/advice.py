"""Queries for promoter advice: prompt building, reply parsing and the end-to-end job."""

from pyspark.sql import DataFrame, SparkSession

from loanatlas.operators import advice
from loanatlas.plans.advice import write_advice
from loanatlas.queries.inputs import read, create_temp_warehouse
from loanatlas.sources import text_service


def advice_pending(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored clusters without advice, which a resumed advice job would process."""
    pending = read(spark, folder, "stored_clusters").filter(advice.IS_PENDING)
    return pending.select(
        "cluster_key", "gforms", "promotor", "categoria", "nivel_impacto"
    )


def advice_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """Return a text summary of each stored cluster's metrics and its text service prompt."""
    return advice.build_prompts(read(spark, folder, "stored_clusters"))


def advice_reply_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the insight and recommended action from each recorded reply, even if malformed."""
    replies = read(spark, folder, "advice_replies").drop("failure").distinct()
    return advice.parse_replies(replies)


def advice_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Replay recorded replies for pending clusters and return every stored cluster's advice."""
    warehouse = create_temp_warehouse(spark, folder, "stored_clusters")
    before = warehouse.clusters.read().selectExpr(
        "cluster_key", f"{advice.IS_PENDING} AS was_pending"
    )
    write_advice(
        warehouse,
        text_service.make_replay_service(read(spark, folder, "advice_replies")),
    )
    return before.join(warehouse.clusters.read(), "cluster_key").selectExpr(
        "cluster_key",
        *advice.ADVICE_COLUMNS,
        "was_pending",
        f"{advice.IS_PENDING} AS still_pending",
    )


def advice_generation(spark: SparkSession, folder: str) -> DataFrame:
    """Regenerate every stored cluster's advice with the session's configured language model.

    ``written_by`` is ``language_model`` if the advice changed and ``unchanged`` otherwise, for
    example after a failed call. If no model is configured, the advice is left as is and
    ``written_by`` is ``no_model``.
    """
    model = text_service.configured_model(spark)
    warehouse = create_temp_warehouse(spark, folder, "stored_clusters")
    advice_struct = f"struct({', '.join(advice.ADVICE_COLUMNS)})"
    before = warehouse.clusters.read().selectExpr(
        "cluster_key", f"{advice_struct} AS stored"
    )
    write_advice(
        warehouse,
        model and text_service.make_concurrent_service(model),
        only_pending=False,
    )
    written_by = (
        f"IF({advice_struct} = stored, 'unchanged', 'language_model')"
        if model
        else "'no_model'"
    )
    return before.join(warehouse.clusters.read(), "cluster_key").selectExpr(
        "cluster_key",
        "categoria",
        "nivel_impacto",
        *advice.ADVICE_COLUMNS,
        f"{written_by} AS written_by",
    )


def advice_error_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return how often recorded replies leave a pending cluster without advice, with an alert."""
    pending = read(spark, folder, "stored_clusters").filter(advice.IS_PENDING)
    replies = advice.get_latest_replies(read(spark, folder, "advice_replies"))
    with_replies = pending.select("cluster_key", "categoria").join(
        replies, "cluster_key", "left"
    )
    return advice.compute_error_rates(advice.parse_replies(with_replies))
