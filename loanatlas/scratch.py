"""Materialize intermediate tables in the shared checkpoint directory and estimate their size.

A result that is used twice, or that feeds a loop, is written as Parquet under
``spark.checkpoint.dir``. This truncates the lineage, survives executor loss, lets downstream
steps prune columns, and gives Spark accurate size statistics.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Container, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession

from loanatlas.errors import JobError
from loanatlas.files import TemporaryFolder
from loanatlas.functions.sql import to_aliased_columns

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_NARROW_OPERATORS = ("Project", "Filter", "Generate")

_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_application_folders_lock = threading.Lock()
_workspace: ContextVar[TemporaryFolder | None] = ContextVar("workspace", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path that all executors can access.

    It is deleted when the enclosing :func:`workspace` exits, or otherwise on application exit.
    """
    return f"{(_workspace.get() or _get_application_folder(spark)).path}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def workspace(spark: SparkSession) -> Iterator[None]:
    """Scope intermediate tables to a job or micro-batch and delete them on exit."""
    folder = TemporaryFolder(spark, _get_application_folder(spark).path)
    token = _workspace.set(folder)
    try:
        yield
    finally:
        _workspace.reset(token)
        folder.remove()


def _get_application_folder(spark: SparkSession) -> TemporaryFolder:
    key = app_id, shared_folder = spark.sparkContext.applicationId, _get_shared_folder(
        spark
    )
    with _application_folders_lock:
        if key not in _application_folders:
            folder = TemporaryFolder(spark, shared_folder, f"loanatlas-{app_id}")
            folder.remove_at_exit()
            _application_folders[key] = folder
        return _application_folders[key]


def _get_shared_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise JobError(f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share")
    return Path(tempfile.gettempdir()).as_uri()


def observe_metrics(
    rows: DataFrame, /, **metric_exprs: str
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that are collected during the write, without an extra pass.

    Apply this directly to the DataFrame being written: further upstream, a stage retried after
    executor loss would be counted twice.
    """
    observation = Observation()
    return rows.observe(observation, *to_aliased_columns(**metric_exprs)), observation


def write_parquet(
    rows: DataFrame, /, path: str, partition_by: str | None = None, **metric_exprs: str
) -> dict[str, Any]:
    """Write the rows as Parquet to a new folder and return the requested metrics."""
    rows, observation = (
        observe_metrics(rows, **metric_exprs) if metric_exprs else (rows, None)
    )
    rows.write.parquet(path, partitionBy=partition_by)
    return observation.get if observation else {}


def materialize_with_metrics(
    rows: DataFrame, /, **metric_exprs: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return the requested metrics."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    metrics = write_parquet(rows, path, **metric_exprs)
    return spark.read.schema(rows.schema).parquet(path), metrics


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write the rows to scratch storage and return a DataFrame that reads them back."""
    return materialize_with_metrics(rows)[0]


def materialize_partitioned(rows: DataFrame, column: str) -> DataFrame:
    """:func:`materialize` the rows partitioned by ``column`` to enable partition pruning."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    write_parquet(rows, path, column)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_unless_scan(rows: DataFrame) -> DataFrame:
    """:func:`materialize` the rows, unless the plan is a file scan with only narrow operators."""
    return rows if _is_file_scan(rows, _NARROW_OPERATORS) else materialize(rows)


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize_unless_scan`, but also return the row count.

    If the rows are written, counting them takes no extra pass.
    """
    if _is_file_scan(rows, _NARROW_OPERATORS):
        return rows, rows.count()
    rows, metrics = materialize_with_metrics(rows, rows="count(*)")
    return rows, metrics["rows"]


def measured(rows: DataFrame) -> DataFrame:
    """:func:`materialize` the rows, unless Spark already has file-based size statistics."""
    return rows if _is_file_scan(rows, ("Project",)) else materialize(rows)


def _is_file_scan(rows: DataFrame, allowed_operators: Container[str]) -> bool:
    plan = rows._jdf.queryExecution().analyzed()
    while (node_name := plan.nodeName()) in allowed_operators:
        plan = plan.child()
    return node_name == "LogicalRelation"


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order."""
    targets = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the rows are within the session's ``spark.sql.autoBroadcastJoinThreshold``.

    Spark knows the size of written tables, and overestimates that of aggregates and joins.
    """
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )
