"""Cleanup of intermediate tables and shuffle files for multi-step operators."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from loanatlas.scratch import new_scratch_path, workspace

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per session: the number of active operators and the config value before the first one started.
_active_sessions: dict[SparkSession, tuple[int, str]] = {}
_active_sessions_lock = threading.Lock()


def distilled(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Write the result of ``build`` to the shared checkpoint directory and read it back.

    Intermediate tables written by ``build`` are deleted afterwards. Each of its steps materializes
    a table, so a step's shuffle files are released as soon as it finishes.
    """
    path = new_scratch_path(spark, "findings")
    with _enable_shuffle_cleanup(spark), workspace(spark):
        result = build()
        result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup for the session.

    Operators may run concurrently in several threads, so the last to exit restores the setting.
    """
    with _active_sessions_lock:
        ref_count, original_value = _active_sessions.get(
            spark, (0, spark.conf.get(_SHUFFLE_CLEANUP_CONF))
        )
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        _active_sessions[spark] = ref_count + 1, original_value
    try:
        yield
    finally:
        with _active_sessions_lock:
            ref_count, original_value = _active_sessions.pop(spark)
            if ref_count > 1:
                _active_sessions[spark] = ref_count - 1, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_value)
