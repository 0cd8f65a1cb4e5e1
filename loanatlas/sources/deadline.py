"""Extraction with a timeout, for sources that may hang."""

import uuid
from collections.abc import Callable
from concurrent.futures import Future
from threading import Thread

from pyspark.sql import DataFrame, SparkSession

from loanatlas.scratch import materialize


def extract_with_timeout(
    spark: SparkSession, read_source: Callable[[], DataFrame], timeout: float
) -> DataFrame:
    """Materialize a source within ``timeout`` seconds, or raise TimeoutError or the source's error.

    Rows are returned only once fully materialized, so a failure never yields partial data.
    The extract runs in a daemon thread, since a hung connection may never return.
    """
    tag = f"extract-{uuid.uuid4().hex}"
    future: Future[DataFrame] = Future()

    def run_extract() -> None:
        try:
            spark.sparkContext.addJobTag(tag)
            spark.sparkContext.setInterruptOnCancel(True)
            df = read_source()
            if future.set_running_or_notify_cancel():
                future.set_result(materialize(df))
        except Exception as error:
            if not future.cancelled():
                future.set_exception(error)

    Thread(target=run_extract, name=tag, daemon=True).start()
    try:
        return future.result(timeout=timeout)
    except TimeoutError:
        future.cancel()
        spark.sparkContext.cancelJobsWithTag(tag)
        raise TimeoutError(
            f"the source did not deliver within {timeout:g} seconds"
        ) from None
