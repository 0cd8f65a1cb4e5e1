"""Text services that generate replies to advice prompts.

A service takes a DataFrame with ``cluster_key`` and ``prompt`` and returns one row per prompt
with ``cluster_key`` and ``reply``. The reply is null if the call failed.
"""

import json
import logging
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanatlas.functions.sql import to_aliased_columns
from loanatlas.operators.advice import get_latest_replies
from loanatlas.scratch import new_scratch_path

log = logging.getLogger(__name__)

TextService = Callable[[DataFrame], DataFrame]

MAX_CONCURRENT_CALLS = 20
# Calls are I/O-bound, so each task runs several concurrently.
CALLS_PER_TASK = 5
# Recorded replies are split into files of this many rows, so a batch reads only those it needs.
REPLIES_PER_FILE = 2_000


def make_concurrent_service(
    client: Callable[[str], str], concurrency: int = MAX_CONCURRENT_CALLS
) -> TextService:
    """Build a service that calls ``client`` per prompt, with at most ``concurrency`` in flight."""
    if concurrency < 1:
        raise ValueError(f"concurrency must be at least 1, not {concurrency}")
    num_tasks = max(concurrency // CALLS_PER_TASK, 1)
    threads_per_task = concurrency // num_tasks

    def fetch_reply(prompt: str) -> bytes | None:
        try:
            return client(prompt).encode(errors="replace")
        except Exception as error:
            log.warning("the text service failed: %r", error)
            return None

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(threads_per_task) as pool:
            for batch in batches:
                replies = list(pool.map(fetch_reply, batch["prompt"].to_pylist()))
                keys = batch.select(["cluster_key"])
                yield keys.append_column("reply", pa.array(replies, pa.string()))

    def service(prompts: DataFrame) -> DataFrame:
        repartitioned = prompts.select("cluster_key", "prompt").repartition(
            num_tasks, "cluster_key"
        )
        return repartitioned.mapInArrow(
            process_batches, "cluster_key STRING, reply STRING"
        )

    return service


@dataclass(frozen=True)
class ChatModel:
    """An HTTP chat-completions client, for use with :func:`make_concurrent_service`."""

    url: str
    model: str
    api_key: str | None = field(default=None, repr=False)
    max_tokens: int = 250
    timeout_seconds: float = 60.0

    def __call__(self, prompt: str) -> str:
        body = {
            "model": self.model,
            "messages": [{"role": "user", "content": prompt}],
            "max_tokens": self.max_tokens,
            "response_format": {"type": "json_object"},
        }
        request = urllib.request.Request(
            self.url, json.dumps(body).encode(), {"Content-Type": "application/json"}
        )
        if self.api_key:
            request.add_unredirected_header("Authorization", f"Bearer {self.api_key}")
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            return json.load(response)["choices"][0]["message"]["content"]


def configured_model(spark: SparkSession) -> ChatModel | None:
    """Build a client from ``spark.loanatlas.chat.url``, ``.model`` and ``.token``, if configured."""
    url, model, token = (
        spark.conf.get(f"spark.loanatlas.chat.{name}", None)
        for name in ("url", "model", "token")
    )
    return ChatModel(url, model, token) if url and model else None


def make_replay_service(replies: DataFrame) -> TextService:
    """Build a service that replays the latest recorded reply for each cluster.

    Replies are written sorted by key, and each call reads only the requested key range.
    Batches requested in key order therefore scan the replies only once overall.
    """
    spark = replies.sparkSession
    latest = get_latest_replies(replies).drop("reply_id")
    folder = new_scratch_path(spark, "replies")
    sorted_replies = latest.dropna(subset="cluster_key").orderBy("cluster_key")
    sorted_replies.write.option("maxRecordsPerFile", REPLIES_PER_FILE).parquet(folder)

    def read_replies(*paths: str) -> DataFrame:
        return spark.read.schema(latest.schema).parquet(*paths)

    # Compare keys as bytes so that Python matches Spark's ordering, even for invalid UTF-8.
    bound_exprs = to_aliased_columns(
        low="binary(min(cluster_key))", high="binary(max(cluster_key))"
    )
    file_ranges = (
        read_replies(folder).groupBy("_metadata.file_name").agg(*bound_exprs).collect()
    )

    def service(prompts: DataFrame) -> DataFrame:
        keys = prompts.select("cluster_key")
        min_key, max_key = (
            bound or b"" for bound in keys.coalesce(1).agg(*bound_exprs).first()
        )
        paths = [
            f"{folder}/{name}"
            for name, low, high in file_ranges
            if low <= max_key and high >= min_key
        ]
        in_range = F.col("cluster_key").cast("binary").between(min_key, max_key)
        return keys.join(read_replies(*paths).filter(in_range), "cluster_key", "left")

    return service
