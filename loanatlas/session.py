"""Build a Spark session with settings tuned for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Streams keep one state row per loan, job or cluster indefinitely, so store state on disk.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# Defaults for streaming queries, applied unless the session overrides them.
STREAM_SETTINGS = {
    **_ROCKSDB_STATE_SETTINGS,
    # Share one memory budget across all partitions on an executor.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Tracking the state row count requires a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # The JVM does not JIT-compile larger methods, such as those generated to clean wide rows.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# Results do not depend on these settings; the jobs also run in an externally created session.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    **_ROCKSDB_STATE_SETTINGS,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Streams and loops reuse plans that together exceed the default cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and checkpoint directory come from spark-submit."""
    builder = SparkSession.builder.appName("loanatlas")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()
