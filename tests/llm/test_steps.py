from concurrent.futures import ThreadPoolExecutor
from threading import Event

from loanatlas.llm.steps import distilled
from tests.tables import settings

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def test_concurrent_operators_restore_session_config(spark):
    first_started, second_started = Event(), Event()

    def run_first():
        first_started.set()
        assert second_started.wait(60)
        return spark.range(1)

    def run_second():
        second_started.set()
        first_future.result(60)
        assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == "true"
        return spark.range(2)

    with settings(spark, {SHUFFLE_CLEANUP_KEY: "false"}), ThreadPoolExecutor() as pool:
        first_future = pool.submit(distilled, spark, run_first)
        assert first_started.wait(60)
        assert distilled(spark, run_second).count() == 2
        assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == "false"
