"""Query discovery and execution by name."""

import inspect
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanatlas.errors import JobError
from loanatlas.queries import (
    advice,
    clusters,
    credits,
    estimates,
    jobs,
    layers,
    portfolio,
    sectors,
    streams,
)
from loanatlas.queries.inputs import Origin

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    modules = (
        credits,
        sectors,
        layers,
        clusters,
        portfolio,
        advice,
        jobs,
        streams,
        estimates,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def run_as_of(
    name: str, spark: SparkSession, origin: Origin, run_day: date
) -> DataFrame:
    """Run the named query, passing ``run_day`` as the as-of date if the query accepts one."""
    query = all_queries()[name]
    parameters = inspect.signature(query).parameters
    if not isinstance(origin, str) and "origin" not in parameters:
        raise JobError(
            f"{name} needs the source tables and cannot start from a warehouse"
        )
    return (
        query(spark, origin, run_day)
        if "run_day" in parameters
        else query(spark, origin)
    )
