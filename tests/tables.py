"""Helpers for building small test tables. All people, places and numbers are synthetic."""

import io
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanatlas import schemas
from loanatlas.operators.assignment import SectorMap
from loanatlas.operators.polygons import build_polygons
from loanatlas.operators.skew import SKEW_THRESHOLD_CONF
from loanatlas.plans.tracker import JobTracker
from loanatlas.scratch import materialize
from loanatlas.sources.extracts import ParquetSource

RUN_DAY = date(2026, 2, 10)
CLOSINGS = NOVEMBER, DECEMBER, JANUARY = (
    date(2025, 11, 30),
    date(2025, 12, 31),
    date(2026, 1, 31),
)
BASE_TIME = datetime(2026, 1, 1)

LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    SKEW_THRESHOLD_CONF: "20",
}

Ring = Sequence[tuple[float, float]]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _to_arrow_table(schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType | str, rows: Iterable) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Omitted columns are null."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = (
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    )
    return spark.createDataFrame(_to_arrow_table(schema, records), schema)


def write_source_file(
    path: Path, name: str, rows: Iterable[Mapping], drop_columns: Sequence[str] = ()
) -> None:
    """Write rows of the named source table as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(schemas.SOURCE_SCHEMAS[name], rows).drop_columns(drop_columns),
        path,
    )


def make_parquet_source(
    spark: SparkSession, folder: Path, **tables: Iterable[Mapping]
) -> ParquetSource:
    for name, rows in tables.items():
        write_source_file(folder / f"{name}.parquet", name, rows)
    return ParquetSource(spark, str(folder))


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = (df.selectExpr(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def make_loans(*rows: Mapping) -> list[dict]:
    """Build raw credit rows in extract order, defaulting to one client at January month end."""
    defaults = {
        "dpi": "001",
        "fecha": "31/01/2026",
        "mora": "0",
        "capital_concedido": "100",
    }
    return [
        {"extract_row": row_number, **defaults, **row}
        for row_number, row in enumerate(rows, 1)
    ]


def make_client(
    dpi: str, position: tuple[float, float] | None = None, **overrides
) -> dict:
    """Build a cleaned client row at (lat, lon), by default in good standing at January month end."""
    defaults = {
        "dpi": dpi,
        "fecha": JANUARY,
        "kpi": "Sana",
        "mora": 0,
        "capital_concedido": 100,
    }
    location = dict(
        zip(("latitud", "longitud"), position or ()), tiene_coordenadas=bool(position)
    )
    return defaults | location | overrides


def box(west: float, south: float, east: float, north: float) -> Ring:
    return [(west, south), (east, south), (east, north), (west, north)]


def make_vertices(rings: Mapping[int, Ring]) -> list[dict]:
    return [
        {
            "gforms": gforms,
            "id_sector": index,
            "lon": lon,
            "lat": lat,
            "promotor": f"P{gforms}",
        }
        for gforms, ring in rings.items()
        for index, (lon, lat) in enumerate(ring)
    ]


def make_sector_map(spark: SparkSession, rings: Mapping[int, Ring]) -> SectorMap:
    polygons_df = build_polygons(
        make_df(spark, schemas.RAW_VERTICES, make_vertices(rings))
    )
    return SectorMap.of(materialize(polygons_df))


def timestamp_at(seconds: float) -> datetime:
    return BASE_TIME + timedelta(seconds=seconds)


def make_event(
    event_id: int, job_id: str, seconds: float, status: str | None = None, **overrides
) -> dict:
    defaults = {
        "event_id": event_id,
        "job_id": job_id,
        "ts": timestamp_at(seconds),
        "kind": "status",
    }
    return {**defaults, "status": status, **overrides}


def make_stored_job(job_id: str, **overrides) -> dict:
    counters = dict.fromkeys(("total_records", "processed_records", "errors"), 0)
    timestamps = dict.fromkeys(("created_at", "updated_at"), timestamp_at(-86_400))
    return {
        "job_id": job_id,
        "status": "loading",
        **counters,
        **timestamps,
        **overrides,
    }


def get_job_statuses(tracker: JobTracker, job_prefix: str = "") -> list[str]:
    """Return the recorded statuses of jobs whose ID starts with ``job_prefix``, in event order."""
    events_df = tracker.events().where(
        f"status IS NOT NULL AND startswith(job_id, '{job_prefix}')"
    )
    return [status for _, status in collect_sorted(events_df, "event_id", "status")]


def layer(layer_id: int, name: str, is_active: bool = True) -> dict:
    return {
        "layer_id": layer_id,
        "layer_name": name,
        "is_active": is_active,
        "total_features": 99,
    }


def make_feature(feature_id: int, layer_id: int) -> dict:
    return {
        "feature_id": feature_id,
        "layer_id": layer_id,
        "feature_index": 0,
        "geometry": "old",
    }


def made_up_reply(prompt: str) -> str:
    """Return a stub language model response."""
    return '{"insights": "Todo bien.", "acciones_recomendadas": "Sigue así."}'


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute the query and return its total uncompressed shuffle size in bytes."""

    def sum_shuffle_bytes(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("dataSize").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        children = node.children()
        return node_bytes + sum(
            sum_shuffle_bytes(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan().executedPlan())
