"""Helpers for attaching an operator's results to its input rows, regardless of their schema."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanatlas.llm.arrays import run_start_mask

# Bytes of text that a task processes at a time. Bounds memory use and suits the CPU cache.
SLICE_BYTES = 1 << 20
# Minimum size counted for a row, to account for fixed per-row overhead.
MIN_ROW_BYTES = 1024
# Sentinel for null ids, so that they sort last.
MAX_ID = 2**63 - 1


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with any input column."""
    return f"_{uuid.uuid4().hex}"


def text() -> Column:
    """Return the ``text`` column, cast to string in case the table contains only nulls."""
    return F.col("text").cast("string").alias("text")


def document_key() -> list[Column]:
    """Return ``doc`` and ``version``, which identify documents even with null or duplicate ids."""
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_ID))
    return [doc.alias("doc"), F.xxhash64(text()).alias("version")]


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns."""
    temp_name = temp_column_name()
    # A generator prevents Spark from re-evaluating the struct for each field and filter.
    df = df.withColumn(temp_name, F.explode(F.array(struct_col)))
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: F.col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def join_document_results(
    docs: DataFrame, results: DataFrame, build_struct: Callable[[Column], Column]
) -> DataFrame:
    """Left join ``results`` to ``docs`` and add the fields of ``build_struct(result)`` as columns.

    ``results`` has at most one row per :func:`document_key`; ``result`` is that row, or null.
    """
    doc_col = temp_column_name()
    version_col = temp_column_name()
    result_col = temp_column_name()
    result = F.col(result_col)
    joined = docs.withColumns(dict(zip((doc_col, version_col), document_key()))).join(
        results.select(F.struct("*").alias(result_col)),
        (F.col(doc_col) == result["doc"]) & (F.col(version_col) == result["version"]),
        "left",
    )
    return with_struct_fields(joined, build_struct(result)).drop(
        doc_col, version_col, result_col
    )


def sample_by_hash(df: DataFrame, size: int) -> DataFrame:
    """Sample about ``size`` distinct rows by content hash, or all of them if there are fewer."""
    return df.filter(
        F.pmod(F.xxhash64("*"), F.lit(max(df.count(), 1))) < size
    ).distinct()


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    by: int | str = "text",
    size: int = SLICE_BYTES,
    least: int = MIN_ROW_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches into row slices with about ``size`` bytes or list items in column ``by``."""
    for batch in filter(len, batches):
        column = batch[by]
        length_fn = (
            pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
        )
        lengths = np.maximum(length_fn(column).fill_null(0).to_numpy(), least)
        starts = np.flatnonzero(
            run_start_mask(np.cumsum(lengths, dtype=np.int64) // size)
        ).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch[start:end]


def prepare_passthrough(
    df: DataFrame,
    inputs: Sequence[Column],
    result_ddl: str,
    drop_columns: Sequence[str] = (),
) -> tuple[DataFrame, StructType, list[str]]:
    """Prepare ``df`` for a UDF that passes columns through and appends those in ``result_ddl``.

    Returns a DataFrame of the ``inputs`` followed by the passthrough columns under positional
    aliases, the UDF's output schema, and the final names of the output columns.
    """
    result_schema = StructType.fromDDL(result_ddl)
    excluded = {name.lower() for name in (*result_schema.names, *drop_columns)}
    aliases = [f"_{index}" for index in range(len(df.columns))]
    passthrough = {
        alias: name
        for alias, name in zip(aliases, df.columns)
        if name.lower() not in excluded
    }
    input_names = df.select(*inputs).columns
    prepared = (
        df.select(*inputs, "*")
        .toDF(*input_names, *aliases)
        .select(*input_names, *passthrough)
    )
    schema = StructType([*prepared.schema.fields[len(inputs) :], *result_schema.fields])
    return prepared, schema, [*passthrough.values(), *result_schema.names]


def map_rows(
    df: DataFrame,
    inputs: Sequence[Column],
    compute: Callable[..., Sequence[pa.Array | np.ndarray]],
    result_ddl: str,
    drop_columns: Sequence[str] = (),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``result_ddl`` by applying ``compute`` to Arrow slices of the ``inputs``.

    Slices are sized by the first input. ``drop_columns`` are not passed through to the output.
    """
    prepared, schema, output_names = prepare_passthrough(
        df, inputs, result_ddl, drop_columns
    )
    num_inputs = len(inputs)
    field_names = schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, 0, slice_bytes):
            yield pa.record_batch(
                [*batch.columns[num_inputs:], *compute(*batch.columns[:num_inputs])],
                field_names,
            )

    return prepared.mapInArrow(process_batches, schema).toDF(*output_names)
