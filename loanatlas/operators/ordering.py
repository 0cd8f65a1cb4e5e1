"""Row numbers, forward fills and running totals for groups of any size.

A window function processes each group in a single task. To avoid that, rows are range-partitioned
into blocks, the window is evaluated within each block, and the results are then adjusted with each
group's values from preceding blocks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanatlas.functions.sql import to_select_exprs, to_column_map, to_aliased_columns
from loanatlas.scratch import materialize_with_metrics


def with_running_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    number: str,
    so_far: Mapping[str, str] | None = None,
    before: Mapping[str, str] | None = None,
    totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running columns per group of ``keys``, or over all rows if ``keys`` is empty.

    ``order`` lists ascending sort expressions, and ``number`` names the 1-based bigint row number
    column. The remaining arguments map output column names to expressions: ``so_far`` takes the
    last non-null value up to and including the current row, ``before`` does the same excluding the
    current row, and ``totals`` computes an integer running sum including the current row.
    """
    so_far, before, totals = dict(so_far or {}), dict(before or {}), dict(totals or {})

    def apply_block_windows(blocks_df: DataFrame) -> DataFrame:
        window = (
            f"PARTITION BY {', '.join(['_block', *keys])} ORDER BY {', '.join(order)}"
        )
        inclusive_window, exclusive_window = (
            f"OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"
            for frame_end in ("CURRENT ROW", "1 PRECEDING")
        )
        columns = {
            number: f"bigint(row_number() {inclusive_window})",
            **{
                name: f"last({expr}, true) {inclusive_window}"
                for name, expr in so_far.items()
            },
            **{
                name: f"last({expr}, true) {exclusive_window}"
                for name, expr in before.items()
            },
            **{
                name: f"sum({expr}) {inclusive_window}" for name, expr in totals.items()
            },
        }
        return blocks_df.selectExpr("*", *to_select_exprs(**columns))

    partitioned_df = df.repartitionByRange(*keys, *map(F.expr, order))
    windowed_df, metrics = materialize_with_metrics(
        apply_block_windows(
            partitioned_df.selectExpr("*", "spark_partition_id() AS _block")
        ),
        several="min(_block) < max(_block)",
    )
    if metrics["several"]:
        windowed_df = _propagate_across_blocks(
            windowed_df, keys, number, so_far | before, totals
        )
    return windowed_df.drop("_block")


def with_row_index(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], index_col: str
) -> DataFrame:
    """Add a consecutive, 0-based row index within each group."""
    return with_running_columns(df, keys, order, index_col).withColumn(
        index_col, F.expr(f"{index_col} - 1")
    )


def _propagate_across_blocks(
    windowed_df: DataFrame,
    keys: Sequence[str],
    number: str,
    fill_exprs: Mapping[str, str],
    totals: Mapping[str, str],
) -> DataFrame:
    """Propagate row numbers, totals and forward-filled values for groups that span blocks.

    Only a block's first group can start in an earlier one, so at most one row per block is broadcast.
    """
    sum_exprs = {number: "count(*)"} | {
        name: f"sum({expr})" for name, expr in totals.items()
    }
    last_value_exprs = {
        name: f"max_by({expr}, IF(({expr}) IS NULL, NULL, {number}))"
        for name, expr in fill_exprs.items()
    }
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    preceding_window = f"({partition_clause} ORDER BY _block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    fields = [
        "_block",
        *keys,
        *(f"sum({name}) OVER {preceding_window} AS {name}" for name in sum_exprs),
        *(
            f"last({name}, true) OVER {preceding_window} AS {name}"
            for name in fill_exprs
        ),
    ]
    carryover_df = (
        windowed_df.groupBy("_block", *keys)
        .agg(*to_aliased_columns(**sum_exprs, **last_value_exprs))
        .selectExpr(f"struct({', '.join(fields)}) AS _brought")
        .filter(f"_brought.{number} IS NOT NULL")
    )
    join_condition = " AND ".join(
        f"{key} <=> _brought.{key}" for key in ("_block", *keys)
    )
    adjusted_exprs = {name: f"coalesce({name}, _brought.{name})" for name in fill_exprs}
    adjusted_exprs |= {
        name: f"{name} + coalesce(_brought.{name}, 0)" for name in sum_exprs
    }
    return (
        windowed_df.join(F.broadcast(carryover_df), F.expr(join_condition), "left")
        .withColumns(to_column_map(**adjusted_exprs))
        .drop("_brought")
    )
