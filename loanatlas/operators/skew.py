"""Helpers for joining and grouping on skewed keys."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanatlas.scratch import (
    materialize_and_count,
    fits_broadcast,
    materialize,
    measured,
)

SKEW_THRESHOLD_CONF = "spark.loanatlas.crowdedRows"
DEFAULT_SKEW_THRESHOLD = 20_000
# Maximum number of skewed keys to inline in an IN filter, which is pushed down to the scan.
LISTED_KEYS = 100
# Expected number of sampled rows for a group right at the skew threshold.
_SAMPLED_ROWS = 200


def split_skewed_groups(
    rows: DataFrame, key: str
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups that fit in one task and skewed groups (``None`` if there are none).

    Skew is detected by sampling the key, which must be non-null. A group at half the threshold may
    be flagged, which only costs time. The probability of missing one above it is below 10 ** -14.
    """
    threshold = int(
        rows.sparkSession.conf.get(SKEW_THRESHOLD_CONF, str(DEFAULT_SKEW_THRESHOLD))
    )
    fraction = min(_SAMPLED_ROWS / threshold, 1.0)
    key_counts_df = rows.select(key).sample(fraction, seed=0).groupBy(key).count()
    skewed_keys_df = key_counts_df.filter(f"count > {threshold * fraction / 2}").select(
        key
    )
    skewed_keys = [value for (value,) in skewed_keys_df.head(LISTED_KEYS + 1)]
    if not skewed_keys:
        return rows, None
    if len(skewed_keys) <= LISTED_KEYS:
        return rows.filter(~F.col(key).isin(skewed_keys)), rows.filter(
            F.col(key).isin(skewed_keys)
        )
    skewed_keys_df = materialize(skewed_keys_df)
    return skew_join(rows, skewed_keys_df, [key], "left_anti"), skew_join(
        rows, skewed_keys_df, [key], "left_semi"
    )


def equi_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: str = "true",
) -> DataFrame:
    """Join ``table`` to ``rows`` on non-skewed ``keys`` and the additional condition ``where``.

    Nothing is materialized, counted or sampled, and Spark chooses the join strategy.
    """
    key_aliases = {key: f"_table_{key}" for key in keys}
    key_condition = " AND ".join(
        f"{key} = {alias}" for key, alias in key_aliases.items()
    )
    joined_df = rows.join(
        table.withColumnsRenamed(key_aliases),
        F.expr(f"{key_condition} AND ({where})"),
        how,
    )
    return joined_df.drop(*key_aliases.values())


def skew_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: str = "true",
) -> DataFrame:
    """Join like :func:`equi_join`, handling keys that may be skewed in ``rows``.

    ``how`` must be left, inner, left_semi or left_anti. Hot keys are salted unless Spark will
    auto-broadcast ``table``. If its estimated size is too large to broadcast, ``table`` is
    materialized first to measure its actual size.
    """
    if not fits_broadcast(table):
        table = measured(table)
    if fits_broadcast(table):
        return equi_join(rows, table, keys, how, where)
    key_hash = f"xxhash64({', '.join(keys)})"
    rows, row_count = materialize_and_count(rows)
    hot_keys = _find_hot_keys(rows.selectExpr(f"{key_hash} AS _hot"), row_count)
    if not hot_keys.num_rows:
        return equi_join(rows, table, keys, how, where)
    salt_counts_df = F.broadcast(rows.sparkSession.createDataFrame(hot_keys))

    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = df.join(salt_counts_df, F.expr(f"{key_hash} = _hot"), "left")
        return joined_df.selectExpr("*", f"{salt_expr} AS _salt").drop("_hot", "_salts")

    # Derive the salt from a hash of the row so that it is deterministic across task retries.
    rows = with_salt(rows, "pmod(xxhash64(*), coalesce(_salts, 1))")
    table = with_salt(table, "explode(sequence(0, coalesce(_salts, 1) - 1))")
    return equi_join(rows, table, [*keys, "_salt"], how, where).drop("_salt")


def _find_hot_keys(hashes_df: DataFrame, size: int) -> pa.Table:
    """Return the hash and salt count of each key with more rows than the average partition.

    The number of such keys is roughly bounded by the partition count, which keeps the result small.
    Null keys are hashed too, so they are salted like any other key.
    """
    num_partitions = int(
        hashes_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    rows_per_partition = size // num_partitions + 1
    fraction = min(_SAMPLED_ROWS / rows_per_partition, 1.0)
    return (
        hashes_df.sample(fraction, seed=0)
        .groupBy("_hot")
        .agg(F.expr(f"ceil(count(*) / {rows_per_partition * fraction}D) AS _salts"))
        .filter("_salts > 1")
        .toArrow()
    )
