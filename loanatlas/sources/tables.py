"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder deletes the old rows before the new ones exist. Instead, every write
goes to its own folder, and a small version manifest then lists the folders that make up the
table. A failed write commits nothing, readers never see partial data, and a job can overwrite
a table that it is reading. Files are never deleted; see :meth:`Table.superseded`.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Container, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanatlas.errors import JobError
from loanatlas.files import Folder
from loanatlas.functions.sql import identifier
from loanatlas.operators.columns import conform_to_schema
from loanatlas.scratch import write_parquet

# Appends and updates are stored as separate parts. A partition is compacted at this many parts.
MAX_PARTS = 16

TableMetadata = Mapping[str, Any]


@dataclass(frozen=True)
class _Part:
    """One partition of a single write. ``rows`` is that write's average row count per partition."""

    load: str
    partition: str | None
    is_update: bool
    rows: int = 0


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: StructType | None = None
    parts: Sequence[_Part] = ()
    notes: TableMetadata = field(default_factory=dict)


class Table:
    """A versioned Parquet table that supports one writer at a time.

    If ``schema`` is given, rows are conformed to it by column name; otherwise each :meth:`replace`
    resets the schema. ``partition_by`` names a non-null date or integer column. ``key`` lists the
    primary key columns and enables upserts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        partition_by: str | None = None,
        key: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.schema = schema
        self.partition_by = partition_by
        self.key = list(key)
        self._last_seen = 0

    def exists(self) -> bool:
        """Return whether any version has been committed, even an empty one."""
        return self._current().number > 0

    def required(self) -> "Table":
        """Return this table, or raise JobError if it has no committed version."""
        if not self.exists():
            raise JobError(f"nothing has been published at {self.path}")
        return self

    def notes(self) -> TableMetadata:
        """Return the metadata committed with the rows since the last full overwrite."""
        return self._current().notes

    def partitions(self) -> list[str]:
        """Return the committed ``partition_by`` values as strings."""
        return sorted({part.partition for part in self._current().parts})

    def read(
        self,
        partitions: Iterable[object] | None = None,
        narrow: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Read the current snapshot, optionally restricted to the given partitions.

        ``narrow`` filters rows before updates are merged, so it must only reference columns that
        updates never change.
        """
        version = self._current()
        selected = None if partitions is None else set(map(str, partitions))
        parts = [
            part
            for part in version.parts
            if selected is None or part.partition in selected
        ]
        if version.schema is None:
            raise JobError(f"nothing has been published at {self.path}")
        rows = self._merged(parts, version.schema, narrow)
        return rows.filter("_gone IS NULL").selectExpr(
            *map(identifier, version.schema.names)
        )

    def replace(
        self, rows: DataFrame, notes: TableMetadata | None = None, if_empty: bool = True
    ) -> int:
        """Overwrite the table and return the number of rows written.

        If ``if_empty`` is false, empty input leaves the table unchanged.
        """
        version = self._current()
        rows = conform_to_schema(rows, self.schema) if self.schema else rows
        parts, count = self._write(rows, version)
        if count or if_empty:
            self._publish(_Version(version.number + 1, rows.schema, parts, notes or {}))
        return count

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Iterable[object] = (),
        notes: Callable[[], TableMetadata] = dict,
    ) -> int:
        """Overwrite the partitions present in ``rows`` and clear any others in ``partitions``.

        ``notes`` is called after the write, so it can include metrics observed during it.
        """
        version = self._current()
        version = replace(version, schema=version.schema or rows.schema)
        parts, count = self._write(conform_to_schema(rows, version.schema), version)
        overwritten = {*map(str, partitions), *(part.partition for part in parts)}
        retained_parts = [
            part for part in version.parts if part.partition not in overwritten
        ]
        self._advance(version, [*retained_parts, *parts], notes())
        return count

    def append(self, rows: DataFrame, notes: TableMetadata | None = None) -> int:
        """Append rows, or upsert them if the table has a key."""
        return self.upsert(rows, notes=notes)

    def upsert(
        self,
        rows: DataFrame,
        remove: DataFrame | None = None,
        notes: TableMetadata | None = None,
    ) -> int:
        """Upsert rows by key and delete the keys in ``remove``.

        Keys must be non-null and unique. Only the changes are written, and they are merged on
        read, so a small batch is cheap even for a large table.
        """
        version = self._compacted()
        changes = conform_to_schema(rows, version.schema)
        if remove is not None:
            tombstones = conform_to_schema(remove, version.schema).withColumn(
                "_gone", F.lit(True)
            )
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        existing_partitions = (
            {part.partition for part in version.parts} if self.key else set()
        )
        parts, count = self._write(changes, version, updating=existing_partitions)
        self._advance(version, [*version.parts, *parts], notes)
        return count

    def annotate(self, notes: TableMetadata) -> None:
        """Commit metadata without changing any rows."""
        version = self._current()
        self._advance(version, version.parts, notes)

    def superseded(self) -> list[str]:
        """List unreferenced folders that a retention policy can delete while the table is idle."""
        referenced = {f"_load={part.load}" for part in self._current().parts}
        load_folders = Folder(self.spark, self.path).names("_load=*")
        return [
            f"{self.path}/{name}" for name in load_folders if name not in referenced
        ]

    def _merged(
        self,
        parts: Sequence[_Part],
        schema: StructType,
        narrow: Callable = lambda rows: rows,
    ) -> DataFrame:
        """Merge the parts into the latest record per key, including ``_gone`` tombstones."""
        rows = narrow(
            self._scan([part for part in parts if not part.is_update], schema)
        )
        if not (update_parts := [part for part in parts if part.is_update]):
            return rows
        updates = narrow(self._scan(update_parts, schema))
        latest = updates.groupBy(*self.key).agg(
            F.expr("max_by(struct(*), _load) AS latest")
        )
        unchanged = rows.join(updates.select(*self.key), self.key, "left_anti")
        return unchanged.unionByName(latest.select("latest.*"))

    def _compacted(self) -> _Version:
        """Compact the newest parts of partitions with too many and return the current version."""
        version = self._current()
        by_partition = defaultdict(list)
        for part in version.parts:
            by_partition[part.partition].append(part)
        to_compact = [
            part
            for parts in by_partition.values()
            for part in _select_parts_to_compact(parts)
        ]
        if not to_compact:
            return version
        retained_parts = [part for part in version.parts if part not in to_compact]
        retained_partitions = (
            {part.partition for part in retained_parts} if self.key else set()
        )
        rows = self._merged(to_compact, version.schema).drop("_load")
        if retained_partitions.isdisjoint(part.partition for part in to_compact):
            rows = rows.filter("_gone IS NULL")
        self._advance(
            version,
            [*retained_parts, *self._write(rows, version, retained_partitions)[0]],
            None,
        )
        return self._current()

    def _write(
        self, rows: DataFrame, version: _Version, updating: Container[str | None] = ()
    ) -> tuple[list[_Part], int]:
        load_id = f"v{version.number + 1:010}-{uuid.uuid4().hex[:12]}"
        metric_exprs = {"total": "count(*)"}
        if self.partition_by:
            metric_exprs["placed"] = f"count({self.partition_by})"
            metric_exprs["partitions"] = (
                f"CAST(collect_set({self.partition_by}) AS ARRAY<STRING>)"
            )
        metrics = write_parquet(
            rows, f"{self.path}/_load={load_id}", self.partition_by, **metric_exprs
        )
        if metrics.get("placed", metrics["total"]) < metrics["total"]:
            raise JobError(
                f"{self.path} cannot hold rows whose {self.partition_by} is null"
            )
        partitions = metrics.get("partitions", [None]) if metrics["total"] else []
        avg_rows = metrics["total"] // max(len(partitions), 1)
        return [
            _Part(load_id, name, name in updating, avg_rows) for name in partitions
        ], metrics["total"]

    def _scan(self, parts: Sequence[_Part], schema: StructType) -> DataFrame:
        storage_schema = (
            StructType([*schema]).add("_gone", "boolean").add("_load", "string")
        )
        if not parts:
            return conform_to_schema(self.spark.range(0), storage_schema)
        folders = [
            f"{self.path}/_load={part.load}"
            + (f"/{self.partition_by}={part.partition}" if self.partition_by else "")
            for part in parts
        ]
        return (
            self.spark.read.schema(storage_schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )

    @cached_property
    def _versions(self) -> Folder:
        return Folder(self.spark, f"{self.path}/_versions")

    def _current(self) -> _Version:
        # Version numbers are contiguous, so exponential search finds the latest without a listing.
        number, step = self._last_seen, 1
        while step:
            if self._versions.has(_version_file_name(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        self._last_seen = number
        if not number:
            return _Version(schema=self.schema)
        manifest = json.loads(self._versions.read_text(_version_file_name(number)))
        parts = [_Part(**part) for part in manifest["parts"]]
        schema = StructType.fromJson(manifest["schema"])
        return _Version(number, schema, parts, manifest["notes"])

    def _advance(
        self, version: _Version, parts: Sequence[_Part], notes: TableMetadata | None
    ) -> None:
        metadata = {**version.notes, **(notes or {})}
        self._publish(_Version(version.number + 1, version.schema, parts, metadata))

    def _publish(self, version: _Version) -> None:
        manifest = {
            "schema": version.schema.jsonValue(),
            "parts": [asdict(part) for part in version.parts],
            "notes": version.notes,
        }
        self._versions.create_text(
            _version_file_name(version.number), json.dumps(manifest)
        )


def _version_file_name(number: int) -> str:
    return f"{number:010}.json"


def _select_parts_to_compact(parts: Sequence[_Part]) -> Sequence[_Part]:
    """Select the newest parts for compaction once a partition reaches ``MAX_PARTS``.

    Selection stops at the first older part that is larger than all newer ones combined. A part is
    thus rewritten only once as many rows have been written after it, so small batches never
    trigger a rewrite of a large table.
    """
    if len(parts) < MAX_PARTS:
        return []
    start = len(parts) - 2
    while start and parts[start - 1].rows <= sum(part.rows for part in parts[start:]):
        start -= 1
    return parts[start:]
