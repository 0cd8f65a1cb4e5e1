"""Schema drift detection, validation and alignment by column name."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from loanatlas.errors import MissingColumnsError
from loanatlas.functions.sql import to_select_exprs, identifier

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Drift:
    """Schema drift: target columns missing from the source, and source columns not in the target."""

    missing: tuple[str, ...]
    ignored: tuple[str, ...]

    @classmethod
    def between(cls, actual: Sequence[str], expected: Sequence[str]) -> "Drift":
        """Compare actual and expected column names case-insensitively."""
        return cls(
            _find_missing_columns(expected, actual),
            _find_missing_columns(actual, expected),
        )

    def warn(self, source: str) -> list[str]:
        """Log the differences as warnings and return the messages for the job report."""
        messages = [
            f"{source}: {kind} columns {', '.join(names)}"
            for kind, names in (("missing", self.missing), ("ignored", self.ignored))
            if names
        ]
        for message in messages:
            log.warning(message)
        return messages


def _find_missing_columns(
    names: Iterable[str], available: Iterable[str]
) -> tuple[str, ...]:
    available_lower = {name.lower() for name in available}
    return tuple(name for name in names if name.lower() not in available_lower)


def require_columns(
    actual: Sequence[str], required: Sequence[str], source: str
) -> None:
    """Raise ``MissingColumnsError`` if any required columns are missing, listing all of them."""
    missing = _find_missing_columns(required, actual)
    if missing:
        raise MissingColumnsError(
            f"{source} lacks the required columns {', '.join(missing)}"
        )


def lowercase_column_names(df: DataFrame) -> DataFrame:
    """Convert all column names to lowercase."""
    return df.toDF(*(name.lower() for name in df.columns))


def conform_to_schema(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Select, order and cast columns to match the target schema, filling missing ones with null."""
    if df.schema.simpleString() == target_schema.simpleString():
        return df
    source_fields = {field.name.lower(): field for field in df.schema}

    def build_column_expr(target_field: StructField) -> str:
        source_field = source_fields.get(target_field.name.lower())
        expr = identifier(source_field.name) if source_field else "NULL"
        # Even a cast to the same type would block predicate pushdown to a database.
        if source_field and source_field.dataType == target_field.dataType:
            return expr
        return f"CAST({expr} AS {target_field.dataType.simpleString()})"

    return df.selectExpr(
        *to_select_exprs(
            **{field.name: build_column_expr(field) for field in target_schema}
        )
    )
