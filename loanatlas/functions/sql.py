"""Helpers for building SQL expressions and passing them to the DataFrame API."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_column_map(**expressions: str) -> dict[str, Column]:
    """Convert named SQL expressions to a mapping for ``withColumns``."""
    return {name: F.expr(expression) for name, expression in expressions.items()}


def to_select_exprs(**expressions: str) -> list[str]:
    """Convert named SQL expressions to aliased strings for ``selectExpr``."""
    return [
        f"{expression} AS {identifier(name)}"
        for name, expression in expressions.items()
    ]


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Convert named SQL expressions to aliased Columns for ``agg``."""
    return [F.expr(expression) for expression in to_select_exprs(**expressions)]


def identifier(name: str) -> str:
    """Quote a column name with backticks so dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Return an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_in(value: str, choices: Iterable[str]) -> str:
    """Build an IN predicate over the given strings."""
    return f"({value} IN ({', '.join(map(literal, choices))}))"


def case_when(conditions: Mapping[str, str], otherwise: str | None = None) -> str:
    """Build a CASE expression that returns the first label whose condition is true."""
    cases = " ".join(
        f"WHEN {condition} THEN {literal(label)}"
        for label, condition in conditions.items()
    )
    return (
        f"CASE {cases} ELSE {'NULL' if otherwise is None else literal(otherwise)} END"
    )


def map_values(value: str, mapping: Mapping[str, str]) -> str:
    """Build a CASE expression that looks up the value in ``mapping``; null if not found."""
    cases = " ".join(
        f"WHEN {literal(key)} THEN {literal(text)}" for key, text in mapping.items()
    )
    return f"CASE {value} {cases} END"
