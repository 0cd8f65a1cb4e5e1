"""Fallback source for sector boundaries: a semicolon-delimited Latin-1 export."""

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField

from loanatlas import schemas
from loanatlas.functions.numbers import plain_number, whole_number
from loanatlas.functions.sql import to_select_exprs
from loanatlas.functions.text import empty_to_null

ENCODING = "ISO-8859-1"
SEPARATOR = ";"

# Exports may be concatenated, so a header can appear on any line.
_IS_HEADER = rf"""line RLIKE r'(?i)\A("?)gforms\1({SEPARATOR}|\z)'"""
_NUMBER_PARSERS = {schemas.LONG: whole_number, schemas.DOUBLE: plain_number}


def _trim_sql(expr: str) -> str:
    return rf"btrim({expr}, ' \t')"


def _parse_field_sql(field: StructField) -> str:
    expr = f"fields.{field.name}"
    parser = _NUMBER_PARSERS.get(field.dataType)
    return parser(_trim_sql(expr)) if parser else empty_to_null(expr)


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    # The text source splits large files and returns their bytes without decoding them.
    decoded = rf"trim(TRAILING '\r' FROM decode(binary(value), '{ENCODING}'))"
    return spark.read.text(path, lineSep="\n").selectExpr(f"{decoded} AS line")


def read_export_columns(spark: SparkSession, path: str) -> list[str]:
    """Return the first header's column names in lowercase, or the defaults if there is none."""
    header = _read_lines(spark, path).filter(_IS_HEADER).first()
    if header is None:
        return schemas.SECTOR_VERTICES.names
    return next(csv.reader([header.line.lower()], delimiter=SEPARATOR))


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Parse the export into typed vertex rows, skipping headers and blank lines.

    Fields are mapped by position, not by header. Unparseable fields become null; the row is kept.
    """
    schema_ddl = ", ".join(f"{name} STRING" for name in schemas.RAW_VERTICES.names)
    parse_expr = (
        f"""from_csv(line, '{schema_ddl}', map('sep', '{SEPARATOR}', 'escape', '"'))"""
    )
    return (
        _read_lines(spark, path)
        .filter(f"{_trim_sql('line')} != '' AND NOT {_IS_HEADER}")
        .selectExpr(f"{parse_expr} AS fields")
        .selectExpr(
            *to_select_exprs(
                **{
                    field.name: _parse_field_sql(field)
                    for field in schemas.RAW_VERTICES
                }
            )
        )
    )


def restore_export(lines: DataFrame, path: str) -> str:
    """Restore an export archived in a ``raw_line`` column to text files at a new path."""
    lines.selectExpr("string(raw_line)").write.text(path)
    return path
