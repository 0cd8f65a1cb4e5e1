"""Strict validation of the typed monthly feed, which drops invalid rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanatlas.functions.geo import ROW_POSITION, in_country
from loanatlas.functions.numbers import (
    clamp_non_negative,
    nan_to_null,
    null_to_zero,
    safe_divide,
)
from loanatlas.functions.sql import to_column_map, case_when, to_aliased_columns
from loanatlas.operators.cleaning import AMOUNT_COLUMNS, COORDINATE_COLUMNS
from loanatlas.schemas import MONTHLY_STATUSES

# Microloans above this amount in quetzales are treated as data entry errors.
CAPITAL_LIMIT = 100_000

# Maps each rejection reason to its SQL predicate. The first matching rule applies.
REJECTION_RULES = {
    "missing_value": "latitud IS NULL OR longitud IS NULL OR capital_concedido IS NULL",
    "no_status": f"coalesce({', '.join(MONTHLY_STATUSES)}) IS NULL",
    "outside_country": f"NOT {in_country(ROW_POSITION)}",
    "no_dpi": "dpi IS NULL",
}


def filter_latest_month(feed_df: DataFrame) -> DataFrame:
    """Return the rows for the latest process date, replacing NaN with null.

    The date is collected first so that predicate pushdown can skip files and row groups.
    """
    latest_date = feed_df.selectExpr("max(fecha_proceso)").first()[0]
    numeric_exprs = {
        name: nan_to_null(name) for name in (*COORDINATE_COLUMNS, *AMOUNT_COLUMNS)
    }
    return feed_df.filter(F.col("fecha_proceso") == latest_date).withColumns(
        to_column_map(**numeric_exprs)
    )


def with_rejection_reason(month_df: DataFrame) -> DataFrame:
    """Add a ``reason`` column with the rejection reason, or null for valid rows."""
    return month_df.selectExpr("*", f"{case_when(REJECTION_RULES)} AS reason")


def get_rejected_rows(month_df: DataFrame) -> DataFrame:
    """Return the rows that fail validation, with their rejection reasons."""
    return (
        with_rejection_reason(month_df)
        .filter("reason IS NOT NULL")
        .select("extract_row", "dpi", "reason")
    )


def get_accepted_loans(month_df: DataFrame) -> DataFrame:
    """Return valid rows with negative amounts clamped to 0 and risk columns added."""
    return (
        with_rejection_reason(month_df)
        .filter("reason IS NULL")
        .drop("reason")
        .withColumns(
            to_column_map(**{name: clamp_non_negative(name) for name in AMOUNT_COLUMNS})
        )
        .withColumns(
            to_column_map(
                tasa_mora=safe_divide("mora", "capital_concedido"),
                es_moroso="IF(mora > 0, 1, 0)",
                es_castigado="IF(castigados > 0, 1, 0)",
            )
        )
    )


def compute_capped_risk(loans_df: DataFrame, limit: float = CAPITAL_LIMIT) -> DataFrame:
    """Return the risk columns for accepted loans whose capital does not exceed ``limit``."""
    return loans_df.filter(f"capital_concedido <= {limit}").select(
        "extract_row",
        "dpi",
        "capital_concedido",
        "mora",
        "tasa_mora",
        "es_moroso",
        "es_castigado",
    )


def merge_clients(loans_df: DataFrame) -> DataFrame:
    """Aggregate accepted loans by client: first position, totals, mean rate and max risk flags."""
    return loans_df.groupBy("dpi").agg(
        *to_aliased_columns(
            **{name: f"min_by({name}, extract_row)" for name in COORDINATE_COLUMNS},
            capital_concedido="sum(capital_concedido)",
            mora="sum(mora)",
            **{name: null_to_zero(f"sum({name})") for name in MONTHLY_STATUSES},
            tasa_mora="avg(tasa_mora)",
            es_moroso="max(es_moroso)",
            es_castigado="max(es_castigado)",
        )
    )
