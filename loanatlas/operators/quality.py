"""Pre-load data quality profiling for the two credit feeds and arbitrary source tables."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from loanatlas.functions import statuses
from loanatlas.functions.dates import date_literal, parse_date
from loanatlas.functions.geo import ROW_POSITION, outside_country
from loanatlas.functions.sql import (
    to_select_exprs,
    identifier,
    literal,
    to_aliased_columns,
    is_in,
)
from loanatlas.functions.text import json_object
from loanatlas.operators.cleaning import (
    AMOUNT_COLUMNS,
    CLIENT_KEY,
    COORDINATE_COLUMNS,
    clean_loans,
    parse_amount,
)

# Maps (metric, column name) to the SQL predicate that selects the rows to count.
Checks = Mapping[tuple[str, str], str]


def count_by_date(source_df: DataFrame, due_dates: Sequence[date]) -> DataFrame:
    """Count raw credit rows and rows with coordinates per date, and flag the dates that are due."""
    return (
        source_df.groupBy("fecha")
        .agg(
            *to_aliased_columns(
                source_rows="count(*)", with_position="count(latitud, longitud)"
            )
        )
        .groupBy(*to_aliased_columns(fecha=parse_date("fecha")))
        .agg(
            *to_aliased_columns(
                source_rows="sum(source_rows)", with_position="sum(with_position)"
            )
        )
        .selectExpr(
            "*",
            f"(fecha IN ({', '.join(map(date_literal, due_dates))})) IS TRUE AS is_due",
        )
    )


def profile_credits(source_df: DataFrame) -> DataFrame:
    """Count data quality issues in the raw credit source, one row per metric and column."""
    cleaned_cols = (*COORDINATE_COLUMNS, *AMOUNT_COLUMNS, "kpi", "fecha")
    raw_cols = {
        name: f"raw_{name}" if name in cleaned_cols else identifier(name)
        for name in source_df.columns
    }
    cleaned_df = clean_loans(
        source_df.selectExpr(
            "*",
            *(f"{name} AS {raw_cols[name]}" for name in cleaned_cols),
            *(f"{parse_amount(name)} AS signed_{name}" for name in AMOUNT_COLUMNS),
        )
    )
    parsed_cols = {name: name for name in (*COORDINATE_COLUMNS, "fecha")}
    parsed_cols |= {name: f"signed_{name}" for name in AMOUNT_COLUMNS}
    checks = {
        **_build_common_checks(
            raw_cols, {name: parsed_cols[name] for name in AMOUNT_COLUMNS}
        ),
        **{
            (
                "unreadable",
                name,
            ): f"{raw_cols[name]} IS NOT NULL AND {parsed_col} IS NULL"
            for name, parsed_col in parsed_cols.items()
        },
        ("unknown_status", "kpi"): f"NOT {is_in('kpi', statuses.KNOWN_STATUSES)}",
    }
    return _run_checks(cleaned_df, checks, CLIENT_KEY)


def profile_month(month_df: DataFrame) -> DataFrame:
    """Count data quality issues in one month of the typed feed, one row per metric and column."""
    columns = {name: identifier(name) for name in month_df.columns}
    return _run_checks(
        month_df,
        _build_common_checks(columns, {name: name for name in AMOUNT_COLUMNS}),
        ["dpi"],
    )


def _build_common_checks(
    column_exprs: Mapping[str, str], amount_exprs: Mapping[str, str]
) -> Checks:
    return {
        ("total_records", "all"): "true",
        ("coordinate_outliers", "all"): outside_country(ROW_POSITION),
        **{
            ("null_count", name): f"{expr} IS NULL"
            for name, expr in column_exprs.items()
            if name != "extract_row"
        },
        **{
            ("negative_values", name): f"{expr} < 0"
            for name, expr in amount_exprs.items()
        },
    }


def _run_checks(df: DataFrame, checks: Checks, client_key: Sequence[str]) -> DataFrame:
    """Run all checks in one pass without shuffling rows, and count duplicate keys in a second."""
    count_exprs = ", ".join(
        f"struct('{metric}' AS metric, {literal(column)} AS column_name, count_if({predicate}) AS value)"
        for (metric, column), predicate in checks.items()
    )
    duplicate_count_df = (
        df.groupBy(*client_key)
        .count()
        .selectExpr("'duplicate_dpis'", "'dpi'", "coalesce(sum(count - 1), 0)")
    )
    return (
        df.selectExpr(f"array({count_exprs}) AS counts")
        .selectExpr("inline(counts)")
        .union(duplicate_count_df)
    )


def probe_table(df: DataFrame, num_samples: int = 5) -> DataFrame:
    """Return sample rows as JSON, along with the table's row count and column names."""
    record_json = json_object({name: name for name in df.columns})
    return (
        df.limit(num_samples)
        .selectExpr(f"posexplode(collect_list({record_json})) AS (place, record)")
        .selectExpr(
            *to_select_exprs(
                sample_no="place + 1",
                total_rows=f"{df.count()}L",
                column_names=literal(",".join(df.columns)),
            ),
            "record",
        )
    )
