"""Cleaning and consolidation of raw loan records into one row per client and closing date."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from loanatlas import schemas
from loanatlas.functions.dates import (
    date_literal,
    is_month_end_expr,
    parse_date,
    format_date_variants,
)
from loanatlas.functions.geo import ROW_POSITION, POSITION_DECIMALS, in_country
from loanatlas.functions.numbers import (
    clamp_non_negative,
    null_to_zero,
    plain_number,
    round_decimal_text,
    normalize_negative_zero,
)
from loanatlas.functions.sql import to_column_map, to_aliased_columns, is_in
from loanatlas.functions.statuses import normalize_status
from loanatlas.functions.text import has_text, empty_to_null, strip
from loanatlas.operators.skew import split_skewed_groups

CLIENT_KEY = ("fecha", "dpi")
# CLIENT_KEY reordered for sorting, which is only fast if the first column has high cardinality.
CLIENT_SORT_KEY = ("dpi", "fecha")
COORDINATE_COLUMNS = ("latitud", "longitud")
POSITION_COLUMNS = (*COORDINATE_COLUMNS, "tiene_coordenadas")
AMOUNT_COLUMNS = ("mora", "capital_concedido")
# The only client columns affected by duplicate loans.
CREDIT_STATE_COLUMNS = (*AMOUNT_COLUMNS, "kpi")
REQUIRED_COLUMNS = (*CLIENT_KEY, *COORDINATE_COLUMNS, *CREDIT_STATE_COLUMNS)


def clean_coordinates(source: DataFrame) -> DataFrame:
    """Parse raw coordinates, round them to five decimals and flag those inside the country."""
    # translate replaces decimal commas with points and removes single and double quotes.
    normalized = {
        f"_{name}": strip(rf"""translate({name}, ',"\'', '.')""")
        for name in COORDINATE_COLUMNS
    }
    parsed = {name: plain_number(f"_{name}") for name in COORDINATE_COLUMNS}
    rounded = {
        name: round_decimal_text(f"_{name}", name, POSITION_DECIMALS)
        for name in COORDINATE_COLUMNS
    }
    return (
        source.withColumns(to_column_map(**normalized))
        .withColumns(to_column_map(**parsed))
        .withColumns(to_column_map(**rounded))
        .withColumns(to_column_map(tiene_coordenadas=in_country(ROW_POSITION)))
        .drop(*normalized)
    )


def parse_amount(text: str) -> str:
    """Parse a raw amount, yielding null if invalid. Unlike coordinates, it cannot have quotes or commas."""
    return plain_number(strip(text))


def clean_values(source: DataFrame) -> DataFrame:
    """Normalize amounts, status and closing date. Invalid amounts default to 0."""
    amounts = {name: clamp_non_negative(parse_amount(name)) for name in AMOUNT_COLUMNS}
    return source.withColumns(
        to_column_map(
            **amounts, kpi=f"upper({strip('kpi')})", fecha=parse_date("fecha")
        )
    ).withColumns(to_column_map(kpi=normalize_status("kpi")))


def clean_loans(source: DataFrame) -> DataFrame:
    """Clean coordinates, amounts, status and closing date without dropping any rows."""
    return clean_values(clean_coordinates(source))


def filter_by_closings(source: DataFrame, closings: Iterable[date] | None) -> DataFrame:
    """Filter raw rows to the given closing dates, or to all month ends if ``closings`` is None."""
    if closings is None:
        return source.filter(is_month_end_expr(parse_date("fecha")))
    # Also check the length, since a database ignores trailing spaces in a pushed-down IN filter.
    return source.filter(
        f"{is_in('fecha', format_date_variants(closings))} AND length(fecha) = 10"
    )


def filter_identified_rows(
    source: DataFrame, closings: Iterable[date] | None
) -> DataFrame:
    """Return the raw rows for the given closing dates that have a non-blank client ID (``dpi``)."""
    return filter_by_closings(source, closings).filter(has_text("dpi"))


def deduplicate_loans(loans: DataFrame, keep_texts: bool = True) -> DataFrame:
    """Deduplicate cleaned rows that differ only in ``extract_row``, counting them in ``copies``.

    If ``keep_texts`` is false, ``dpi`` is the only string column returned. The others are still
    compared, but through a SHA-256 hash that is shuffled in their place.
    """
    dedup_columns = schemas.CLIENTS.names
    if not keep_texts:
        non_key_fields = (
            field for field in schemas.CLIENTS if field.name not in CLIENT_KEY
        )
        text_columns = [
            field.name for field in non_key_fields if field.dataType == schemas.TEXT
        ]
        # Without explode, codegen fuses cleaning and hashing into one method too large to compile.
        loans = loans.selectExpr(
            "*", f"explode(array({_hash_texts(text_columns)})) AS _texts"
        )
        dedup_columns = [
            *(name for name in dedup_columns if name not in text_columns),
            "_texts",
        ]
    aggregations = to_aliased_columns(extract_row="min(extract_row)", copies="count(*)")
    return loans.groupBy(*dedup_columns).agg(*aggregations).drop("_texts")


def _hash_texts(columns: Sequence[str]) -> str:
    """Hash the columns with SHA-256. Length prefixes delimit values and distinguish empty from null."""
    length_prefixed = (
        f"coalesce(string(octet_length({column})), ''), {column}" for column in columns
    )
    return f"unhex(sha2(concat_ws(',', {', '.join(length_prefixed)}), 256))"


def _first_non_null(name: str) -> str:
    return f"min_by({name}, IF({name} IS NULL, NULL, extract_row))"


def consolidate(loans: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Aggregate cleaned loans into one row per closing date and client, with all or the given columns.

    Amounts are summed, the status is the mode (the smallest on a tie), and every other column
    takes its first non-null value in extract order. Deduplication reads all source columns, so it
    only runs when amounts or status are requested.
    """
    output_columns = (
        schemas.CLIENTS.names if columns is None else [*CLIENT_KEY, *columns]
    )
    if set(output_columns) & set(CREDIT_STATE_COLUMNS):
        loans = deduplicate_loans(loans)
    return _merged(loans, output_columns)


def consolidate_stream(loans: DataFrame) -> DataFrame:
    """Streaming version of :func:`consolidate` that emits the clients updated by each micro-batch.

    The state store holds a digest of each distinct loan and one row per client. Duplicates do not
    affect amounts or status, but count for the other columns as they may come first in extract order.
    """
    values = (
        f"string({normalize_negative_zero(field.name) if field.dataType == schemas.DOUBLE else field.name})"
        for field in schemas.CLIENTS
    )
    digest = f"unhex(sha2(to_json(array({', '.join(values)})), 256))"
    deduplicated = loans.selectExpr(
        *CLIENT_KEY, *CREDIT_STATE_COLUMNS, f"{digest} AS loan"
    ).dropDuplicates(["loan"])
    combined = deduplicated.unionByName(
        loans.drop(*CREDIT_STATE_COLUMNS), allowMissingColumns=True
    )
    return _merged(combined, schemas.CLIENTS.names)


def _merged(loans: DataFrame, columns: Sequence[str]) -> DataFrame:
    def build_agg_expr(name: str) -> str:
        if name in AMOUNT_COLUMNS:
            return f"sum({name})"
        expr = "mode(kpi, true)" if name == "kpi" else _first_non_null(name)
        return (
            empty_to_null(expr)
            if schemas.CLIENTS[name].dataType == schemas.TEXT
            else expr
        )

    agg_exprs = {
        name: build_agg_expr(name) for name in columns if name not in CLIENT_KEY
    }
    return (
        loans.groupBy(*CLIENT_SORT_KEY)
        .agg(*to_aliased_columns(**agg_exprs))
        .selectExpr(*columns)
    )


def build_clients(
    source: DataFrame,
    closings: Iterable[date] | None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Build the client table from the raw source for the given closing dates, or all if None.

    A typical client has too few loans to benefit from map-side aggregation, so a single
    repartition by ``dpi`` serves both aggregations and any later per-client windows. Skewed keys,
    such as placeholder IDs, skip the repartition and rely on map-side aggregation instead.
    """
    non_skewed, skewed = split_skewed_groups(
        filter_identified_rows(source, closings), "dpi"
    )
    clients = consolidate(clean_loans(non_skewed.repartition("dpi")), columns)
    return (
        clients
        if skewed is None
        else clients.union(consolidate(clean_loans(skewed), columns))
    )


def reconcile_row_counts(source: DataFrame, closings: Sequence[date]) -> DataFrame:
    """Count the extracted rows that were dropped, deduplicated, merged or loaded per closing date."""
    clients = (
        deduplicate_loans(
            clean_loans(filter_by_closings(source, closings)), keep_texts=False
        )
        .groupBy(*CLIENT_KEY)
        .agg(
            *to_aliased_columns(
                copies="sum(copies)",
                loans="count(*)",
                located=_first_non_null(POSITION_COLUMNS[2]),
            )
        )
        .selectExpr("*", f"{has_text('dpi')} AS known")
    )
    metrics = {
        "records_extracted": null_to_zero("sum(copies)"),
        "without_dpi": "sum(IF(NOT known, copies, 0))",
        "repeated": "sum(IF(known, copies - loans, 0))",
        "merged": "sum(IF(known, loans - 1, 0))",
        "records_dropped": f"{null_to_zero('sum(copies)')} - count_if(known)",
        "records_loaded": "count_if(known)",
        "with_coordinates": "count_if(known AND located)",
        "without_coordinates": "count_if(known AND NOT located)",
    }
    all_closings = source.sparkSession.sql(
        f"SELECT explode(array({', '.join(map(date_literal, closings))})) AS fecha"
    )
    return (
        clients.unionByName(all_closings, allowMissingColumns=True)
        .groupBy("fecha")
        .agg(*to_aliased_columns(**metrics))
    )
