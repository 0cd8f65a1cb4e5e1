import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from loanatlas import schemas
from loanatlas.functions.dates import as_date, get_due_month_ends
from loanatlas.operators import cleaning, monthly, quality
from tests.tables import (
    CLOSINGS,
    DECEMBER,
    JANUARY,
    NOVEMBER,
    make_df,
    make_loans,
    collect_sorted,
    measure_shuffle_bytes,
)

# The malformed values in this module are synthetic test data.
COORDINATES = {
    "14,5": 14.5,
    '" 14.5"': 14.5,
    "'14.5": 14.5,
    "\N{NO-BREAK SPACE}14.5\t": 14.5,
    "+1.45e1": 14.5,
    "15.": 15.0,
    ".5": 0.5,
    "14.123445": 14.12344,
    "14.123455": 14.12346,
    "14.1234450000000000000001": 14.12345,
    "14.500005" + "0" * 26 + "1": 14.50001,
    "-14.500014" + "9" * 60: -14.50001,
    "0.00145000150e4": 14.50002,
    "5e-6": 0.0,
    "-14.123445": -14.12344,
    "1e300": 1e300,
    "1e-999999999": 0.0,
    **dict.fromkeys(
        ["14.5d", "NaN", "inf", "1_4.5", "14 .5", "1e999", "1.2.3", ".", "", None]
    ),
    "\N{ARABIC-INDIC DIGIT ONE}": None,
}


def make_raw_credits_df(spark, *rows):
    return make_df(spark, schemas.CREDIT_SNAPSHOTS, make_loans(*rows))


def clean_column_values(spark, column, values):
    result = cleaning.clean_loans(
        make_raw_credits_df(spark, *({column: value} for value in values))
    )
    return dict(
        zip(
            values,
            (value for _, value in collect_sorted(result, "extract_row", column)),
        )
    )


def test_returns_three_month_ends_before_run_day():
    assert get_due_month_ends("10/02/2026") == list(CLOSINGS)
    assert get_due_month_ends("2024-03-31") == [
        date(2023, 12, 31),
        date(2024, 1, 31),
        date(2024, 2, 29),
    ]
    with pytest.raises(ValueError):
        as_date("31/11/2025")


def test_coordinates_are_parsed_strictly_and_rounded_as_decimals(spark):
    assert clean_column_values(spark, "latitud", COORDINATES) == COORDINATES


def test_normalizes_negative_zero(spark):
    [latitude] = clean_column_values(spark, "latitud", ["-0.000001"]).values()
    [amount] = clean_column_values(spark, "mora", ["-0"]).values()
    assert math.copysign(1, latitude) == math.copysign(1, amount) == 1


def test_coordinate_flag_uses_inclusive_bounds_after_rounding(spark):
    raw_coords = [
        ("13.699996", "-92.3"),
        ("17.80001", "-90"),
        ("-90", "15"),
        ("15", None),
    ]
    raw_df = make_raw_credits_df(
        spark, *({"latitud": lat, "longitud": lon} for lat, lon in raw_coords)
    )
    flags = collect_sorted(
        cleaning.clean_coordinates(raw_df), "extract_row", "tiene_coordenadas"
    )
    assert flags == [(1, True), (2, False), (3, False), (4, False)]


def test_invalid_amounts_default_to_zero(spark):
    amounts = {" 300 ": 300.0, "1.5e3": 1500.0, "0.123456789": 0.123456789}
    amounts |= dict.fromkeys(["-50", "1,250.00", "'400'", "Q500", "NaN", "", None], 0.0)
    assert clean_column_values(spark, "mora", amounts) == amounts


def test_status_normalization_is_idempotent(spark):
    statuses = {
        " sana\r\n": "Sana",
        "colocación": "Colocación",
        "Mayor_90": "Mora61_90D",
        "mora1_30d": "MORA1_30D",
        "exCliente": "EXCLIENTE",
        "  ": "",
        None: None,
    }
    assert clean_column_values(spark, "kpi", statuses) == statuses
    assert clean_column_values(spark, "kpi", statuses.values()) == {
        kpi: kpi for kpi in statuses.values()
    }


def test_dates_are_parsed_strictly(spark):
    dates = {"31/01/2026": JANUARY, "2026-01-31": JANUARY}
    dates |= dict.fromkeys(
        ["31/11/2025", "1/1/2026", "2026-01-31 ", "2026-01-31\n", "2026", None]
    )
    assert clean_column_values(spark, "fecha", dates) == dates


@pytest.mark.usefixtures("either_size")
def test_aggregates_loans_to_one_row_per_client_and_month_end(spark):
    raw_df = make_raw_credits_df(
        spark,
        {"kpi": "sana", "mora": "5", "etnia": ""},
        {"kpi": "SANA", "mora": "5.0", "etnia": "", "fecha": "2026-01-31"},
        {
            "kpi": "castigado",
            "mora": "1",
            "latitud": "15",
            "longitud": "-90",
            "etnia": "x",
        },
        {"dpi": "001 "},
        {"dpi": ""},
        {"dpi": None},
        {"fecha": "31/10/2025"},
        *({"dpi": "000", "fud": i % 40, "kpi": "ab"[i % 40 > 5]} for i in range(90)),
    )
    columns = (
        "dpi",
        "mora",
        "capital_concedido",
        "kpi",
        "latitud",
        "tiene_coordenadas",
        "etnia",
    )
    assert collect_sorted(cleaning.build_clients(raw_df, CLOSINGS), *columns) == [
        ("000", 0.0, 4000.0, "B", None, False, None),
        ("001", 6.0, 200.0, "Castigado", 15.0, False, None),
        ("001 ", 0.0, 100.0, None, None, False, None),
    ]


def test_loans_differing_only_in_unselected_columns_are_not_deduplicated(spark):
    raw_df = make_raw_credits_df(spark, {"sexo": "F"}, {"etapa": "F"})
    clients_df = cleaning.build_clients(raw_df, None, ["capital_concedido"])
    assert collect_sorted(clients_df) == [(JANUARY, "001", 200.0)]


def test_reconciliation_counts_every_extracted_row(spark):
    raw_df = make_raw_credits_df(
        spark, {}, {}, {"fud": 1}, {"dpi": None}, {"dpi": None}, {"dpi": "002"}
    )
    assert collect_sorted(cleaning.reconcile_row_counts(raw_df, CLOSINGS)) == [
        (NOVEMBER, 0, 0, 0, 0, 0, 0, 0, 0),
        (DECEMBER, 0, 0, 0, 0, 0, 0, 0, 0),
        (JANUARY, 6, 2, 1, 1, 4, 2, 0, 2),
    ]


def test_reconciliation_does_not_shuffle_loan_details(spark):
    notes = [f"{i} {'note ' * 1_000}" for i in range(100)]
    raw_df = make_raw_credits_df(
        spark, *({"nombre_del_cliente": note} for note in notes)
    )
    assert (
        0
        < measure_shuffle_bytes(cleaning.reconcile_row_counts(raw_df, CLOSINGS))
        < 200 * len(notes)
    )


def test_rows_differing_in_any_column_are_not_duplicates(spark):
    value_by_type = {schemas.TEXT: "7", schemas.TIMESTAMP_NTZ: datetime(2026, 1, 2)}
    variants = [
        {field.name: value_by_type.get(field.dataType, 7)}
        for field in schemas.CREDIT_SNAPSHOTS
        if field.name not in ("extract_row", *cleaning.CLIENT_KEY)
    ]
    counts_df = cleaning.reconcile_row_counts(
        make_raw_credits_df(spark, {}, *variants, *variants), [JANUARY]
    )
    assert collect_sorted(counts_df, "repeated", "merged") == [
        (len(variants), len(variants))
    ]


def test_reconciliation_distinguishes_duplicates_from_near_duplicates(spark):
    texts = (None, "", ",", "a", "a,", ",a", "0,", "1,a", "null")
    distinct_rows = [
        *(
            {"etnia": ethnicity, "idioma": language}
            for ethnicity in texts
            for language in texts
        ),
        *(
            {"fud": value}
            for value in (0.0, math.nan, math.inf, 1.0, math.nextafter(1, 2))
        ),
        *(
            {"fecha_ultima_operacion": datetime(2026, 1, 2, microsecond=micros)}
            for micros in (0, 1)
        ),
        *({"sexo": code} for code in ("E9", "F1")),
        {"producto": 1.0},
    ]
    duplicate_rows = [
        {"fud": -0.0},
        {"fud": -math.nan},
        {"mora": "-5"},
        {"extract_row": 1},
    ]
    missing_dpi_rows = [{"dpi": None}, {"dpi": ""}] * 2
    # These bytes are not valid UTF-8, so both would be shown as the same replacement character.
    raw_df = make_raw_credits_df(
        spark, *distinct_rows, *duplicate_rows, *missing_dpi_rows
    ).withColumn("sexo", F.unhex("sexo").cast("string"))
    counts_df = cleaning.reconcile_row_counts(raw_df, [JANUARY])
    assert collect_sorted(
        counts_df, "without_dpi", "repeated", "merged", "records_loaded"
    ) == [(len(missing_dpi_rows), len(duplicate_rows), len(distinct_rows) - 1, 1)]


def test_strict_load_reports_first_rejection_reason_and_treats_nan_as_null(spark):
    valid_row = {
        "dpi": "",
        "latitud": 15.0,
        "longitud": -90.0,
        "capital_concedido": 50.0,
        "sana": 1,
    }
    overrides = [
        {"latitud": math.nan, "dpi": None},
        {"sana": None, "latitud": 50.0},
        {"latitud": 17.800001, "dpi": None},
        {"dpi": None},
        {"mora": math.nan},
        {"mora": 100.0, "castigados": 1, "latitud": 16.0},
        {"capital_concedido": 150_000.0},
        {"dpi": None, "fecha_proceso": DECEMBER},
    ]
    rows = [
        {"extract_row": row_number, "fecha_proceso": JANUARY, **valid_row, **override}
        for row_number, override in enumerate(overrides)
    ]
    month_df = monthly.filter_latest_month(
        make_df(spark, schemas.MONTHLY_CREDITS, rows)
    )
    accepted_df = monthly.get_accepted_loans(month_df)

    reasons = collect_sorted(
        monthly.get_rejected_rows(month_df), "extract_row", "reason"
    )
    assert reasons == list(
        enumerate(["missing_value", "no_status", "outside_country", "no_dpi"])
    )
    assert collect_sorted(
        monthly.compute_capped_risk(accepted_df), "extract_row", "tasa_mora"
    ) == [(4, 0), (5, 2)]
    merged = collect_sorted(
        monthly.merge_clients(accepted_df),
        "latitud",
        "sana",
        "tasa_mora",
        "es_castigado",
    )
    assert merged == [(15.0, 3, pytest.approx(2 / 3), 1)]
    assert ("null_count", "latitud", 1) in collect_sorted(
        quality.profile_month(month_df)
    )


def test_probe_table_returns_sample_of_full_records(spark):
    df = make_df(spark, "id BIGINT, `a.b` STRING", [(7, None)] * 9)
    expected = [
        (row_number, 9, "id,a.b", '{"id":7,"a.b":null}') for row_number in range(1, 6)
    ]
    assert collect_sorted(quality.probe_table(df)) == expected
    assert quality.probe_table(df.limit(2)).count() == 2
