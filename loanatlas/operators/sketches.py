"""Low-cost approximate metrics computed directly from the raw credit source.

Each takes a single pass and shuffles fixed-size sketches instead of client or loan rows.
"""

from pyspark.sql import DataFrame

from loanatlas.functions.dates import is_month_end_expr, parse_date
from loanatlas.functions.sql import to_select_exprs, to_aliased_columns
from loanatlas.functions.text import has_text
from loanatlas.operators.cleaning import clean_values
from loanatlas.operators.monthly import CAPITAL_LIMIT
from loanatlas.scratch import materialize

# A theta sketch keeps the 2 ** 14 smallest hashes: exact up to that many, then within about 1%.
SKETCH_LOG_SIZE = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _build_client_sketches(source_df: DataFrame) -> DataFrame:
    return (
        source_df.filter(has_text("dpi"))
        .groupBy(*to_aliased_columns(fecha=parse_date("fecha")), "cod_region")
        .agg(
            *to_aliased_columns(
                source_rows="count(*)",
                clients=f"theta_sketch_agg(dpi, {SKETCH_LOG_SIZE})",
            )
        )
        .filter("fecha IS NOT NULL")
    )


def estimate_clients(source_df: DataFrame) -> DataFrame:
    """Count rows and estimate distinct clients per region and date, per date, and overall."""
    rollup_level = (
        "array('region', 'fecha', 'total')[grouping(fecha) + grouping(cod_region)]"
    )
    estimate = f"theta_sketch_estimate(theta_union_agg(clients, {SKETCH_LOG_SIZE}))"
    return (
        _build_client_sketches(source_df)
        .rollup("fecha", "cod_region")
        .agg(
            *to_aliased_columns(
                tier=rollup_level,
                source_rows="sum(source_rows)",
                approx_clientes=estimate,
            )
        )
        .select("tier", "fecha", "cod_region", "source_rows", "approx_clientes")
    )


def estimate_retention(source_df: DataFrame) -> DataFrame:
    """Estimate the client retention rate per region between each pair of month-end dates."""
    month_end_df = materialize(
        _build_client_sketches(source_df).filter(
            f"cod_region IS NOT NULL AND {is_month_end_expr('fecha')}"
        )
    )
    earlier_df = month_end_df.selectExpr(
        "cod_region", "fecha AS from_fecha", "clients AS earlier"
    )
    later_df = month_end_df.selectExpr(
        "cod_region", "fecha AS to_fecha", "clients AS later"
    )
    cohort_size = "greatest(theta_sketch_estimate(earlier), 1)"
    retained_count = f"least(theta_sketch_estimate(theta_intersection(earlier, later)), {cohort_size})"
    return (
        # Spark greatly underestimates binary sketch sizes, so use a sort-merge join, not a broadcast.
        earlier_df.join(later_df.hint("merge"), "cod_region")
        .filter("from_fecha < to_fecha")
        .selectExpr(
            *("cod_region", "from_fecha", "to_fecha"),
            *to_select_exprs(approx_earlier=cohort_size, approx_shared=retained_count),
        )
        .selectExpr("*", "approx_shared / approx_earlier AS approx_retention")
    )


def estimate_loan_sizes(
    source_df: DataFrame, limit: float = CAPITAL_LIMIT
) -> DataFrame:
    """Count all loans and those above ``limit``, and estimate size quantiles, per date and status."""
    probabilities = ", ".join(map(str, QUANTILES.values()))
    quantiles = f"approx_percentile(capital_concedido, array({probabilities}), {QUANTILE_ACCURACY})"
    return (
        clean_values(source_df)
        .filter("fecha IS NOT NULL AND capital_concedido > 0")
        .groupBy("fecha", "kpi")
        .agg(
            *to_aliased_columns(
                loans="count(*)",
                over_limit=f"count_if(capital_concedido > {limit})",
                **{
                    name: f"{quantiles}[{index}]"
                    for index, name in enumerate(QUANTILES)
                },
            )
        )
    )
