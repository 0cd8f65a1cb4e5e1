"""Portfolio metrics for groups of clients and the lender's risk classification rules."""

from loanatlas.functions import statuses
from loanatlas.functions.numbers import exceeds, safe_divide
from loanatlas.functions.sql import case_when

# A portfolio is volatile if its arrears rate changes by more than this month over month.
VOLATILITY_THRESHOLD = 0.10

# Impact levels for categories other than SANO, highest priority first.
IMPACT_ORDER = (
    "CRITICO",
    "ALTO",
    "MEDIO",
    "OPORTUNIDAD ALTA",
    "OPORTUNIDAD",
    "CRECIMIENTO",
)

# Aggregate expressions over client rows, keyed by report column name.
CLIENT_COUNT = {"clientes": "count(*)"}
ARREARS_COUNT = {"morosos": f"count_if({statuses.in_arrears('kpi')})"}
AMOUNT_TOTALS = {"mora_total": "sum(mora)", "capital_total": "sum(capital_concedido)"}
ARREARS_RATE = {"tasa_mora": safe_divide("sum(mora)", "sum(capital_concedido)")}
STATUS_COUNTS = {
    name: f"count_if(kpi = '{kpi}')" for name, kpi in statuses.COUNTED_STATUSES.items()
}


def sum_arrears_counts(suffix: str = "") -> str:
    """Sum the three arrears bucket counts whose column names end in ``suffix``."""
    return f"(mora1_30{suffix} + mora31_60{suffix} + mora61_90{suffix})"


def classify_risk(suffix: str = "") -> dict[str, str]:
    """Derive ``categoria`` and ``nivel_impacto`` from the metric columns ending in ``suffix``.

    Rules apply in priority order: arrears, write-offs, growth. Null metrics match no rule, so a
    group with no clients in that month is classified as healthy (SANO).
    """
    client_count, arrears_total, arrears_rate, write_offs, new_loans = (
        name + suffix
        for name in ("clientes", "mora_total", "tasa_mora", "castigado", "colocacion")
    )
    write_off_rate = safe_divide(write_offs, client_count)
    new_loan_rate = safe_divide(new_loans, client_count)
    has_high_arrears = (
        f"{exceeds(arrears_rate, 0.10)} OR {exceeds(arrears_total, 10_000)}"
    )
    conditions = {
        "MORA": f"{sum_arrears_counts(suffix)} >= 1 AND ({has_high_arrears})",
        "CASTIGOS": f"{write_offs} > 3 OR ({write_offs} = 3 AND {exceeds(write_off_rate, 0.10)})",
        "COLOCACION": f"{new_loans} > 5 OR ({new_loans} = 5 AND {exceeds(new_loan_rate, 0.15)})",
    }
    levels = {
        "MORA": _label_by_threshold(
            arrears_rate, {"CRITICO": 0.30, "ALTO": 0.20}, "MEDIO"
        ),
        "CASTIGOS": _label_by_threshold(
            write_offs, {"CRITICO": 20, "ALTO": 10}, "MEDIO"
        ),
        "COLOCACION": _label_by_threshold(
            new_loan_rate,
            {"OPORTUNIDAD ALTA": 0.15, "OPORTUNIDAD": 0.08},
            "CRECIMIENTO",
        ),
    }
    cases = " ".join(
        f"WHEN {condition} THEN {levels[category]}"
        for category, condition in conditions.items()
    )
    return {
        "categoria": case_when(conditions, "SANO"),
        "nivel_impacto": f"CASE {cases} ELSE 'BAJO' END",
    }


def _label_by_threshold(value: str, thresholds: dict[str, float], default: str) -> str:
    """Return the first label whose threshold the value exceeds, or ``default``."""
    return case_when(
        {label: exceeds(value, threshold) for label, threshold in thresholds.items()},
        default,
    )
