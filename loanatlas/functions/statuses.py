"""Loan status values (the ``kpi`` column) and related expressions."""

from loanatlas.functions.sql import is_in, map_values

PERFORMING = "Sana"
NEW = "Colocación"
LATE_1_30 = "MORA1_30D"
LATE_31_60 = "Mora31_60D"
LATE_61_90 = "Mora61_90D"
WRITTEN_OFF = "Castigado"
FORMER = "EXCLIENTE"

IN_ARREARS = (LATE_1_30, LATE_31_60, LATE_61_90)
KNOWN_STATUSES = (PERFORMING, NEW, *IN_ARREARS, WRITTEN_OFF, FORMER)

# Uppercase source value -> canonical status.
STANDARD_SPELLINGS = {
    "SANA": PERFORMING,
    "COLOCACION": NEW,
    "COLOCACIÓN": NEW,
    "MORA31_60D": LATE_31_60,
    "MORA61_90D": LATE_61_90,
    "MAYOR_90": LATE_61_90,
    "CASTIGADO": WRITTEN_OFF,
}

# Report column -> the client status it counts.
COUNTED_STATUSES = {
    "sana": PERFORMING,
    "colocacion": NEW,
    "mora1_30": LATE_1_30,
    "mora31_60": LATE_31_60,
    "mora61_90": LATE_61_90,
    "castigado": WRITTEN_OFF,
}


def normalize_status(status: str) -> str:
    """Map a trimmed, uppercase status to its canonical form; unmapped values pass through."""
    return f"coalesce({map_values(status, STANDARD_SPELLINGS)}, {status})"


def in_arrears(status: str) -> str:
    """Check whether a canonical status is one of the three arrears buckets."""
    return is_in(status, IN_ARREARS)
