"""Group clients by shared phone numbers and compute their joint exposure."""

from pyspark.sql import DataFrame

from loanatlas.functions.sql import to_aliased_columns
from loanatlas.operators.cleaning import AMOUNT_COLUMNS
from loanatlas.operators.components import connected_components
from loanatlas.operators.skew import equi_join, skew_join
from loanatlas.scratch import materialize

PHONE_COLUMNS = ("tel_principal", "tel_secundario")
MIN_PHONE_DIGITS = 8


def link_by_phone(clients: DataFrame) -> DataFrame:
    """Return each client of a single closing with their group's id, size, capital and arrears.

    A group is a connected component of clients sharing phone numbers, identified by its smallest
    ``dpi``. Short numbers and placeholders of one repeated digit are ignored. Each owner of a
    number is linked only to its smallest ``dpi``, so the edge count is linear in the owner count.
    """
    clients = materialize(clients.select("dpi", *AMOUNT_COLUMNS, *PHONE_COLUMNS))
    digits = ", ".join(
        f"regexp_replace({phone}, '[^0-9]+', '')" for phone in PHONE_COLUMNS
    )
    phones = clients.selectExpr(
        "dpi AS node", f"explode(array({digits})) AS phone"
    ).filter(
        f"length(phone) >= {MIN_PHONE_DIGITS} AND btrim(phone, left(phone, 1)) != ''"
    )
    shared_phones = (
        phones.groupBy("phone")
        .agg(*to_aliased_columns(other="min(node)", owners="count(*)"))
        .filter("owners > 1")
    )
    roots = connected_components(skew_join(phones, shared_phones, ["phone"], "inner"))
    members = materialize(
        equi_join(
            clients.drop(*PHONE_COLUMNS),
            roots.withColumnRenamed("node", "dpi"),
            ["dpi"],
        ).selectExpr("dpi", "coalesce(root, dpi) AS group_dpi", *AMOUNT_COLUMNS)
    )
    totals = {"group_capital": "sum(capital_concedido)", "group_mora": "sum(mora)"}
    groups = members.groupBy("group_dpi").agg(
        *to_aliased_columns(group_size="count(*)", **totals)
    )
    return skew_join(members.drop(*AMOUNT_COLUMNS), groups, ["group_dpi"], "inner")
