"""Prompt building and reply parsing for the service that generates advice for cluster promoters."""

import json
import re
from collections.abc import Mapping
from string import Formatter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from loanatlas import schemas
from loanatlas.functions import risk
from loanatlas.functions.numbers import nan_to_null, null_to_zero, safe_divide
from loanatlas.functions.sql import (
    to_select_exprs,
    case_when,
    literal,
    to_aliased_columns,
    is_in,
    map_values,
)
from loanatlas.functions.text import has_text, strip
from loanatlas.operators.cluster_metrics import MONTHS

ADVICE_COLUMNS = ("insights", "acciones_recomendadas")
IS_PENDING = f"NOT {has_text('insights')}"

# The arrears rate is considered stable if its absolute monthly slope is at most this value.
STABLE_SLOPE = 0.001
# An empty-reply rate above this threshold indicates a service failure rather than transient errors.
ERROR_RATE_THRESHOLD = 0.5

GUIDANCE = {
    "MORA": (
        "Lo primero es cobrar. Empiece por quienes están por cumplir 90 días, porque después su "
        "crédito sale de la agencia, y busque al menos una cuota de cada atrasado. Si el atraso "
        "sube, proponga visitas y convenios de pago ya; si baja, que mantenga lo que hace; si "
        "oscila, que averigüe quién lo causa."
    ),
    "CASTIGOS": (
        "Lo primero es frenar las pérdidas. Conviene entender qué tenían en común los créditos "
        "castigados, reconocer esas señales a tiempo en los vigentes y cuidar a quienes siguen "
        "pagando, sobre todo si muchos se han ido."
    ),
    "COLOCACION": (
        "Lo primero es crecer con calidad. Mientras el atraso siga bajo y los clientes se queden, "
        "conviene pedirles referidos, ofrecer más productos a los cumplidos y dedicar más días a "
        "captar en esta zona."
    ),
    "SANO": (
        "Lo primero es conservar lo logrado. Conviene visitar con regularidad para notar el primer "
        "atraso, renovar a tiempo a los buenos pagadores y crecer sin prisa."
    ),
}

BREAKDOWN_TEMPLATE = (
    " De los atrasados, {mora1_30_m3} llevan de 1 a 30 días, {mora31_60_m3} de 31 a 60"
    " y {mora61_90_m3} de 61 a 90."
)

PROMPT_TEMPLATE = """\
Usted orienta a promotores de microcrédito. Escriba un consejo para {promotor} sobre un grupo de \
clientes vecinos de su sector.

El grupo es de clase {strategy}, con impacto {nivel_impacto}.
Al último cierre tiene {count_m3} clientes: {sana_m3} al día, {colocacion_m3} con crédito nuevo, \
{morosos} con atraso y {castigado_m3} castigados.{breakdown}

En los tres últimos cierres:
La tasa de mora fue {mora_path}, con tendencia {mora_trend}.
Cambió {mean_change} por mes en promedio y {largest_change} como máximo.
El capital fue {capital_path}, con tendencia {capital_trend}.
Se quedó el {retention} de los clientes y se fue el {churn}.

{guidance}

Diríjase al promotor de tú y con palabras de todos los días. Conteste solo con un objeto JSON de \
dos textos, cada uno de una o dos frases: "insights", con lo que está pasando, y \
"acciones_recomendadas", con lo que debe hacer."""

_PARSED_REPLY_SCHEMA = StructType(
    [StructField(name, schemas.TEXT) for name in ("outcome", *ADVICE_COLUMNS)]
)
_LONE_SURROGATE = re.compile(r"[\ud800-\udfff]")


def _template_to_sql(template: str, field_exprs: Mapping[str, str]) -> str:
    """Convert a template to SQL, resolving each field from ``field_exprs`` or the same-named column."""
    parts = []
    for text, name, _, _ in Formatter().parse(template):
        parts.append(literal(text))
        if name:
            parts.append(f"string({field_exprs.get(name, name)})")
    return f"concat({', '.join(parts)})"


# Use bround for half-even rounding; format_string alone rounds half up.
def _format_percent(ratio: str) -> str:
    return f"format_string('%.1f%%', bround({ratio}, 3) * 100)"


def _format_quetzales(amount: str) -> str:
    return f"format_string('Q%,.0f', bround({amount}))"


def _label_trend(value: str, tolerance: float) -> str:
    conditions = {
        "CRECIENTE": f"{value} > {tolerance}D",
        "DECRECIENTE": f"{value} < -{tolerance}D",
    }
    return case_when(conditions, "ESTABLE")


def build_prompts(clusters: DataFrame) -> DataFrame:
    """Return each cluster's prompt, along with the labels and formatted metrics used to build it."""
    input_exprs = {name: name for name in ("cluster_key", "categoria", "flag_volatil")}
    input_exprs |= {
        name: f"coalesce({name}, 'N/A')" for name in ("promotor", "nivel_impacto")
    }
    for field in schemas.CLUSTERS:
        if field.dataType in (schemas.LONG, schemas.DOUBLE):
            is_double = field.dataType == schemas.DOUBLE
            input_exprs[field.name] = null_to_zero(
                nan_to_null(field.name) if is_double else field.name
            )

    label_exprs = {
        "strategy": f"IF({is_in('categoria', GUIDANCE)}, categoria, 'SANO')",
        "mora_trend": f"IF(flag_volatil, 'VOLATIL', {_label_trend('tendencia_mora', STABLE_SLOPE)})",
        "capital_trend": _label_trend("tendencia_capital", 0),
        "morosos": risk.sum_arrears_counts("_m3"),
        "capital_path": " || ' → ' || ".join(
            _format_quetzales(f"capital_total_{m}") for m in MONTHS
        ),
        "mora_path": " || ' → ' || ".join(
            _format_percent(f"tasa_mora_{m}") for m in MONTHS
        ),
    }
    field_exprs = {
        "breakdown": f"IF(strategy = 'MORA', {_template_to_sql(BREAKDOWN_TEMPLATE, {})}, '')",
        "mean_change": _format_percent("tasa_cambio_mora_mensual"),
        "largest_change": _format_percent("cambio_maximo_mora"),
        "retention": _format_percent("tasa_retencion"),
        "churn": _format_percent("tasa_churn"),
        "guidance": map_values("strategy", GUIDANCE),
    }
    return (
        clusters.selectExpr(*to_select_exprs(**input_exprs))
        .selectExpr("*", *to_select_exprs(**label_exprs))
        .selectExpr(
            "cluster_key",
            *label_exprs,
            f"{_template_to_sql(PROMPT_TEMPLATE, field_exprs)} AS prompt",
        )
    )


def parse_replies(replies: DataFrame) -> DataFrame:
    """Replace ``reply`` with its parse ``outcome`` and the two advice columns extracted from it.

    Uses a UDF because Spark's JSON functions ignore trailing content after the first value.
    """
    parsed = replies.withColumn("parsed", _parse_reply_batch(F.expr(strip("reply"))))
    return parsed.selectExpr("* EXCEPT (reply, parsed)", "parsed.*")


def get_latest_replies(replies: DataFrame) -> DataFrame:
    """Return the latest reply for each cluster, regardless of duplicates or input order."""
    latest_expr = "max_by(struct(reply_id, reply), struct(received_at, reply_id))"
    per_cluster = replies.groupBy("cluster_key").agg(
        *to_aliased_columns(latest=latest_expr)
    )
    return per_cluster.select("cluster_key", "latest.*")


def apply_advice(clusters: DataFrame, advice: DataFrame) -> DataFrame:
    """Return the clusters with a match in ``advice``, overwriting their advice columns."""
    updates = advice.select("cluster_key", *ADVICE_COLUMNS)
    return (
        clusters.drop(*ADVICE_COLUMNS)
        .join(updates, "cluster_key")
        .selectExpr(*clusters.columns)
    )


def compute_error_rates(attempted: DataFrame) -> DataFrame:
    """Compute the count and rate of attempted clusters without insights, per category and overall."""
    by_category = attempted.groupBy("categoria").agg(
        *to_aliased_columns(attempted="count(*)", errors=f"count_if({IS_PENDING})")
    )
    total = by_category.selectExpr(
        "true", "NULL", null_to_zero("sum(attempted)"), null_to_zero("sum(errors)")
    )
    alert = case_when(
        {"error": f"error_rate > {ERROR_RATE_THRESHOLD}", "warning": "errors > 0"}, "ok"
    )
    return (
        by_category.selectExpr("false AS is_total", "*")
        .union(total)
        .selectExpr("*", f"{safe_divide('errors', 'attempted')} AS error_rate")
        .selectExpr("*", f"{alert} AS alert")
    )


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _parse_reply(reply: str | None) -> tuple[str | None, ...]:
    if reply is None:
        return "failed", "", ""
    try:
        value = json.loads(reply, parse_int=float, parse_constant=_reject_json_constant)
    except (ValueError, RecursionError):
        return "text", reply, ""
    if not isinstance(value, dict):
        return "not_object", "", ""
    return "object", *(
        _json_value_to_text(value.get(name, "")) for name in ADVICE_COLUMNS
    )


def _json_value_to_text(value: object) -> str | None:
    if isinstance(value, str):
        return _LONE_SURROGATE.sub("\N{REPLACEMENT CHARACTER}", value)
    return None if value is None else ""


@F.arrow_udf(_PARSED_REPLY_SCHEMA)
def _parse_reply_batch(replies: pa.Array) -> pa.Array:
    return pa.array(
        [_parse_reply(reply) for reply in replies.to_pylist()],
        to_arrow_type(_PARSED_REPLY_SCHEMA),
    )
