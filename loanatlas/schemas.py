"""Schema definitions for the source tables and the tables published by the jobs."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def _build_schema(*field_groups: tuple[str, DataType]) -> StructType:
    """Build a schema from (space-separated column names, data type) pairs."""
    return StructType(
        [
            StructField(name, data_type)
            for names, data_type in field_groups
            for name in names.split()
        ]
    )


# Loan attributes in the credit source other than client, coordinates, amounts and snapshot date.
_LOAN_DETAIL_FIELDS = (
    ("distrito cod_region region cod_sucursal sucursal inlat_suc finlog_suc", TEXT),
    ("sector", DOUBLE),
    ("cod_promotor", LONG),
    ("cod_tipopromotor", DOUBLE),
    ("tipo_promotor tipo", TEXT),
    ("fud producto subproducto", DOUBLE),
    ("programad", TEXT),
    ("fecha_ultima_operacion", TIMESTAMP_NTZ),
    ("i_g tipo_negociod sexo etapa tel_principal tel_secundario etnia idioma", TEXT),
)

CREDIT_SNAPSHOTS = _build_schema(
    ("extract_row", LONG),
    ("dpi latitud longitud mora capital_concedido kpi", TEXT),
    ("nombre_del_cliente departamento municipio fecha", TEXT),
    *_LOAN_DETAIL_FIELDS,
)

CLIENTS = _build_schema(
    ("dpi", TEXT),
    ("latitud longitud", DOUBLE),
    ("tiene_coordenadas", BOOLEAN),
    ("mora capital_concedido", DOUBLE),
    ("kpi nombre_del_cliente departamento municipio", TEXT),
    ("fecha", DATE),
    *_LOAN_DETAIL_FIELDS,
)


MONTHLY_STATUSES = (
    "sana",
    "colocacion",
    "mora1_30d",
    "mora31_60d",
    "mora61_90d",
    "mora91d_mas",
    "castigados",
)

MONTHLY_CREDITS = _build_schema(
    ("extract_row", LONG),
    ("dpi", TEXT),
    ("latitud longitud capital_concedido mora", DOUBLE),
    (" ".join(MONTHLY_STATUSES), INT),
    ("fecha_proceso", DATE),
)

SECTOR_ATTRIBUTES = (
    "promotor",
    "nomina",
    "sucursal",
    "cod_sucursal",
    "region",
    "cod_region",
    "distrito",
    "cod_distrito",
    "nom_sector",
    "id_tiposec",
)

# The attributes that clients and clusters inherit from their sector.
SECTOR_LABELS = (
    "promotor",
    "sucursal",
    "region",
    "distrito",
    "cod_sucursal",
    "cod_region",
    "cod_distrito",
    "nom_sector",
)

_VERTEX_FIELDS = (
    ("gforms id_sector", LONG),
    ("lon lat", DOUBLE),
    (" ".join(SECTOR_ATTRIBUTES), TEXT),
)
SECTOR_VERTICES = _build_schema(*_VERTEX_FIELDS, ("sector", TEXT))
RAW_VERTICES = _build_schema(*_VERTEX_FIELDS)
SECTOR_CSV_LINES = _build_schema(("line_no", LONG), ("raw_line", BinaryType()))

RING = ArrayType(_build_schema(("lon lat", DOUBLE)))

SECTORS = _build_schema(
    ("gforms", LONG),
    (" ".join(SECTOR_ATTRIBUTES), TEXT),
    ("method", TEXT),
    ("corners", LONG),
    ("area", DOUBLE),
    ("wkt", TEXT),
    ("srid", INT),
    ("ring", RING),
)

PROMOTERS = _build_schema(
    ("page_no", LONG),
    ("slot", INT),
    ("cod_promotor", LONG),
    ("nombre_promotor tipo_promotor", TEXT),
    ("cod_tipo_promomtor", INT),
    ("estado sector_descripcion depto municipio", TEXT),
)

AGENCIES = _build_schema(
    ("cod_sucursal nombre", TEXT),
    ("tipo", INT),
    ("latitud longitud", DOUBLE),
    ("cod_region departamento municipio direccion", TEXT),
)

MAP_LAYERS = _build_schema(
    ("layer_id", LONG),
    ("layer_name", TEXT),
    ("is_active", BOOLEAN),
    ("total_features", LONG),
    ("updated_at", TIMESTAMP_NTZ),
)

MAP_FEATURES = _build_schema(
    ("feature_id layer_id feature_index", LONG), ("geometry properties", TEXT)
)

CLUSTERS = _build_schema(
    ("cluster_key", TEXT),
    ("gforms cluster_id", LONG),
    (" ".join(SECTOR_LABELS), TEXT),
    ("centroid_lat centroid_lon radio_metros", DOUBLE),
    ("geometria categoria nivel_impacto", TEXT),
    ("clientes_mora clientes_sanos clientes_colocacion clientes_castigo", LONG),
    ("count_m1", LONG),
    ("mora_total_m1 capital_total_m1 tasa_mora_m1", DOUBLE),
    ("count_m2", LONG),
    ("mora_total_m2 capital_total_m2 tasa_mora_m2", DOUBLE),
    ("count_m3", LONG),
    ("mora_total_m3 capital_total_m3 tasa_mora_m3", DOUBLE),
    ("sana_m3 colocacion_m3 mora1_30_m3 mora31_60_m3 mora61_90_m3 castigado_m3", LONG),
    ("tendencia_mora tendencia_capital tasa_cambio_mora_mensual", DOUBLE),
    ("flag_volatil", BOOLEAN),
    ("cambio_maximo_mora tasa_retencion tasa_churn", DOUBLE),
    ("insights acciones_recomendadas", TEXT),
    ("fecha_proceso", DATE),
)

ADVICE_REPLIES = _build_schema(
    ("reply_id", LONG),
    ("cluster_key", TEXT),
    ("received_at", TIMESTAMP_NTZ),
    ("reply failure", TEXT),
)

JOB_HISTORY = _build_schema(
    ("job_id status message", TEXT),
    ("total_records processed_records errors", LONG),
    ("created_at updated_at completed_at", TIMESTAMP_NTZ),
)

JOB_EVENTS = _build_schema(
    ("event_id", LONG),
    ("job_id", TEXT),
    ("ts", TIMESTAMP_NTZ),
    ("kind status message", TEXT),
    ("progress", DOUBLE),
    ("total_records processed_records errors", LONG),
    ("updated_at", TEXT),
)

SECTOR_TOTALS = _build_schema(
    ("fecha", DATE),
    ("gforms loans by_polygon", LONG),
    ("mora_total capital_total", DOUBLE),
)
APPLIED_REPLIES = _build_schema(("cluster_key", TEXT), ("reply_id", LONG))

_EVENT_KEY_FIELDS = (("event_id", LONG), ("job_id", TEXT))
_DAY_FIELD = ("day", DATE)
JOB_STATES = _build_schema(
    ("job_id status message", TEXT), ("last_ts expires_at", TIMESTAMP_NTZ)
)
JOB_PROGRESS_EVENTS = _build_schema(
    *_EVENT_KEY_FIELDS,
    ("step", LONG),
    ("ts", TIMESTAMP_NTZ),
    ("status message", TEXT),
    ("is_terminal", BOOLEAN),
    _DAY_FIELD,
)
HEARTBEAT_EVENTS = _build_schema(
    *_EVENT_KEY_FIELDS, ("ts", TIMESTAMP_NTZ), ("status", TEXT), _DAY_FIELD
)
HEARTBEAT_GAPS = _build_schema(
    *_EVENT_KEY_FIELDS,
    ("status", TEXT),
    ("silent_since resumed_at", TIMESTAMP_NTZ),
    _DAY_FIELD,
)
EVENTS_BY_DAY = _build_schema(
    *_EVENT_KEY_FIELDS,
    ("ts hour_start", TIMESTAMP_NTZ),
    ("kind status", TEXT),
    _DAY_FIELD,
)
JOB_ACTIVITY = _build_schema(
    ("hour_start", TIMESTAMP_NTZ),
    ("event_count jobs created completed failed retrying", LONG),
)

# The promoter catalogue is omitted because its column count varies with the number of promoters.
SOURCE_SCHEMAS = {
    "credit_snapshots": CREDIT_SNAPSHOTS,
    "monthly_credits": MONTHLY_CREDITS,
    "sector_vertices": SECTOR_VERTICES,
    "sector_csv_lines": SECTOR_CSV_LINES,
    "agencies": AGENCIES,
    "map_layers": MAP_LAYERS,
    "map_features": MAP_FEATURES,
    "stored_clusters": CLUSTERS,
    "advice_replies": ADVICE_REPLIES,
    "job_executions": JOB_HISTORY,
    "job_events": JOB_EVENTS,
}
