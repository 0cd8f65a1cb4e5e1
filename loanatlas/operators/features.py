"""Build map features for sectors, branches, clients and clusters.

A feature has a ``geometry`` (WKT), ``properties`` (JSON) and a zero-based ``feature_index`` within
its layer. The index is deterministic, so a rerun produces the same layer.
"""

from pyspark.sql import DataFrame

from loanatlas import schemas
from loanatlas.functions import statuses
from loanatlas.functions.geo import ROW_POSITION, point_wkt
from loanatlas.functions.numbers import is_finite, null_to_zero
from loanatlas.functions.sql import (
    to_select_exprs,
    to_column_map,
    case_when,
    to_aliased_columns,
)
from loanatlas.functions.text import json_object
from loanatlas.operators.cleaning import (
    AMOUNT_COLUMNS,
    CLIENT_KEY,
    COORDINATE_COLUMNS,
    CREDIT_STATE_COLUMNS,
)
from loanatlas.operators.columns import conform_to_schema
from loanatlas.operators.ordering import with_row_index
from loanatlas.operators.skew import skew_join

SECTOR_LAYER = "Sectores-Promotor"
BRANCH_LAYER = "Sucursales"
CLUSTER_LAYER = "Clusters-Creditos"

# The status filter for each client layer. The map's new-loans layer is intentionally empty.
CLIENT_LAYERS = {
    "ClientesSanos": f"kpi = '{statuses.PERFORMING}'",
    "ClientesCastigo": f"kpi = '{statuses.WRITTEN_OFF}'",
    "ClientesMora": "startswith(upper(kpi), 'MORA')",
    "ExClientes": f"kpi = '{statuses.FORMER}'",
    "ClientesColocacion": "false",
}
CLIENT_PROPERTIES = (*CLIENT_KEY, *COORDINATE_COLUMNS, *CREDIT_STATE_COLUMNS)

# The sector property keys that the map expects, and their sector or catalogue source columns.
SECTOR_PROPERTIES = {
    "GFORMS": "gforms",
    "PROMOTOR": "promotor",
    "NOMINA": "nomina",
    "SUCURSAL": "sucursal",
    "No_SUC": "cod_sucursal",
    "REGION": "region",
    "No_REGIÓN": "cod_region",
    "DISTRITO": "distrito",
    "NO_DISTRIT": "cod_distrito",
    "NOM_SECTOR": "nom_sector",
    "TIPO_SECTO": "id_tiposec",
    "TIPO_PROMOTOR": "tipo_promotor",
    "COD_TIPO_PROM": "cod_tipo_promomtor",
    "ESTADO": "estado",
    "SECTOR_DESC": "sector_descripcion",
    "DEPTO": "depto",
    "MUNICIPIO": "municipio",
}

# The sources use 0 as a placeholder for missing coordinates.
_HAS_VALID_COORDINATES = " AND ".join(
    f"{is_finite(name)} AND {name} != 0" for name in COORDINATE_COLUMNS
)
IS_MAPPABLE = f"coalesce({_HAS_VALID_COORDINATES}, false)"


def build_sector_features(polygons: DataFrame, promoters: DataFrame) -> DataFrame:
    """Build a feature per sector and matching catalogue row, or one if the sector has no match."""
    catalogue = conform_to_schema(promoters, schemas.PROMOTERS).withColumnRenamed(
        "cod_promotor", "gforms"
    )
    # Repeated codes are hot keys in the catalogue, so it goes on the left side of the skew join.
    unmatched_codes = polygons.select("gforms").subtract(
        catalogue.select("gforms").distinct()
    )
    entries = catalogue.unionByName(unmatched_codes, allowMissingColumns=True)
    features = skew_join(
        entries, polygons.drop("ring"), ["gforms"], "inner"
    ).selectExpr(
        *("gforms", "page_no", "slot"),
        *to_select_exprs(geometry="wkt", properties=json_object(SECTOR_PROPERTIES)),
    )
    sort_cols = ["gforms", "page_no", "slot", "properties"]
    return with_row_index(features, (), sort_cols, "feature_index")


def build_branch_features(branches: DataFrame) -> DataFrame:
    """Build a point feature per branch with valid coordinates, using all columns as properties."""
    properties = json_object({name: name for name in branches.columns})
    features = branches.filter(IS_MAPPABLE).selectExpr(
        *to_select_exprs(geometry=point_wkt(ROW_POSITION), properties=properties)
    )
    return with_row_index(features, (), ["properties"], "feature_index")


def _assign_client_layers(clients: DataFrame) -> DataFrame:
    mappable_clients = clients.filter(IS_MAPPABLE).selectExpr(
        "*", f"{case_when(CLIENT_LAYERS)} AS layer_name"
    )
    return mappable_clients.filter("layer_name IS NOT NULL")


def count_client_layers(clients: DataFrame) -> DataFrame:
    """Count the features in each of the five client layers, including empty layers."""
    count_exprs = {name: f"count_if(layer_name = '{name}')" for name in CLIENT_LAYERS}
    totals = _assign_client_layers(clients).agg(*to_aliased_columns(**count_exprs))
    return totals.unpivot([], list(count_exprs), "layer_name", "features")


def build_client_features(clients: DataFrame) -> DataFrame:
    """Build a point feature per mappable client row, with ``layer_name`` assigned by status."""
    layer_clients = (
        _assign_client_layers(clients.selectExpr(*CLIENT_PROPERTIES))
        # Sums of doubles would otherwise show on the map as 1200.1000000000001.
        .withColumns(
            to_column_map(**{name: f"round({name}, 8)" for name in AMOUNT_COLUMNS})
        )
    )
    properties = json_object({name: name for name in CLIENT_PROPERTIES})
    return with_row_index(
        layer_clients, ["layer_name"], CLIENT_KEY, "feature_index"
    ).selectExpr(
        *("layer_name", "feature_index"),
        *to_select_exprs(geometry=point_wkt(ROW_POSITION), properties=properties),
    )


def build_cluster_features(clusters: DataFrame) -> DataFrame:
    """Build a feature per cluster with a circle geometry, using its other columns as properties."""
    properties = json_object(
        {name: name for name in clusters.columns if name != "geometria"}
    )
    mappable_clusters = clusters.filter("geometria IS NOT NULL")
    return with_row_index(
        mappable_clusters, (), ["cluster_key"], "feature_index"
    ).selectExpr(
        "feature_index", *to_select_exprs(geometry="geometria", properties=properties)
    )


def count_features(layers: DataFrame, features: DataFrame) -> DataFrame:
    """Compare actual and recorded feature counts per layer, including ids not in ``layers``."""
    actual_counts = features.groupBy("layer_id").agg(
        *to_aliased_columns(found="count(*)", blank="count_if(geometry IS NULL)")
    )
    return (
        layers.selectExpr("*", "true AS listed")
        .join(actual_counts, "layer_id", "full")
        .selectExpr(
            *("layer_id", "layer_name"),
            *to_select_exprs(
                is_known="listed IS TRUE",
                recorded_total="total_features",
                total_features=null_to_zero("found"),
                without_geometry=null_to_zero("blank"),
            ),
        )
        .selectExpr(
            "*", "is_known AND NOT recorded_total <=> total_features AS was_stale"
        )
    )
