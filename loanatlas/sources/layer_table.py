"""The map layers table, whose totals are updated atomically with the features."""

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from loanatlas import schemas
from loanatlas.functions.sql import to_column_map
from loanatlas.sources.tables import TableMetadata, Table

_TOTALS_METADATA_KEY = "layer_totals"


class LayerTable(Table):
    """A layers table whose totals are overridden on read by the ``features`` table's metadata.

    Two tables cannot be committed atomically, but a table and its metadata can. A layer's new
    features therefore never appear with a stale total, even if a job is interrupted.
    """

    def __init__(self, path: str, features: Table):
        super().__init__(features.spark, path, schemas.MAP_LAYERS)
        self._features = features

    def noted(self) -> dict[str, Mapping[str, object]]:
        """Return the column overrides last committed with the features, keyed by layer ID."""
        return dict(self._features.notes().get(_TOTALS_METADATA_KEY, {}))

    def note(self, totals: Mapping[int, int]) -> TableMetadata:
        """Build the metadata to commit with the features, setting these layer totals as of now."""
        now = datetime.now(UTC).replace(tzinfo=None).isoformat()
        updates = {
            str(layer_id): {"total_features": total, "updated_at": now}
            for layer_id, total in totals.items()
        }
        return {_TOTALS_METADATA_KEY: self.noted() | updates}

    def read(self) -> DataFrame:
        """Read the current layers with the metadata overrides applied."""
        layers, overrides = super().read(), self.noted()

        def build_override_sql(name: str) -> str:
            data_type = layers.schema[name].dataType.simpleString()
            cases = (
                f"WHEN {layer_id}L THEN CAST('{values[name]}' AS {data_type})"
                for layer_id, values in overrides.items()
            )
            return f"CASE layer_id {' '.join(cases)} ELSE {name} END"

        columns = ("total_features", "updated_at") if overrides else ()
        return layers.withColumns(
            to_column_map(**{name: build_override_sql(name) for name in columns})
        )

    def correct(self, layers: DataFrame) -> None:
        """Overwrite the layers and clear the metadata overrides so the new totals take effect."""
        self.replace(layers)
        self._features.annotate({_TOTALS_METADATA_KEY: {}})
