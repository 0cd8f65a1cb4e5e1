"""Assignment of clients to sectors."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from loanatlas.operators.cleaning import POSITION_COLUMNS
from loanatlas.operators.containment import EdgeGrid
from loanatlas.operators.polygons import filter_operational_sectors
from loanatlas.operators.skew import equi_join, skew_join
from loanatlas.scratch import materialize_unless_scan

# Client columns required for sector assignment.
ASSIGNMENT_COLUMNS = (*POSITION_COLUMNS, "cod_promotor")


@dataclass(frozen=True)
class SectorMap:
    """Operational sectors with a reusable spatial index for assigning clients."""

    sectors: DataFrame
    grid: EdgeGrid

    @classmethod
    def of(cls, polygons: DataFrame) -> "SectorMap":
        """Build from a materialized sector table; a lazy one would be recomputed on every use."""
        sectors = filter_operational_sectors(polygons)
        return cls(sectors, EdgeGrid.of(sectors))

    def assign(self, clients: DataFrame) -> DataFrame:
        """Add ``route`` and ``gforms`` to every row, including duplicates.

        Clients with valid coordinates are matched only by location (route ``polygon``), even if no
        sector contains them. Those without fall back to their promoter code (``code``). Unmatched
        clients get route ``none``.
        """

        def with_route(assigned: DataFrame, route: str) -> DataFrame:
            route_expr = f"IF(gforms IS NULL, 'none', '{route}') AS route"
            return assigned.selectExpr(*clients.columns, route_expr, "gforms")

        clients = materialize_unless_scan(clients)
        code_lookup = self.sectors.selectExpr("gforms AS cod_promotor", "gforms")
        by_position = self.grid.locate(clients.filter("tiene_coordenadas"))
        by_code = skew_join(
            clients.filter("tiene_coordenadas IS NOT TRUE"),
            code_lookup,
            ["cod_promotor"],
        )
        return with_route(by_position, "polygon").union(with_route(by_code, "code"))

    def inside_sectors(self, clients: DataFrame) -> DataFrame:
        """Return only the rows that :meth:`assign` matches by polygon, with their ``gforms``."""
        return self.grid.locate(clients.filter("tiene_coordenadas")).filter(
            "gforms IS NOT NULL"
        )

    def describe(self, aggregates: DataFrame, attributes: Sequence[str]) -> DataFrame:
        """Join sector attributes to sector- or cluster-level aggregates."""
        return equi_join(
            aggregates, self.sectors.selectExpr("gforms", *attributes), ["gforms"]
        )

    def describe_clients(
        self, clients: DataFrame, attributes: Sequence[str]
    ) -> DataFrame:
        """Join sector attributes to client rows, which may be heavily skewed by sector."""
        return skew_join(
            clients, self.sectors.selectExpr("gforms", *attributes), ["gforms"]
        )
