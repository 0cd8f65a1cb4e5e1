"""Job that runs density-based clustering on clients and publishes the results."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame

from loanatlas.errors import MissingLayerError, NoClustersError
from loanatlas.functions.dates import MONTH_ENDS_PER_RUN, as_date, date_literal
from loanatlas.operators.assignment import ASSIGNMENT_COLUMNS, SectorMap
from loanatlas.operators.cleaning import CLIENT_KEY, CREDIT_STATE_COLUMNS
from loanatlas.operators.cluster_metrics import build_cluster_table
from loanatlas.operators.clusters import anchor_clients, label_clients
from loanatlas.operators.dbscan import DensityParams
from loanatlas.operators.features import CLUSTER_LAYER
from loanatlas.plans.advice import advise_clusters
from loanatlas.plans.layers import publish_clusters
from loanatlas.plans.tracker import Job, JobReport
from loanatlas.plans.warehouse import Warehouse
from loanatlas.scratch import materialize_with_metrics, observe_metrics
from loanatlas.sources.text_service import TextService

# Client columns required by the analysis.
CLIENT_COLUMNS = (*ASSIGNMENT_COLUMNS, *CREDIT_STATE_COLUMNS)
REPORT_METRICS = ("rows_assigned", "clusters", "sectors", "features")


def analyse_clusters(
    warehouse: Warehouse,
    closings: Iterable[date | str],
    run_day: date | str,
    *,
    clients: DataFrame | None = None,
    density: DensityParams = DensityParams(),
    layer_name: str = CLUSTER_LAYER,
    service: TextService | None = None,
) -> JobReport:
    """Rebuild the cluster table and its layer from three closing dates and the stored sectors.

    ``clients`` defaults to the client table. Nothing is written if there are no clients or no
    sectors. If no clusters are found, the job fails and the existing table is preserved. The table
    and layer are published before calling ``service``, so advice generation does not delay the map.
    """
    month_ends = sorted(set(map(as_date, closings)))
    if len(month_ends) != MONTH_ENDS_PER_RUN:
        raise ValueError(f"the analysis needs {MONTH_ENDS_PER_RUN} different closings")

    def run_attempt(job: Job) -> JobReport:
        job.status(
            "clustering", f"clustering the closings {', '.join(map(str, month_ends))}"
        )
        metrics = dict.fromkeys(REPORT_METRICS, 0)
        clients_df = warehouse.clients.read(month_ends) if clients is None else clients
        clients_df = clients_df.filter(
            f"fecha IN ({', '.join(map(date_literal, month_ends))})"
        )
        sector_map = SectorMap.of(warehouse.sectors.read())
        anchored, row_counts = materialize_with_metrics(
            anchor_clients(
                sector_map.assign(clients_df.selectExpr(*CLIENT_KEY, *CLIENT_COLUMNS))
            ),
            total="count(*)",
            assigned="count(gforms)",
        )
        total = row_counts["total"]
        assigned = row_counts["assigned"]
        metrics["rows_assigned"] = assigned
        if not total or (not assigned and sector_map.sectors.isEmpty()):
            return JobReport(
                "there are no clients or no sectors, so nothing was written", metrics
            )

        clusters_df, observation = observe_metrics(
            build_cluster_table(
                label_clients(anchored, density),
                sector_map,
                month_ends,
                as_date(run_day),
            ),
            clusters="count(*)",
            sectors="count_if(cluster_id = 0)",
        )
        if not warehouse.clusters.replace(clusters_df, if_empty=False):
            raise NoClustersError(
                f"no cluster forms among {total:,} client rows", metrics
            )
        metrics |= observation.get

        job.status(
            "loading", f"publishing {metrics['clusters']:,} clusters in {layer_name}"
        )
        try:
            metrics["features"] = publish_clusters(warehouse, layer_name)
        except MissingLayerError as error:
            error.figures = metrics
            raise
        message = (
            f"{assigned:,} of {total:,} rows assigned, {metrics['clusters']:,} clusters in "
            f"{metrics['sectors']:,} sectors, {metrics['features']:,} features in {layer_name}"
        )
        if service is not None:
            message += "; " + advise_clusters(job, warehouse, service).message
            publish_clusters(warehouse, layer_name)
        return JobReport(message, metrics, total, assigned)

    return warehouse.tracker.run("cluster_analysis", run_attempt, retries=2)
