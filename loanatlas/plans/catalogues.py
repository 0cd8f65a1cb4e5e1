"""Jobs that load the promoter catalogue and the branches."""

from loanatlas.operators.catalogue import unpivot_slots
from loanatlas.operators.columns import lowercase_column_names
from loanatlas.operators.features import BRANCH_LAYER, build_branch_features
from loanatlas.operators.territory import only_branches
from loanatlas.plans.layers import ensure_layer, replace_layer
from loanatlas.plans.tracker import Job, JobReport
from loanatlas.plans.warehouse import Warehouse
from loanatlas.sources.extracts import Source


def refresh_promoters(source: Source, warehouse: Warehouse) -> JobReport:
    """Unpivot the wide source to one row per slot and overwrite the promoter catalogue."""

    def run_attempt(job: Job) -> JobReport:
        job.status("loading", "unfolding the promoter catalogue")
        row_count = warehouse.promoters.replace(
            unpivot_slots(source.read_as_found("promoter_wide"))
        )
        return JobReport(
            f"{row_count:,} promoters loaded",
            {"records_loaded": row_count},
            row_count,
            row_count,
        )

    return warehouse.tracker.run("promoter_refresh", run_attempt, retries=2)


def refresh_branches(source: Source, warehouse: Warehouse) -> JobReport:
    """Overwrite the branch table using the current source schema and republish its point layer."""

    def run_attempt(job: Job) -> JobReport:
        job.status("extracting", "reading the agencies")
        agencies = lowercase_column_names(source.read_as_found("agencies"))
        row_count = warehouse.branches.replace(only_branches(agencies))
        job.status(
            "loading", f"publishing {row_count:,} branches", total_records=row_count
        )
        layer_id = ensure_layer(warehouse, BRANCH_LAYER)
        feature_count = replace_layer(
            warehouse, build_branch_features(warehouse.branches.read()), layer_id
        )
        message = f"{row_count:,} branches loaded, {feature_count:,} features in {BRANCH_LAYER}"
        return JobReport(
            message,
            {"records_loaded": row_count, "features": feature_count},
            row_count,
            row_count,
        )

    return warehouse.tracker.run("branch_refresh", run_attempt, retries=2)
