"""Portfolio reports by territory, over time and by household."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanatlas.functions.dates import get_due_month_ends
from loanatlas.operators import history, households, territory
from loanatlas.operators.assignment import ASSIGNMENT_COLUMNS
from loanatlas.operators.cleaning import (
    AMOUNT_COLUMNS,
    POSITION_COLUMNS,
    CREDIT_STATE_COLUMNS,
)
from loanatlas.queries.inputs import (
    ALL_CLOSINGS,
    DEFAULT_RUN_DAY,
    Origin,
    load_agencies,
    load_clients_and_sectors,
    load_clients,
    get_latest_closing,
    load_promoters,
)


def sector_portfolio(
    spark: SparkSession, origin: Origin, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Compute each sector's portfolio metrics and category at the latest month end."""
    sector_attributes = ("promotor", "sucursal")
    clients, sectors = load_clients_and_sectors(
        spark,
        origin,
        get_latest_closing(run_day),
        (*ASSIGNMENT_COLUMNS, *CREDIT_STATE_COLUMNS),
        sector_attributes,
    )
    return territory.portfolio_by_sector(sectors.assign(clients), sectors)


def portfolio_rollup(
    spark: SparkSession, origin: Origin, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Roll up each month end's portfolio by sector, branch, region and district, with a total."""
    hierarchy_columns = ("cod_distrito", "cod_region", "cod_sucursal")
    clients, sectors = load_clients_and_sectors(
        spark,
        origin,
        get_due_month_ends(run_day),
        (*ASSIGNMENT_COLUMNS, *CREDIT_STATE_COLUMNS),
        hierarchy_columns,
    )
    return territory.roll_up(sectors.assign(clients), sectors)


def promoter_mismatch(
    spark: SparkSession, origin: Origin, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Report the portfolio located in one promoter's sector but booked to another promoter code."""
    clients, sectors = load_clients_and_sectors(
        spark,
        origin,
        get_latest_closing(run_day),
        (*ASSIGNMENT_COLUMNS, *AMOUNT_COLUMNS),
    )
    promoters = load_promoters(spark, origin)
    return territory.booked_elsewhere(
        sectors.inside_sectors(clients), sectors, promoters
    )


def nearest_branch(
    spark: SparkSession, origin: Origin, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Find each geolocated client's nearest branch and flag whether it is their assigned one."""
    clients = load_clients(
        spark, origin, get_latest_closing(run_day), (*POSITION_COLUMNS, "cod_sucursal")
    )
    return territory.nearest_branches(clients, load_agencies(spark, origin))


def shared_positions(
    spark: SparkSession, origin: Origin, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Find coordinates shared by many clients, likely defaults such as a branch's location."""
    clients = load_clients(
        spark,
        origin,
        get_due_month_ends(run_day),
        (*ASSIGNMENT_COLUMNS, "capital_concedido"),
    )
    return territory.crowded_positions(clients, load_agencies(spark, origin))


def arrears_grid(
    spark: SparkSession, origin: Origin, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Aggregate clients and arrears per map grid cell at three zoom levels."""
    return territory.heat_map(
        load_clients(
            spark,
            origin,
            get_due_month_ends(run_day),
            (*POSITION_COLUMNS, *CREDIT_STATE_COLUMNS),
        )
    )


def kpi_transitions(spark: SparkSession, origin: Origin) -> DataFrame:
    """Compute client status transitions between consecutive month ends."""
    clients = load_clients(spark, origin, ALL_CLOSINGS, ("kpi", "capital_concedido"))
    return history.compute_status_transitions(clients)


def branch_trends(spark: SparkSession, origin: Origin) -> DataFrame:
    """Compute each branch's arrears rate over the full history, with trend and volatility."""
    clients = load_clients(
        spark, origin, ALL_CLOSINGS, ("cod_sucursal", *AMOUNT_COLUMNS)
    )
    return history.compute_arrears_trends(clients)


def client_cohorts(spark: SparkSession, origin: Origin) -> DataFrame:
    """Count the clients in each cohort that are retained, in arrears or written off."""
    return history.compute_cohorts(load_clients(spark, origin, ALL_CLOSINGS, ["kpi"]))


def client_moves(spark: SparkSession, origin: Origin) -> DataFrame:
    """Find clients whose location changed by more than the cluster radius between month ends."""
    return history.detect_moves(
        load_clients(spark, origin, ALL_CLOSINGS, ASSIGNMENT_COLUMNS)
    )


def linked_clients(
    spark: SparkSession, origin: Origin, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Link clients by shared phone numbers; return each client's group and its total exposure."""
    clients = load_clients(
        spark,
        origin,
        get_latest_closing(run_day),
        (*AMOUNT_COLUMNS, *households.PHONE_COLUMNS),
    )
    return households.link_by_phone(clients)
