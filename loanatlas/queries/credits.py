"""Queries for loading, cleaning and validating the two credit feeds."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanatlas.functions.dates import get_due_month_ends
from loanatlas.operators import cleaning, monthly, quality
from loanatlas.plans import credits
from loanatlas.plans.warehouse import Warehouse
from loanatlas.queries.inputs import DEFAULT_RUN_DAY, read
from loanatlas.sources.extracts import ParquetSource

log = logging.getLogger(__name__)


def credit_refresh(
    spark: SparkSession, folder: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Refresh and return the cleaned, deduplicated client table for the last three month ends."""
    warehouse = Warehouse.temporary(spark)
    credits.refresh_credits(ParquetSource(spark, folder), warehouse, run_day)
    return warehouse.clients.read()


def credit_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill every month end in the source and return the client history."""
    warehouse = Warehouse.temporary(spark)
    credits.backfill_credits(ParquetSource(spark, folder), warehouse)
    return warehouse.client_history.read()


def clean_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each source row's free-text coordinates and flag whether they are in the country."""
    cleaned = cleaning.clean_coordinates(read(spark, folder, "credit_snapshots"))
    return cleaned.select("extract_row", *cleaning.POSITION_COLUMNS)


def clean_credit_values(spark: SparkSession, folder: str) -> DataFrame:
    """Normalise each source row's amounts, status and snapshot date."""
    cleaned = cleaning.clean_values(read(spark, folder, "credit_snapshots"))
    return cleaned.select("extract_row", *cleaning.CREDIT_STATE_COLUMNS, "fecha")


def refresh_metrics(
    spark: SparkSession, folder: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Reconcile a refresh's extracted, loaded and dropped row counts per month end."""
    return cleaning.reconcile_row_counts(
        read(spark, folder, "credit_snapshots"), get_due_month_ends(run_day)
    )


def snapshot_counts(
    spark: SparkSession, folder: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Count credit source rows per date to preview what a refresh would ingest."""
    return quality.count_by_date(
        read(spark, folder, "credit_snapshots"), get_due_month_ends(run_day)
    )


def credit_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing, unparseable and implausible values in the raw credit source."""
    raw_credits, _ = credits.open_credits(ParquetSource(spark, folder))
    return quality.profile_credits(raw_credits)


def monthly_strict_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and load the typed feed's latest month as one row per client, with risk fields."""
    warehouse = Warehouse.temporary(spark)
    credits.refresh_monthly(ParquetSource(spark, folder), warehouse)
    return warehouse.monthly_clients.read()


def monthly_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing, duplicate and implausible values in the typed feed's latest month."""
    return quality.profile_month(
        credits.open_latest_month(ParquetSource(spark, folder))
    )


def monthly_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows rejected by the strict load, with reasons, and log the count per reason."""
    latest_month_df = credits.open_latest_month(ParquetSource(spark, folder))
    drop_counts = credits.count_drops(latest_month_df)
    log.info(
        "rejected: %s",
        {reason: drop_counts[reason] for reason in monthly.REJECTION_RULES},
    )
    return monthly.get_rejected_rows(latest_month_df)


def monthly_capped_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Compute risk fields for valid loans within the capital limit and log how many exceed it."""
    latest_month_df = credits.open_latest_month(ParquetSource(spark, folder))
    log.info(
        "the capital limit dropped %d loans",
        credits.count_drops(latest_month_df)["over_limit"],
    )
    return monthly.compute_capped_risk(monthly.get_accepted_loans(latest_month_df))
