"""Sketch-based approximate aggregations and ML models trained on the portfolio."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanatlas.functions.dates import get_due_month_ends
from loanatlas.operators import forecasts, sketches
from loanatlas.operators.segments import segment_sectors
from loanatlas.queries.inputs import (
    ALL_CLOSINGS,
    DEFAULT_RUN_DAY,
    Origin,
    load_clients,
    read,
)
from loanatlas.queries.portfolio import sector_portfolio

log = logging.getLogger(__name__)


def approx_client_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct clients per region and date, to size a refresh cheaply."""
    return sketches.estimate_clients(read(spark, folder, "credit_snapshots"))


def approx_capital_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate loan size quantiles per date and status, to evaluate the capital limit."""
    return sketches.estimate_loan_sizes(read(spark, folder, "credit_snapshots"))


def approx_client_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the client overlap between each pair of month ends, per region."""
    return sketches.estimate_retention(read(spark, folder, "credit_snapshots"))


def _backtest(
    spark: SparkSession,
    origin: Origin,
    run_day: date,
    question: forecasts.PredictionTask,
) -> DataFrame:
    history = load_clients(spark, origin, ALL_CLOSINGS, forecasts.INPUT_COLUMNS)
    # Test on the latest month end whose outcomes are known.
    result = forecasts.backtest(history, question, get_due_month_ends(run_day)[-2])
    log.info(
        "%s: area under the ROC curve %s, against %s by %s alone",
        *(question.name, result.model_auc, result.baseline_auc, question.baseline),
    )
    return result.scores


def arrears_risk_model(
    spark: SparkSession, origin: Origin, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Return each performing client's predicted arrears probability and actual outcome."""
    return _backtest(spark, origin, run_day, forecasts.ARREARS)


def client_churn_model(
    spark: SparkSession, origin: Origin, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Return each client's predicted next-month churn probability and actual outcome."""
    return _backtest(spark, origin, run_day, forecasts.CHURN)


def sector_segments(
    spark: SparkSession, origin: Origin, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Cluster sectors into four segments by portfolio similarity."""
    return segment_sectors(sector_portfolio(spark, origin, run_day))
