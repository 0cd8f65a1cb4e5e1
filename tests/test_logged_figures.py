"""Test that logged metrics match query results."""

import logging

import pytest

from loanatlas.queries import clusters, credits, estimates, sectors


@pytest.fixture
def folder(data_dir, caplog):
    caplog.set_level(logging.INFO, logger="loanatlas")
    return str(data_dir / "sf0.001")


def test_rejects_are_logged_by_reason(spark, folder, caplog):
    counts = credits.monthly_rejects(spark, folder).groupBy("reason").count().collect()
    assert counts and all(
        f"'{reason}': {count}" in caplog.text for reason, count in counts
    )


def test_loans_over_the_capital_limit_are_logged(spark, folder, caplog):
    retained_count = credits.monthly_capped_risk(spark, folder).count()
    credits_df = spark.read.parquet(f"{folder}/monthly_credits.parquet")
    january_df = credits_df.filter("fecha_proceso = '2026-01-31'")
    over_limit_count = (
        january_df.count()
        - credits.monthly_rejects(spark, folder).count()
        - retained_count
    )
    assert f"the capital limit dropped {over_limit_count} loans" in caplog.messages


def test_forecast_logs_roc_auc(spark, folder, caplog):
    predictions = estimates.client_churn_model(spark, folder).collect()
    positive_scores, negative_scores = (
        [row.score for row in predictions if row.label == label] for label in (1, 0)
    )
    concordances = [
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    ]
    assert caplog.records[-1].args[1] == pytest.approx(
        sum(concordances) / len(concordances)
    )
