"""Predict client outcomes at the next closing and backtest on a held-out month.

The model is a logistic regression on features available at the current closing. Sex, ethnic group
and language are deliberately never read.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from loanatlas.functions import statuses
from loanatlas.functions.dates import date_literal, shift_month_end
from loanatlas.functions.sql import to_select_exprs, to_aliased_columns, is_in
from loanatlas.operators.cleaning import CREDIT_STATE_COLUMNS
from loanatlas.operators.ordering import with_running_columns
from loanatlas.operators.skew import skew_join
from loanatlas.scratch import materialize, materialize_with_metrics

CATEGORICAL_COLUMNS = ("tipo_negociod", "etapa", "programad")
# The client columns that a forecast needs.
INPUT_COLUMNS = (*CREDIT_STATE_COLUMNS, *CATEGORICAL_COLUMNS, "cod_promotor")

# Numeric features, scaled so that a unit change plausibly shifts the log-odds by one.
_NUMERIC_FEATURES = {
    "is_late": f"int({statuses.in_arrears('kpi')} IS TRUE)",
    "was_late": "int(was_late IS TRUE)",
    "owes": "int(mora > 0)",
    "loan_size": "IF(capital_concedido > 0, log10(least(capital_concedido, 1e7) / 1e4), 0) / 2",
    "late_peers": "5 * coalesce(late_peers, 0)",
}
# Target-encoding pseudo-count, which smooths each category's rate towards the overall rate.
AVERAGE_CASES = 100
# L2 regularization weight, which shrinks coefficients towards 0; it matters for small samples.
PRIOR_WEIGHT = 2.0


@dataclass(frozen=True)
class PredictionTask:
    """A task's eligibility filter, positive-label condition and baseline grouping column."""

    name: str
    is_case: str
    happened: str
    baseline: str


# ``next_kpi`` and ``stays`` describe the client at the next closing.
ARREARS = PredictionTask(
    name="arrears risk",
    is_case=is_in("kpi", (statuses.PERFORMING, statuses.NEW)),
    happened=statuses.in_arrears("next_kpi"),
    baseline="tipo_negociod",
)
CHURN = PredictionTask(
    name="client churn",
    is_case=f"{is_in('kpi', (statuses.FORMER, statuses.WRITTEN_OFF))} IS NOT TRUE",
    happened=f"NOT stays OR next_kpi = '{statuses.FORMER}'",
    baseline="etapa",
)


@dataclass(frozen=True)
class BacktestResult:
    """Test set predictions (``dpi``, ``label``, ``score``) with the model and baseline ROC AUC.

    The AUC values are None unless both classes are present.
    """

    scores: DataFrame
    model_auc: float | None
    baseline_auc: float | None


def backtest(
    history: DataFrame, task: PredictionTask, test_closing: date
) -> BacktestResult:
    """Train on the examples before ``test_closing`` and score the examples at that closing."""
    is_training = f"fecha < {date_literal(test_closing)}"
    examples, metrics = materialize_with_metrics(
        _build_examples(materialize(history), task).filter(
            f"fecha <= {date_literal(test_closing)}"
        ),
        cases=f"count_if({is_training})",
        positives=f"count_if({is_training} AND label = 1)",
    )
    training = examples.filter(is_training)
    test = examples.filter(f"NOT {is_training}")
    overall_rate = f"{metrics['positives'] / max(metrics['cases'], 1)}D"
    if 0 < metrics["positives"] < metrics["cases"]:
        scored = _score_test_examples(
            examples, is_training, metrics["cases"], overall_rate
        )
    else:
        scored = test.selectExpr("*", f"{overall_rate} AS score")

    baseline_rates = training.groupBy(task.baseline).agg(
        *to_aliased_columns(rate="avg(label)")
    )
    scored = materialize(
        skew_join(scored, baseline_rates, [task.baseline]).selectExpr(
            "dpi", "label", "score", f"coalesce(rate, {overall_rate}) AS baseline"
        )
    )
    aucs = compute_roc_auc(scored)
    return BacktestResult(
        scored.drop("baseline"), aucs.get("score"), aucs.get("baseline")
    )


def _build_examples(history: DataFrame, task: PredictionTask) -> DataFrame:
    client_window = "PARTITION BY dpi ORDER BY fecha"
    is_late = statuses.in_arrears("kpi")
    in_next_closing = (
        f"(lead(fecha) OVER ({client_window}) <=> {shift_month_end('fecha', 1)})"
    )
    enriched = history.selectExpr(
        "*",
        *to_select_exprs(
            stays=in_next_closing,
            next_kpi=f"IF({in_next_closing}, lead(kpi) OVER ({client_window}), NULL)",
            was_late=f"any({is_late}) OVER ({client_window} ROWS BETWEEN 1 PRECEDING AND 1 PRECEDING)",
        ),
    )
    # Smooth with a pseudo-count of ten on-time clients to avoid extreme rates in small portfolios.
    peer_rates = history.groupBy("fecha", "cod_promotor").agg(
        *to_aliased_columns(late_peers=f"count_if({is_late}) / (count(*) + 10)")
    )
    return skew_join(
        enriched.filter(task.is_case), peer_rates, ["fecha", "cod_promotor"]
    ).selectExpr(
        *("fecha", "dpi", *CATEGORICAL_COLUMNS),
        *to_select_exprs(label=f"int(({task.happened}) IS TRUE)", **_NUMERIC_FEATURES),
    )


def _score_test_examples(
    examples: DataFrame, is_training: str, training_count: int, overall_rate: str
) -> DataFrame:
    """Fit the model and score the test set, target-encoding categories as log lift in training."""
    encoded = examples
    log_lift = f"ln((sum(label) / {overall_rate} + {AVERAGE_CASES}) / (count(*) + {AVERAGE_CASES}))"
    for name in CATEGORICAL_COLUMNS:
        lifts = (
            examples.filter(is_training)
            .groupBy(name)
            .agg(*to_aliased_columns(**{f"{name}_lift": log_lift}))
        )
        encoded = skew_join(encoded, lifts, [name])
    feature_cols = [
        *(f"{name}_lift" for name in CATEGORICAL_COLUMNS),
        *_NUMERIC_FEATURES,
    ]
    encoded = materialize(encoded.fillna(0, feature_cols))

    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    estimator = LogisticRegression(
        regParam=PRIOR_WEIGHT / training_count, standardization=False, tol=1e-5
    )
    model = estimator.fit(assembler.transform(encoded.filter(is_training)))
    terms = " + ".join(
        f"{weight}D * {name}" for name, weight in zip(feature_cols, model.coefficients)
    )
    score = f"1 / (1 + exp(-({model.intercept}D + {terms})))"
    return encoded.filter(f"NOT {is_training}").selectExpr("*", f"{score} AS score")


def compute_roc_auc(scored: DataFrame) -> dict[str, float | None]:
    """Compute the ROC AUC of ``score`` and ``baseline``, counting tied pairs as half."""
    label_counts = (
        scored.unpivot("label", ["score", "baseline"], "scorer", "level")
        .groupBy("scorer", "level")
        .agg(*to_aliased_columns(yeses="double(sum(label))", noes="sum(1 - label)"))
    )
    ranked = with_running_columns(
        label_counts, ["scorer"], ["level"], "place", totals={"noes_so_far": "noes"}
    )
    auc = "try_divide(sum(yeses * (noes_so_far - noes / 2)), sum(yeses) * sum(noes))"
    return dict(ranked.groupBy("scorer").agg(*to_aliased_columns(area=auc)).collect())
