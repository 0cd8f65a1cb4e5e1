"""Test sketches against exact counts, and models against held-out months and invariants."""

import numpy as np
import pytest

from loanatlas import schemas
from loanatlas.errors import JobError
from loanatlas.functions.sql import to_column_map
from loanatlas.operators import forecasts, sketches
from loanatlas.operators.columns import conform_to_schema
from loanatlas.operators.segments import FEATURES, segment_sectors
from loanatlas.queries.inputs import load_clients
from loanatlas.queries.statements import build_statement
from loanatlas.scratch import materialize
from tests.compare import run_sql
from tests.tables import DECEMBER, JANUARY, NOVEMBER, make_df, collect_sorted

PORTFOLIO_SCHEMA = """
    gforms BIGINT, tasa_mora DOUBLE, mora1_30 BIGINT, castigado BIGINT, colocacion BIGINT,
    clientes BIGINT, mora31_60 BIGINT, mora61_90 BIGINT
"""


@pytest.fixture(scope="module")
def source(spark):
    """Return two snapshots of 100,000 clients (70,000 shared), far above sketch capacity."""
    snapshots_df = spark.range(200_000).selectExpr(
        "string(IF(id < 100000, id, id - 70000)) AS dpi",
        "IF(id < 100000, '30/11/2025', '2026-01-31') AS fecha",
        "'R' AS cod_region",
        "string(id + 1) AS capital_concedido",
    )
    return conform_to_schema(snapshots_df, schemas.CREDIT_SNAPSHOTS)


def test_client_estimates_are_within_tolerance_and_ignore_duplicates(source):
    columns = ("tier", "fecha", "approx_clientes")
    estimates = collect_sorted(sketches.estimate_clients(source), *columns)
    assert [row[-1] for row in estimates] == pytest.approx(
        [100_000] * 4 + [130_000], rel=0.03
    )
    duplicated_df = source.union(source).repartition(5)
    assert (
        collect_sorted(sketches.estimate_clients(duplicated_df), *columns) == estimates
    )


def test_retention_estimate_is_within_tolerance(source):
    [(_, *closing_dates, previous_count, shared_count, retention)] = collect_sorted(
        sketches.estimate_retention(source)
    )
    assert closing_dates == [NOVEMBER, JANUARY]
    assert (previous_count, shared_count, retention) == pytest.approx(
        (100_000, 70_000, 0.7), rel=0.03
    )


def test_quantile_rank_error_is_within_half_a_percent(source):
    assert collect_sorted(
        sketches.estimate_loan_sizes(source), "* EXCEPT (fecha, kpi)"
    ) == [
        pytest.approx((100_000, 0, 50_000, 90_000, 99_000), abs=500),
        pytest.approx((100_000, 100_000, 150_000, 190_000, 199_000), abs=500),
    ]


@pytest.fixture(scope="module")
def history(spark, data_dir):
    return materialize(
        load_clients(spark, str(data_dir / "sf0.1"), None, forecasts.INPUT_COLUMNS)
    )


@pytest.mark.parametrize(
    ("question", "is_case", "happened"),
    [
        (
            forecasts.ARREARS,
            "now.kpi IN ('Sana', 'Colocación')",
            "later.kpi IN ('MORA1_30D', 'Mora31_60D', 'Mora61_90D')",
        ),
        (
            forecasts.CHURN,
            "coalesce(now.kpi, '') NOT IN ('EXCLIENTE', 'Castigado')",
            "later.fecha IS NULL OR later.kpi = 'EXCLIENTE'",
        ),
    ],
    ids=["arrears", "churn"],
)
def test_models_outperform_baseline_on_held_out_month(
    history, data_dir, question, is_case, happened
):
    result = forecasts.backtest(history, question, DECEMBER)
    client_ids, labels, scores = map(np.array, zip(*collect_sorted(result.scores)))
    expected = run_sql(
        f"""WITH history AS ({build_statement("credit_backfill")})
        SELECT dpi, (({happened}) IS TRUE)::INT AS label
        FROM history AS now LEFT JOIN (FROM history WHERE fecha = '{JANUARY}') AS later USING (dpi)
        WHERE now.fecha = '{DECEMBER}' AND {is_case} ORDER BY dpi""",
        data_dir / "sf0.1",
    )
    assert {
        "dpi": client_ids.tolist(),
        "label": labels.tolist(),
    } == expected.to_pydict()

    expected_auc = (
        np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1
    ) / 2
    assert result.model_auc == pytest.approx(expected_auc, abs=1e-3)
    assert result.model_auc > result.baseline_auc > 0.5
    assert 0.5 < scores.mean() / labels.mean() < 2


def test_future_snapshots_do_not_leak_into_scores(history):
    modified_df = history.withColumns(
        to_column_map(kpi=f"IF(fecha > '{DECEMBER}', 'MORA1_30D', kpi)")
    )
    original_scores, modified_scores = (
        dict(
            collect_sorted(
                forecasts.backtest(df, forecasts.ARREARS, DECEMBER).scores,
                "dpi",
                "score",
            )
        )
        for df in (history, modified_df)
    )
    assert modified_scores == pytest.approx(original_scores, rel=1e-4)


def test_history_without_positive_labels_scores_zero(spark):
    rows = [
        {"dpi": "1", "fecha": day, "kpi": "Sana", "mora": 0.0}
        for day in (NOVEMBER, DECEMBER)
    ]
    result = forecasts.backtest(
        make_df(spark, schemas.CLIENTS, rows), forecasts.ARREARS, DECEMBER
    )
    assert (collect_sorted(result.scores), result.model_auc) == ([("1", 0, 0.0)], None)


def test_roc_auc_distinguishes_nearly_equal_scores(spark):
    rows = [(0, 0.5, 0.2), (1, 0.5 + 1e-9, 0.2), (1, 0.1, 0.2), (0, 0.1, 0.2)]
    auc_by_column = forecasts.compute_roc_auc(
        make_df(spark, "label INT, score DOUBLE, baseline DOUBLE", rows)
    )
    assert auc_by_column == {"score": 2.5 / 4, "baseline": 0.5}


def test_segmentation_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr("loanatlas.operators.segments.MAX_PASSES", 1)
    rows = [
        (gforms, *metrics, 50, 0, 0)
        for gforms, metrics in enumerate(_random_sectors(20))
    ]
    with pytest.raises(JobError, match="did not settle"):
        segment_sectors(make_df(spark, PORTFOLIO_SCHEMA, rows))


def _random_sectors(count):
    rng = np.random.default_rng(count)
    return [
        (rng.exponential(0.1), *rng.integers(0, 20, 2).tolist(), 3)
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    "sectors",
    [
        _random_sectors(203),
        _random_sectors(3),
        [(0.0, 0, 0, 0)] * 40 + [(0.0, 0, 0, 1), (0.0, 0, 0, 2), (0.0, 0, 0, 3)],
        [(0.1, 1, 1, 1)] * 9 + [(0.3, 1, 1, 1)],
        [(0.1, 1, 1, 1)] * 6,
    ],
    ids=["many", "three", "mostly equal", "two kinds", "all equal"],
)
def test_segments_satisfy_invariants(spark, sectors):
    rows = [(gforms, *metrics, 50, 0, 0) for gforms, metrics in enumerate(sectors)]
    actual = collect_sorted(
        segment_sectors(make_df(spark, PORTFOLIO_SCHEMA, rows)),
        "gforms",
        *FEATURES,
        "segment",
    )
    features = np.array(actual)[:, 1:-1]
    segments = np.array(actual)[:, -1].astype(int)
    distinct_count = len(set(sectors))
    assert set(segments) == set(range(min(distinct_count, 4)))
    assert len({row[1:] for row in actual}) == distinct_count

    varying_features = features[:, np.ptp(features, axis=0) > 0]
    points = varying_features / varying_features.std(axis=0)
    groups = [np.flatnonzero(segments == segment) for segment in sorted(set(segments))]
    arrears_rates = [features[group, 0].mean() for group in groups]
    assert arrears_rates == sorted(arrears_rates)

    sq_distances = np.stack(
        [((points - points[group].mean(axis=0)) ** 2).sum(axis=1) for group in groups]
    )
    assigned_sq_distances = sq_distances[segments, np.arange(len(points))]
    assert (assigned_sq_distances <= sq_distances.min(axis=0) + 1e-12).mean() >= 0.95
    quartiles = np.array_split(
        np.argsort(features[:, 0], kind="stable"), min(len(points), 4)
    )
    assert (
        assigned_sq_distances.sum()
        <= sum(points[group].var(axis=0).sum() * len(group) for group in quartiles)
        + 1e-9
    )
