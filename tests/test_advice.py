"""Tests for prompts, reply parsing and the advice job. All replies and the token are synthetic."""

import io
import json
import time
import urllib.request

import pytest

from loanatlas import schemas
from loanatlas.operators import advice
from loanatlas.plans.advice import write_advice
from loanatlas.queries.advice import advice_generation
from loanatlas.sources import text_service
from loanatlas.sources.text_service import ChatModel, make_concurrent_service
from tests.tables import (
    make_df,
    made_up_reply,
    collect_sorted,
    make_parquet_source,
    get_job_statuses,
)


@pytest.fixture
def clusters(spark, warehouse):
    """Create a table of 30 pending clusters and one whose whitespace-only advice counts as done."""
    rows = [{"cluster_key": "done", "insights": " "}]
    for i, insights in enumerate(["", None] * 15):
        rows.append(
            {"cluster_key": f"1_{i}", "promotor": f"P{i}", "insights": insights}
        )
    warehouse.clusters.replace(make_df(spark, schemas.CLUSTERS, rows))
    return warehouse.clusters


def test_prompts_round_half_even_and_fill_missing_values(spark):
    metrics = {
        "capital_total_m1": 9_500.5,
        "capital_total_m2": float("nan"),
        "mora61_90_m3": 17,
    }
    metrics |= {
        "capital_total_m3": 1_204_299.5,
        "tasa_mora_m1": 0.0125,
        "tasa_mora_m3": 0.13,
    }
    rows = [
        {"cluster_key": "a", "categoria": "MORA", "tendencia_mora": 0.001, **metrics},
        {
            "cluster_key": "b",
            "categoria": "mora",
            "flag_volatil": True,
            "tendencia_capital": -0.01,
        },
    ]
    arrears_row, healthy_row = collect_sorted(
        advice.build_prompts(make_df(spark, schemas.CLUSTERS, rows))
    )
    trends = ("Q9,500 → Q0 → Q1,204,300", "1.2% → 0.0% → 13.0%")
    assert arrears_row[1:-1] == ("MORA", "ESTABLE", "ESTABLE", 17, *trends)
    assert healthy_row[1:4] == ("SANO", "VOLATIL", "DECRECIENTE")
    assert all(
        text in arrears_row[-1]
        for text in (*trends, *advice.ADVICE_COLUMNS, "N/A", "17 de 61 a 90", "JSON")
    )
    assert "61 a 90" not in healthy_row[-1]


def test_only_strict_json_objects_are_parsed(spark):
    invalid_json = [
        "",
        "{'insights': 'a'}",
        '{"insights": "a"} ¿más?',
        '{"insights": "a",}',
        '{"a": NaN}',
    ]
    invalid_json += [
        "```json\n{}\n```",
        '{"insights": "cut',
        '{"a": "raw\nbreak"}',
        "01",
        "[" * 99_999,
    ]
    replies = {
        None: ("failed", "", ""),
        '\xa0{"insights": " a\\n", "acciones_recomendadas": "\\u00f1"} ': (
            "object",
            " a\n",
            "ñ",
        ),
        '{"insights": "a", "insights": null, "acciones_recomendadas": ["x"]}': (
            "object",
            None,
            "",
        ),
        '{"Insights": "a", "x": {"insights": "b"}}': ("object", "", ""),
        '{"insights": "\\ud800"}': ("object", "\N{REPLACEMENT CHARACTER}", ""),
        **dict.fromkeys(["null", '"a"', "[{}]", "9" * 5_000], ("not_object", "", "")),
        **{text: ("text", text, "") for text in invalid_json},
    }
    parsed_df = advice.parse_replies(
        make_df(spark, "id INT, reply STRING", enumerate(replies))
    )
    assert [row[1:] for row in collect_sorted(parsed_df)] == list(replies.values())


def test_limits_concurrency_and_continues_after_failed_call(warehouse, clusters):
    def slow_model(prompt: str) -> str:
        if " P7 " in prompt:
            raise TimeoutError("no answer")
        start_time = time.time()
        time.sleep(0.1)
        return json.dumps(
            {"insights": str(start_time), "acciones_recomendadas": str(time.time())}
        )

    report = write_advice(
        warehouse, make_concurrent_service(slow_model, concurrency=11)
    )
    assert report.figures == {"attempted": 30, "failed": 1}
    advice_by_key = {
        key: rest
        for key, *rest in collect_sorted(
            clusters.read(), "cluster_key", *advice.ADVICE_COLUMNS
        )
    }
    assert (advice_by_key.pop("done"), advice_by_key.pop("1_7")) == (
        [" ", None],
        ["", ""],
    )
    intervals = [tuple(map(float, times)) for times in advice_by_key.values()]
    concurrent_calls = [
        sum(start <= ts < end for start, end in intervals) for ts, _ in intervals
    ]
    assert 1 < max(concurrent_calls) <= 11


def test_interrupt_preserves_completed_batches(warehouse, clusters):
    batch_sizes = []

    def interrupt_third_batch(prompts_df):
        if len(batch_sizes) == 2:
            raise KeyboardInterrupt
        batch_sizes.append(prompts_df.count())
        return make_concurrent_service(made_up_reply)(prompts_df)

    with pytest.raises(KeyboardInterrupt):
        write_advice(warehouse, interrupt_third_batch, batch_size=10)
    assert get_job_statuses(warehouse.tracker) == [
        "queued",
        "generating_ai",
        "cancelled",
    ]
    resumed_report = write_advice(warehouse, make_concurrent_service(made_up_reply))
    assert resumed_report.figures["attempted"] == 10
    assert (
        clusters.read()
        .filter(f"NOT {advice.IS_PENDING} AND promotor IS NOT NULL")
        .count()
        == 30
    )


def test_table_is_unchanged_without_service(warehouse, clusters):
    files = clusters.read().inputFiles()
    write_advice(warehouse, None)
    assert clusters.read().inputFiles() == files


def test_chat_model_posts_prompt_and_omits_token_from_repr(monkeypatch):
    def echo_request(request, timeout):
        content = json.dumps(
            [request.get_header("Authorization"), json.loads(request.data)]
        )
        return io.BytesIO(
            json.dumps({"choices": [{"message": {"content": content}}]}).encode()
        )

    monkeypatch.setattr(urllib.request, "urlopen", echo_request)
    model = ChatModel("https://model.invalid/chat", "small", "not-a-real-token")
    header, body = json.loads(model("¿Qué tal?"))
    assert (header, body["messages"][0]["content"]) == (
        "Bearer not-a-real-token",
        "¿Qué tal?",
    )
    assert "not-a-real-token" not in repr(model)


def test_batch_size_is_independent_of_batch_count(spark, warehouse):
    warehouse.clusters.replace(spark.range(160).selectExpr("string(id) AS cluster_key"))
    batch_sizes = []

    def interrupt_third_batch(prompts_df):
        batch_sizes.append(prompts_df.count())
        if len(batch_sizes) == 3:
            raise KeyboardInterrupt
        return prompts_df.selectExpr("cluster_key", "'text' AS reply")

    with pytest.raises(KeyboardInterrupt):
        write_advice(warehouse, interrupt_third_batch, batch_size=2)
    assert batch_sizes == [2, 2, 2]
    progress_df = warehouse.tracker.events().filter("kind = 'progress'")
    assert collect_sorted(progress_df, "processed_records", "total_records") == [
        (2, 160),
        (4, 160),
    ]


def test_regeneration_keeps_existing_advice_when_call_fails_or_model_is_unset(
    spark, tmp_path, monkeypatch
):
    def partially_failing_model(prompt):
        if " Pa " in prompt:
            raise ConnectionError("outage")
        return made_up_reply(prompt)

    existing_advice = {"insights": "old", "acciones_recomendadas": "plan"}
    rows = [
        {"cluster_key": key, "promotor": f"P{key}", **existing_advice} for key in "ab"
    ]
    folder = make_parquet_source(spark, tmp_path, stored_clusters=rows).folder
    columns = ("cluster_key", *advice.ADVICE_COLUMNS, "written_by")
    assert collect_sorted(advice_generation(spark, folder), *columns) == [
        ("a", "old", "plan", "no_model"),
        ("b", "old", "plan", "no_model"),
    ]
    monkeypatch.setattr(
        text_service, "configured_model", lambda _: partially_failing_model
    )
    assert collect_sorted(advice_generation(spark, folder), *columns) == [
        ("a", "old", "plan", "unchanged"),
        ("b", "Todo bien.", "Sigue así.", "language_model"),
    ]


def test_replay_service_prunes_files_by_batch_keys(spark):
    service = text_service.make_replay_service(
        spark.range(40_000).selectExpr(
            "id AS reply_id",
            "format_string('%05d', id DIV 2) AS cluster_key",
            "timestamp_seconds(id) AS received_at",
            "string(id) AS reply",
        )
    )

    def get_replies(*keys):
        return service(make_df(spark, "cluster_key STRING", [(key,) for key in keys]))

    replies_df = get_replies("01999", "02000", "02000x", None)
    assert collect_sorted(replies_df) == [
        (None, None),
        ("01999", "3999"),
        ("02000", "4001"),
        ("02000x", None),
    ]
    assert spark.read.parquet(*replies_df.inputFiles()).count() <= 4_000
    assert collect_sorted(get_replies("unknown")) == [("unknown", None)]
    assert collect_sorted(get_replies(None)) == [(None, None)]
    assert collect_sorted(get_replies()) == []


def test_all_calls_fail_without_recorded_replies(spark, warehouse, clusters):
    service = text_service.make_replay_service(
        make_df(spark, schemas.SOURCE_SCHEMAS["advice_replies"], [])
    )
    assert write_advice(warehouse, service).figures == {"attempted": 30, "failed": 30}
