from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from loanatlas.llm import bpe, latent
from loanatlas.scratch import materialize
from tests.llm.corpus import (
    TextGenerator,
    assert_preserves_columns,
    make_documents_df,
    with_conflicting_columns,
)
from tests.tables import make_df, collect_sorted

text_generator = TextGenerator(1)
FOOTER = text_generator.prose(12)
ITEM = text_generator.prose(30)
FIRST, SECOND, THIRD, LONG = (
    text_generator.prose(length) for length in (200, 80, 80, 40_000)
)
# For each stage, include documents that only that stage removes.
ROWS = [
    (1, f"{FIRST}\n{FOOTER}"),
    (2, f"{SECOND}\n{FOOTER} too"),
    (2, f"{SECOND}\n{FOOTER} too"),
    (3, None),
    (4, ""),
    (5, text_generator.prose(80).replace(" ", " | ")),
    (6, FIRST),
    (7, FIRST.replace(" le ", "\nle ")),
    (8, f"{text_generator.prose(60)} {ITEM} {text_generator.prose(10)}"),
    (9, LONG),
    (None, THIRD),
]


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = make_df(spark, "item_id BIGINT, text STRING", [(1, ITEM)])
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    select_exprs = (
        "*",
        "string(NULL) AS lang",
        "'web' AS source",
        "bigint(length(text)) AS n_chars",
    )
    docs_df = with_conflicting_columns(
        make_documents_df(spark, ROWS).selectExpr(*select_exprs)
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def test_each_stage_removes_expected_documents_and_preserves_columns(spark, folder):
    docs_df = input_df = spark.read.parquet(f"{folder}/documents.parquet")
    remaining_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_df.dtypes
        assert_preserves_columns(docs_df, [])
        remaining_ids.append(
            [doc_id for (doc_id,) in collect_sorted(docs_df, "doc_id")]
        )
    assert remaining_ids == [
        [None, 1, 2, 2, 6, 7, 8, 9],
        [None, 1, 2, 2, 7, 8, 9],
        [None, 1, 2, 8, 9],
        [None, 1, 2, 9],
    ]


def test_decontamination_fits_latent_space_on_all_documents(spark, folder, monkeypatch):
    passage_counts = []

    def svd_spy(passages_df, *args, original_svd=latent.randomised_svd):
        passage_counts.append(passages_df.count())
        return original_svd(passages_df, *args)

    monkeypatch.setattr(latent, "randomised_svd", svd_spy)
    texts = [ITEM, *map(TextGenerator(2).prose, [20] * 2_999)]
    clean_df = corpus_pipeline.drop_benchmark_leaks(
        spark, make_documents_df(spark, enumerate(texts)), folder
    )
    assert passage_counts == [len(texts) + 1]
    assert collect_sorted(clean_df, "min(doc_id)", "count(*)") == [(1, 2_999)]


def test_pipeline_writes_token_ids_of_cleaned_texts(spark, folder, tokenizer):
    corpus_pipeline.main([folder, f"{folder}/encoded"])
    decoded_df = bpe.decode(spark.read.parquet(f"{folder}/encoded"), tokenizer)
    expected = [(None, THIRD), ROWS[0], (2, SECOND), (9, LONG)]
    assert collect_sorted(decoded_df, "doc_id", "text", "n_chars", "round_trip") == [
        (doc_id, text, len(text), True) for doc_id, text in expected
    ]


@pytest.mark.parametrize(
    ("rows", "counts"), [("false", [0] * 5), ("text IS NULL", [0, 1, 1, 1, 1])]
)
def test_every_stage_handles_empty_input_and_null_text(spark, folder, rows, counts):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet").filter(rows)
    with ThreadPoolExecutor() as pool:
        results = pool.map(
            lambda stage: stage[1](spark, docs_df, folder).count(),
            corpus_pipeline.STAGES,
        )
    assert list(results) == counts
