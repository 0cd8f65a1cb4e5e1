"""Check the corpus queries on the sample tables against SQL and other independent references."""

import hashlib
import html
import re

import pyarrow.parquet as pq
import pytest

from loanatlas.llm import queries
from tests.compare import assert_same_rows, run_sql
from tests.llm.test_lines import brute_force_dedup_lines
from tests.tables import collect_sorted


@pytest.fixture
def folder(data_dir):
    return str(data_dir / "sf0.001")


def read_table_rows(folder, name, *columns):
    table = pq.read_table(f"{folder}/{name}.parquet").select(columns)
    return sorted(zip(*table.to_pydict().values()))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "name", ["quality_verdicts", "passage_dedup", "near_duplicate_components"]
)
def test_query_matches_reference_sql(spark, folder, name):
    result = getattr(queries, name)(spark, folder)
    assert_same_rows(result.toArrow(), run_sql(queries.load_sql(name), folder))


def test_tokens_match_tokenizers_library(spark, folder, library_tokenizer):
    expected = []
    for doc_id, text in read_table_rows(folder, "documents", "doc_id", "text"):
        ids = library_tokenizer.encode(text, add_special_tokens=False).ids
        decoded = library_tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(decoded))
        )
    assert collect_sorted(queries.bpe_round_trip(spark, folder)) == expected
    total_tokens_expr = (
        "aggregate(sections.n_tokens, n_unattributed, (total, count) -> total + count)"
    )
    token_counts = collect_sorted(
        queries.count_section_tokens(spark, folder), "doc_id", total_tokens_expr
    )
    assert token_counts == [row[:2] for row in expected]


def test_line_dedup_matches_brute_force(spark, folder):
    expected = brute_force_dedup_lines(
        read_table_rows(folder, "documents", "doc_id", "text"), 80
    )
    assert collect_sorted(queries.line_dedup(spark, folder)) == list(expected)


def test_flags_exactly_the_documents_containing_benchmark_items(spark, data_dir):
    def normalise(text):
        return f" {' '.join(re.findall(r'\w+', text.lower()))} "

    folder = str(data_dir / "sf0.01")
    items = [
        normalise(text) for (text,) in read_table_rows(folder, "benchmark", "text")
    ]
    docs = [
        (doc_id, normalise(text))
        for doc_id, text in read_table_rows(folder, "documents", "doc_id", "text")
    ]
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in docs]
    assert (
        collect_sorted(
            queries.detect_benchmark_contamination(spark, folder),
            "doc_id",
            "contaminated",
        )
        == expected
    )


def test_replaces_pii_and_leaves_other_documents_unchanged(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    pii_pattern = re.compile(
        r"\S+@\S+|\d{3}-\d{4}|\d{16}|(?:\d+\.){3}\d+|(?i:[0-9a-f]{40})"
    )
    pseudonymized = dict(
        collect_sorted(queries.pseudonymize_documents(spark, folder), "doc_id", "text")
    )
    for doc_id, text in read_table_rows(folder, "documents", "doc_id", "text"):
        pii_values = pii_pattern.findall(text)
        assert not any(value in pseudonymized[doc_id] for value in pii_values)
        assert pii_values or pseudonymized[doc_id] == text


def test_extracts_article_text_blocks_from_pages(spark, data_dir):
    folder, expected = str(data_dir / "sf0.01"), []
    for page_id, url, source in read_table_rows(
        folder, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted(queries.extract_page_texts(spark, folder)) == expected
