"""Helpers for small test corpora. All words and texts are synthetic."""

import random
import re
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.tables import make_df

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING"
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    *(
        "doc",
        "version",
        "block",
        "shard",
        "row",
        "found",
        "line",
        "lines",
        "words",
        "_0",
        "col",
    ),
    *(
        "n_words",
        "n_removed",
        "kept",
        "ids",
        "n_tokens",
        "sections",
        "matches",
        "entities",
    ),
)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


class TextGenerator(random.Random):
    """Generate random text with realistic, Zipf-like word frequencies."""

    def word(self) -> str:
        rank = int(50_000 ** self.random())
        return "".join(
            "klmnprstvz"[int(digit)] + "aeiouéaeio"[int(digit)] for digit in str(rank)
        )

    def prose(self, n_words: int) -> str:
        return " ".join(self.word() for _ in range(n_words))

    def edited(self, text: str, n_edits: int) -> str:
        """Return the text with up to `n_edits` randomly chosen words replaced."""
        parts = text.split(" ")
        for index in self.sample(range(len(parts)), min(n_edits, len(parts))):
            parts[index] = self.word() + "x"
        return " ".join(parts)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return make_df(spark, DOCUMENTS_SCHEMA, rows).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in (*CONFLICTING_COLUMNS, "a.b")})


def assert_preserves_columns(result: DataFrame, output_columns: Iterable[str]) -> None:
    """Assert that each conflicting column appears once and only `output_columns` are overwritten."""
    assert len(set(result.columns)) == len(result.columns)
    row = result.first()
    assert {name for name in (*CONFLICTING_COLUMNS, "a.b") if row[name] != name} == set(
        output_columns
    )


def assert_handles_empty_input(
    spark: SparkSession, operator: Callable, reference_df: DataFrame
) -> None:
    result = operator(make_df(spark, DOCUMENTS_SCHEMA, []))
    assert set(result.dtypes) <= set(reference_df.dtypes)
    assert result.collect() == []
