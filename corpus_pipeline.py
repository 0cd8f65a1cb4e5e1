"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination, tokenization.

Each stage reads the previous stage's output. Results are materialized as Parquet in the shared
checkpoint directory, so losing an executor recomputes at most part of one stage. Every stage but
the last preserves its input columns and values, except that line deduplication shortens ``text``
and updates ``n_chars``. Empty input produces empty output.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanatlas.llm import bpe
from loanatlas.llm.decontamination import find_contamination
from loanatlas.llm.lines import remove_similar_lines
from loanatlas.llm.near_duplicates import drop_near_duplicates
from loanatlas.llm.quality import evaluate_quality
from loanatlas.llm.queries import read
from loanatlas.llm.steps import distilled
from loanatlas.llm.words import has_word
from loanatlas.scratch import materialize
from loanatlas.session import build_session

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_sound_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return evaluate_quality(_wrap_row_in_struct(docs)).filter("kept").select("row.*")


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines and drop documents that lose all their words."""
    deduped_df = remove_similar_lines(_wrap_row_in_struct(docs))
    filtered_df = deduped_df.filter((F.col("n_removed") == 0) | has_word(F.col("text")))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("text").cast("long"))
    return filtered_df.select(row.alias("row")).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and near-duplicate documents, keeping the smallest id per group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``; keep null texts."""
    flagged_df = find_contamination(
        _wrap_row_in_struct(docs), read(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter("NOT contaminated").select("row.*")


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace text with token ``ids`` and a round-trip flag. Null text is treated as empty."""
    hashed_df = docs.withColumn(
        "round_trip", F.sha2(F.coalesce("text", F.lit("")), 256)
    )
    encoded_df = bpe.encode(hashed_df, bpe.Tokenizer.from_file(), round_trip=True)
    hash_matches = F.sha2("decoded", 256) == F.col("round_trip")
    return encoded_df.withColumn("round_trip", hash_matches).drop("decoded")


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", keep_sound_documents),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Only the final result stays on disk."""

    def run_stages() -> DataFrame:
        docs = read(spark, sf_dir, "documents")
        *upstream_stages, (_, final_stage) = STAGES
        for _, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)

    return distilled(spark, run_stages)


def _wrap_row_in_struct(docs: DataFrame) -> DataFrame:
    """Select id, text and a ``row`` struct that protects input columns from being overwritten."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "source", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    run(spark, args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
