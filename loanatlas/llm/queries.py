"""Corpus operators exposed as queries over a Spark session and a folder of Parquet tables.

Queries that can be expressed in plain SQL have a DuckDB reference implementation in a ``.sql``
file next to this module, and the tests compare the two results.
"""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanatlas.llm import bpe
from loanatlas.llm.decontamination import find_contamination
from loanatlas.llm.lines import remove_similar_lines
from loanatlas.llm.main_text import extract_main_text
from loanatlas.llm.near_duplicates import find_near_duplicate_groups
from loanatlas.llm.quality import REPETITIVE, TOO_SHORT, Document, evaluate_quality
from loanatlas.llm.substrings import remove_repeated_passages
from loanatlas.llm.surrogates import replace_personal_data
from loanatlas.llm.token_counts import count_by_pattern
from loanatlas.llm.words import IRREGULAR_WHITESPACE_PATTERN

SURROGATE_SECRET_CONF = "spark.loanatlas.surrogates.secret"
# This key is public, so use it for demos only.
DEMO_SECRET = "trial key"
QUALITY_REPORT_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def load_sql(name: str) -> str:
    """Return the contents of the named SQL file in this package."""
    return (
        resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's base metrics, whether they alone reject it, and whether it is kept."""
    document = Document(F.col("text"), QUALITY_REPORT_METRICS)
    base_failed = TOO_SHORT.rejects(document) | REPETITIVE.rejects(document)
    evaluated = evaluate_quality(
        read(spark, folder, "documents"), report=QUALITY_REPORT_METRICS
    )
    return evaluated.select(
        "doc_id", *QUALITY_REPORT_METRICS, base_failed.alias("base_failed"), "kept"
    )


def passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate passages, returning word counts and a hash of each document's remaining text."""
    deduplicated = remove_repeated_passages(
        read(spark, folder, "documents").select("doc_id", "text")
    )
    normalized_text = F.trim(
        F.regexp_replace(
            F.coalesce("text", F.lit("")), IRREGULAR_WHITESPACE_PATTERN, " "
        )
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return bpe.encode(docs, bpe.Tokenizer.from_file(), round_trip=True).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def pseudonymize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Replace personal data in each document, using the secret key from the session config."""
    key = spark.conf.get(SURROGATE_SECRET_CONF, DEMO_SECRET)
    return replace_personal_data(
        read(spark, folder, "documents").select("doc_id", "text"), key
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and an 85% similarity threshold."""
    return find_near_duplicate_groups(
        read(spark, folder, "documents"), shingle_words=3, percent=85
    )


def detect_benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matches."""
    contamination = find_contamination(
        read(spark, folder, "documents"), read(spark, folder, "benchmark")
    )
    return contamination.select("doc_id", "contaminated", "matches")


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page and add its character count."""
    pages = extract_main_text(
        read(spark, folder, "pages").select("page_id", "url", "html")
    )
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that are near duplicates of an earlier line in the corpus."""
    return remove_similar_lines(
        read(spark, folder, "documents").select("doc_id", "text")
    )


def count_section_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens in each document's lead sentence and paragraphs."""
    return count_by_pattern(read(spark, folder, "documents"), bpe.Tokenizer.from_file())
