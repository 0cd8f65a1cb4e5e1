"""Read and write batches as UTF-8 CSV files with a header (RFC 4180). Empty fields are null."""

from pyspark.sql import DataFrame, SparkSession

# Preserve quotes, backslashes, line breaks and leading or trailing whitespace in fields.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_batch(spark: SparkSession, path: str) -> DataFrame:
    """Read a batch as string columns named by its header, which must match across its files."""
    return spark.read.options(**_CSV_OPTIONS).csv(
        path, multiLine=True, enforceSchema=False
    )


def write_batch(df: DataFrame, path: str) -> None:
    """Write a CSV batch to a new path, with microsecond-precision timestamps."""
    df.write.options(
        **_CSV_OPTIONS, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    ).csv(path)


def fingerprint_batch(spark: SparkSession, path: str) -> int:
    """Hash the paths, sizes and modification times of a batch's files without opening them."""
    files = spark.read.format("binaryFile").load(path)
    return (
        files.selectExpr("bit_xor(xxhash64(path, length, modificationTime))").first()[0]
        or 0
    )
