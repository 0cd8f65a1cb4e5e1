"""Source systems that the jobs extract from."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from loanatlas import schemas


class Source(Protocol):
    """Interface for reading source tables by their standard names."""

    def columns(self, name: str) -> list[str]:
        """Return the column names actually present in the table."""

    def read(self, name: str) -> DataFrame:
        """Read the table with its declared schema; missing columns are null."""

    def read_as_found(self, name: str) -> DataFrame:
        """Read the table with its current source schema."""


class ParquetSource:
    """A source backed by a folder with one ``<name>.parquet`` file or dataset per table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def columns(self, name: str) -> list[str]:
        return self.read_as_found(name).columns

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(schemas.SOURCE_SCHEMAS[name]).parquet(
            self.path(name)
        )

    def read_as_found(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def path(self, name: str) -> str:
        """Return the table's path."""
        return f"{self.folder}/{name}.parquet"
