"""Read an extract of the service's data: a directory with one ``<table>.parquet`` per table."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from covercount.sources.schemas import conform_to_schema

# When the extract was taken. The named queries use it as the default for "now".
EXTRACTED_AT = datetime(2025, 7, 1)
EXTRACTED_ON = EXTRACTED_AT.date()

# When recording of the extract's change feeds began.
FEEDS_STARTED_AT = datetime(2025, 5, 15)


@dataclass(frozen=True)
class Extract:
    """Reader for the Parquet tables under ``folder``, on any file system that Spark can access."""

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        if not self.folder:
            raise ValueError("missing setting: the folder of the extract")

    def read(self, table: str, status: str | None = None) -> DataFrame:
        """Read the table conformed to its declared schema, optionally filtered by ``status``."""
        df = conform_to_schema(self.read_as_stored(table), table)
        return df if status is None else df.where(df["status"] == status)

    def read_as_stored(self, table: str) -> DataFrame:
        """Read the table with the schema stored in its files."""
        return self.spark.read.parquet(self.path(table))

    def path(self, table: str) -> str:
        """Return the path of the table's Parquet file or directory."""
        return f"{self.folder}/{table}.parquet"


def read_table(spark: SparkSession, extract_dir: str, table: str) -> DataFrame:
    """Read one table from the extract in ``extract_dir``."""
    return Extract(spark, extract_dir).read(table)


def read_tables(spark: SparkSession, extract_dir: str, *tables: str) -> list[DataFrame]:
    """Read several tables from the extract in ``extract_dir``, in the order given."""
    return [read_table(spark, extract_dir, table) for table in tables]
