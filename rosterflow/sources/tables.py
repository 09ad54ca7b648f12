"""Read the Parquet extracts of one data folder by table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PERSON_TABLES = ("persons", "appointments", "ranks", "education", "awards", "exits", "family")
REFERENCE_TABLES = ("units", "unit_codes", "code_dictionary", "badges")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One extract, ``<data_dir>/<name>.parquet``; columns are pruned and filters
    pushed into the scan by Catalyst when the caller selects or filters."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Extracts:
    """Lazy accessor for the extracts of one folder: ``src.persons`` etc."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)
