"""The project's tables, read lazily from one folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

class Tables:
    """Catalog of a project folder holding one ``<name>.parquet`` per table.

    Every accessor returns a lazy DataFrame, so filters and column choices made
    later reach the Parquet scan. Each catalog lists a table's files once, on
    first use; a job makes a catalog of its own, so it sees newly arrived files.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._frames: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """The table as a lazy frame; each table's files are listed once per catalog."""
        if name not in self._frames:
            self._frames[name] = self.spark.read.parquet(self.path(name))
        return self._frames[name]

    def lookup(self, dataset_id: str) -> DataFrame:
        """Series lookup rows of one dataset (all columns)."""
        return self.table("series_lookup").where(F.col("dataset_id") == dataset_id)

    def mapping(self, mapping_id: str) -> DataFrame:
        """Edges ``(from_id, to_id, from_fraction)`` of one dimension mapping, as stored."""
        return (
            self.table("dim_mappings")
            .where(F.col("mapping_id") == mapping_id)
            .select("from_id", "to_id", "from_fraction")
        )

    def metric_records(self, dimension: str) -> DataFrame:
        """Records ``(id, name, fuel_id, unit)`` of one metric dimension, one row per id."""
        return (
            self.table("metrics")
            .where(F.col("dimension") == dimension)
            .select("id", "name", "fuel_id", "unit")
            .dropDuplicates(["id"])
        )

    def associations(self, dataset_id: str, kind: str) -> DataFrame:
        return self.table("associations").where(
            (F.col("dataset_id") == dataset_id) & (F.col("kind") == kind)
        )
