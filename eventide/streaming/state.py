"""Small tables that a streaming job carries from one micro-batch to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class CarriedTable:
    """A table that each micro-batch reads as the one before left it, and replaces.

    Batches write to two folders in turn.  A batch that fails is repeated from
    the other folder, which nothing has touched, and however long a job runs
    there are never more than two versions.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark = spark
        self.folder = folder
        self.schema = schema

    def _path(self, part: str, batch: int) -> str:
        return f"{self.folder}/{part}-{batch % 2}"

    def _written_by(self, slot: int) -> int:
        return self.spark.read.schema("batch BIGINT").parquet(self._path("batch", slot)).first()["batch"]

    def before(self, batch: int) -> DataFrame:
        """The table after the batch before ``batch``; empty for the first one."""
        if batch == 0:
            return self.spark.createDataFrame([], self.schema)
        found = self._written_by(batch - 1)
        if found != batch - 1:
            raise RuntimeError(f"{self.folder} holds the state after batch {found}, not after batch {batch - 1}")
        return self.spark.read.schema(self.schema).parquet(self._path("table", batch - 1))

    def keep(self, table: DataFrame, batch: int) -> None:
        """Leave ``table`` to the batch after ``batch``."""
        table.write.mode("overwrite").parquet(self._path("table", batch))
        self.spark.range(batch, batch + 1).toDF("batch").coalesce(1).write.mode("overwrite").parquet(self._path("batch", batch))
