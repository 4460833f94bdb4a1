"""Tables written in numbered parts, each part once."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hirelake.session import list_names, write_marker


class EpochTable:
    """A table written one micro-batch (epoch) at a time, each batch once.

    Every attempt at a batch writes its own folder and, once that is whole,
    adds an empty file with its name under ``_commits``. A replayed epoch that
    committed is skipped, and readers take one committed attempt per epoch, so
    files that a failed attempt left behind are never read."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _committed(self) -> dict[str, str]:
        """Folder of each committed epoch, by the epoch's name."""
        names = list_names(self.spark, f"{self.root}/_commits")
        return {n.split("-")[0]: f"{self.root}/epoch={n.replace('-', '/attempt=')}" for n in reversed(names)}

    def write(self, df: DataFrame, epoch: int, by: tuple[str, ...] = ()) -> None:
        name = f"{epoch:012d}"
        if name in self._committed():
            return
        attempt = f"a{uuid.uuid4().hex}"
        df.write.partitionBy(*by).parquet(f"{self.root}/epoch={name}/attempt={attempt}")
        write_marker(self.spark, f"{self.root}/_commits/{name}-{attempt}")

    def rows(self, schema: T.StructType) -> DataFrame:
        """All committed rows with their ``epoch``."""
        full = T.StructType([*schema.fields, T.StructField("epoch", T.LongType())])
        folders = list(self._committed().values())
        if not folders:
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).option("basePath", self.root).parquet(*folders).select(full.names)
