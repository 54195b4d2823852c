"""Tables kept as the rows that each micro-batch changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow.sources.tables import is_written, read_or_empty


class ChangedRows:
    """The new states of a table's rows, in a Parquet folder partitioned by micro-batch.

    A batch that runs again leaves what it has written.  ``base`` is the table
    before the first batch; its rows are never written again.  When the changes
    have outgrown it, write ``current`` and start a new folder on that.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: list[str],
                 base: DataFrame | None = None):
        self.spark, self.path, self.schema, self.keys, self.base = spark, path, schema, keys, base

    def has(self, batch_id: int) -> bool:
        return is_written(self.spark, f"{self.path}/batch={batch_id}")

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch's changes: one row per key."""
        if not self.has(batch_id):
            rows.select(*self.schema.names).write.mode("append").parquet(f"{self.path}/batch={batch_id}")

    def of_batch(self, batch_id: int) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/batch={batch_id}")

    def current(self) -> DataFrame:
        """The table as it is now."""
        written = read_or_empty(self.spark, self.path, T.StructType([*self.schema, T.StructField("batch", T.LongType())]))
        latest = (written.groupBy(*self.keys).agg(F.max_by(F.struct(*self.schema.names), "batch").alias("row"))
                  .select("row.*"))
        if self.base is None:
            return latest
        changed = latest.select(*(F.col(key).alias(f"_{key}") for key in self.keys))
        same = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in self.keys]
        return self.base.select(*self.schema.names).join(changed, same, "left_anti").unionByName(latest)
