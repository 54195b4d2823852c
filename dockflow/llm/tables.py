"""Reading corpus tables and writing intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.session import materialize, new_run_dir


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Workspace:
    """A fresh folder of one run under the shared work folder.

    ``keep`` writes a DataFrame there and reads it back: what follows is
    computed from the files, also after the loss of an executor, and never
    runs the steps before again.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.folder = new_run_dir(spark, job)
        self._written = 0

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        self._written += 1
        return materialize(df, f"{self.folder}/{self._written:03d}_{name}")


def broadcast_if_small(df: DataFrame, most: int = 2_000_000, weight: str = "1") -> DataFrame:
    """Marks a written table for a broadcast join if its rows weigh at most ``most`` narrow values together.

    Larger ones are left to a shuffled join, with the same result.
    """
    return F.broadcast(df) if (df.agg(F.sum(F.expr(weight))).first()[0] or 0) <= most else df
