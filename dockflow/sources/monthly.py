"""Large tables laid out by month, of which a change writes only the months that it touches."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow.sources.tables import read_or_empty

_MONTHS = "month string, version string, number long"


class MonthlyTable:
    """``base`` with changes under ``root``; rows have unique ``keys`` and belong to the month of column ``day``.

    A change writes its months anew, as ``rows/version=…/month=…``, and then
    names them in ``months``: until that last step nobody sees it.  Older
    versions and other months stay as they are.  One job writes at a time.
    Without ``day`` the table is one part, as suits a small master table.
    """

    def __init__(self, spark: SparkSession, root: str, base: DataFrame, keys: list[str], day: str | None):
        self.spark, self.root, self.base, self.keys, self.day = spark, root.rstrip("/"), base, keys, day
        self._stored = T.StructType([*base.schema, T.StructField("month", T.StringType()),
                                     T.StructField("version", T.StringType())])

    def _month(self) -> Column:
        return F.coalesce(F.date_format(self.day, "yyyy-MM"), F.lit("none")) if self.day else F.lit("all")

    def months(self) -> dict[str, tuple[int, str]]:
        """Number and version of the last change of each month that was written; one entry per calendar month."""
        written = read_or_empty(self.spark, f"{self.root}/months", _MONTHS)
        last = written.groupBy("month").agg(F.max(F.struct("number", "version")).alias("last"))
        return {row.month: (row.last.number, row.last.version) for row in last.collect()}

    def current(self) -> DataFrame:
        """The table as it is now."""
        return self._with(self.months())

    def _with(self, months: dict[str, tuple[int, str]]) -> DataFrame:
        if not months:
            return self.base
        parts = [f"{month}/{version}" for month, (_, version) in months.items()]
        written = self.spark.read.schema(self._stored).parquet(f"{self.root}/rows").where(
            F.concat_ws("/", "month", "version").isin(parts)).select(*self.base.columns)
        return self.base.where(~self._month().isin(list(months))).unionByName(written)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Put in new states of some rows, or new rows, and return the table as it is then.

        ``rows`` is read several times and should be a written table.
        """
        version, before = uuid.uuid4().hex, self.months()
        now, rows = self._with(before), rows.select(*self.base.columns)
        moved = now.join(rows.select(*self.keys), self.keys, "left_semi")
        months = sorted(row.month for row in
                        rows.union(moved).select(self._month().alias("month")).distinct().collect())
        if not months:
            return now
        others = now.where(self._month().isin(months)).join(rows.select(*self.keys), self.keys, "left_anti")
        (others.select(*rows.columns).union(rows).withColumn("month", self._month()).hint("rebalance", "month")
         .write.partitionBy("month").parquet(f"{self.root}/rows/version={version}"))
        number = max((n for n, _ in before.values()), default=0) + 1
        self.spark.createDataFrame([(month, version, number) for month in months], _MONTHS).coalesce(1).write.mode(
            "append").parquet(f"{self.root}/months")
        return self._with(before | {month: (number, version) for month in months})
