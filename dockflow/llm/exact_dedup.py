"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest.  A new batch is reduced
to one row per digest, matched with the index by a sort-merge anti-join that
leaves the index where it lies, and its new digests are appended.  A text met
in an earlier batch keeps that batch's document; within a batch the largest
id stays.

Defined results: a null text counts as empty; rows that repeat an id and its
text are copies that name themselves as kept, and ``drop_copies`` returns
them once; null ids are kept only if no copy has an id; an empty batch adds
nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.tables import Workspace


def digest(text: str) -> Column:
    """SHA-256 of the whole text in UTF-8, in lower-case hex."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


class DigestIndex:
    """The digests seen so far, in catalog table ``table``."""

    def __init__(self, spark: SparkSession, table: str, buckets: int = 16):
        self.spark, self.table, self.buckets = spark, table, buckets

    def add(self, docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
        """Add a batch; per row its digest, the id that stays, the batch's copies of it and whether this row stays."""
        work = Workspace(self.spark, "exact_dedup")
        rows = work.keep(docs.select(F.col(id).alias("doc_id"), digest(text).alias("text_sha256")), "digests")
        groups = (rows.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
                  .repartition(self.buckets, "text_sha256"))
        groups = work.keep(groups, "groups")
        new = groups.drop("group_size")
        if self.spark.catalog.tableExists(self.table):
            new = new.join(self.spark.table(self.table).hint("merge"), "text_sha256", "left_anti")
        (new.repartition(self.buckets, "text_sha256").write.bucketBy(self.buckets, "text_sha256").sortBy("text_sha256")
         .mode("append").format("parquet").saveAsTable(self.table))
        known = work.keep(groups.drop("keep_id").join(self.spark.table(self.table).hint("merge"), "text_sha256"),
                          "known")
        return (rows.join(known, "text_sha256")
                .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id"))))


def group_copies(spark: SparkSession, docs: DataFrame, **columns: str) -> DataFrame:
    """Group the equal texts of one table, by way of a new index."""
    return DigestIndex(spark, f"text_digests_{uuid.uuid4().hex}").add(docs, **columns)


def drop_copies(spark: SparkSession, docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without copies, with all their columns."""
    stay = (group_copies(spark, docs, id=id, text=text).where("kept").groupBy("doc_id", "text_sha256")
            .agg(F.count("*").alias("times")).select(F.col("doc_id").alias("stay_id"),
                                                     F.col("text_sha256").alias("stay_sha256"), "times"))
    stay = Workspace(spark, "exact_dedup").keep(stay, "stay")
    found = docs.join(stay.drop("times"),
                      docs[id].eqNullSafe(stay["stay_id"]) & (digest(text) == stay["stay_sha256"]), "left_semi")
    return found.dropDuplicates([id, text]) if stay.where("times > 1").take(1) else found
