"""The notification outbox: send pending notifications to every configured channel.

A run takes all unsent notifications, builds their two JSON bodies, and calls a
caller-supplied sender once per (notification, channel) that has no successful
receipt yet.  The calls are spread over the executors; each receipt carries an
idempotency key so a channel can drop a repeat.  Receipts are appended to one
journal, which the next run reads.  A notification is marked sent only when every channel has
answered 2xx; a failure affects that row and channel alone, and the next run
retries only what failed.  Delivery is at least once.

``outbox_run`` is that run as a batch job over a whole outbox table.
:class:`OutboxStream` sends rows as they arrive: each micro-batch takes the new
rows and those that the one before left open, so its work doesn't grow with the
outbox.  A clock beside the rows starts batches when nothing new arrives, so a
channel that failed is tried again all the same.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dockflow import schemas
from dockflow.operators import changes as CH
from dockflow.operators import notify as N
from dockflow.session import ensure_utc, new_run_dir
from dockflow.sources.tables import is_written, read_or_empty

# A sender gets (channel, body, idempotency key) and returns an HTTP-like status code.
Sender = Callable[[str, str, str], int]

RECEIPT_SCHEMA = "notification_id bigint, channel string, idempotency_key string, status int, ok boolean"
#: Rows that some channel hasn't accepted yet, with those that have.
_OPEN = T.StructType([*schemas.NOTIFICATIONS, T.StructField("accepted", T.ArrayType(T.StringType()))])


def dry_run_sender(channel: str, body: str, key: str) -> int:
    """A validation channel: accepts a well-formed JSON body (200), refuses anything else (400)."""
    try:
        json.loads(body)
    except (TypeError, ValueError):
        return 400
    return 200


@dataclass(frozen=True)
class Channel:
    """A configured channel and which body it receives ('card' or 'flat')."""

    name: str
    body: str = "card"


def _status(sender: Sender, channel: str, body: str, key: str) -> int:
    """The sender's answer; a call that raises has failed (status 0) and doesn't stop the others."""
    try:
        return int(sender(channel, body, key))
    except Exception:
        return 0


def _send_partitions(sender: Sender) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for calls in batches:
            status = pd.Series([_status(sender, *call) for call in zip(calls.channel, calls.body, calls.idempotency_key)],
                               dtype="int32", index=calls.index)
            yield calls.drop(columns="body").assign(status=status, ok=status.between(200, 299))
    return run


def read_receipts(spark: SparkSession, journal: str) -> DataFrame:
    """All receipts so far; none before the first run."""
    return read_or_empty(spark, journal, RECEIPT_SCHEMA)


def _send(pending: DataFrame, accepted: DataFrame, channels: list[Channel], sender: Sender) -> DataFrame:
    """Call the sender for each pending notification and channel that isn't among the accepted ones; the receipts."""
    targets = F.array(*(F.struct(F.lit(c.name).alias("channel"), F.lit(c.body).alias("kind")) for c in channels))
    calls = N.notification_payloads(pending).select(F.col("id").alias("notification_id"), "card", "flat",
                                                    F.inline(targets)).select(
        "notification_id", "channel", CH.event_key(F.col("notification_id"), F.col("channel")).alias("idempotency_key"),
        F.when(F.col("kind") == "flat", F.col("flat")).otherwise(F.col("card")).alias("body"))
    calls = calls.join(accepted, ["notification_id", "channel"], "left_anti").repartition("notification_id")
    return calls.mapInPandas(_send_partitions(sender), RECEIPT_SCHEMA)


def outbox_run(notifications: DataFrame, channels: list[Channel], sender: Sender, journal: str) -> DataFrame:
    """Send what is pending and append the receipts to ``journal``; returns the outcome per pending notification."""
    if not channels:
        raise ValueError("configure at least one channel")
    spark, names = notifications.sparkSession, [c.name for c in channels]
    accepted = read_receipts(spark, journal).where(F.col("ok") & F.col("channel").isin(names)).select(
        "notification_id", "channel")
    pending = notifications.where(~F.col("envoyee"))
    _send(pending, accepted, channels, sender).write.mode("append").parquet(journal)
    accepted = (read_receipts(spark, journal).where(F.col("ok") & F.col("channel").isin(names))
                .groupBy("notification_id").agg(F.countDistinct("channel").cast("int").alias("channels_ok")))
    return (pending.select(F.col("id").alias("notification_id")).join(accepted, "notification_id", "left")
            .select("notification_id", F.coalesce("channels_ok", F.lit(0)).alias("channels_ok"))
            .withColumn("sent", F.col("channels_ok") == len(channels)))


def mark_sent(notifications: DataFrame, outcome: DataFrame) -> DataFrame:
    """The outbox table with ``envoyee`` set on the rows every channel accepted."""
    sent = outcome.where("sent").select(F.col("notification_id").alias("id"), F.lit(True).alias("_sent"))
    return notifications.join(sent, "id", "left").withColumn(
        "envoyee", F.col("envoyee") | F.coalesce("_sent", F.lit(False))).drop("_sent")


class OutboxStream:
    """Sends outbox rows that land as Parquet files, once to each channel that accepts them.

    ``root`` keeps the receipts and the open rows of every micro-batch, and the
    stream's checkpoint.  A batch that runs again after a stop finds its
    receipts and sends nothing; only calls whose receipts were not written yet
    are repeated, under the same idempotency key.
    """

    def __init__(self, spark: SparkSession, root: str, channels: list[Channel], sender: Sender):
        if not channels:
            raise ValueError("configure at least one channel")
        self.spark, self.root, self.channels, self.sender = spark, root.rstrip("/"), channels, sender

    def _open_after(self, batch_id: int) -> DataFrame:
        return read_or_empty(self.spark, f"{self.root}/open/{batch_id}", _OPEN)

    def receipts(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.root}/receipts", f"{RECEIPT_SCHEMA}, batch long")

    def _handle(self, rows: DataFrame, batch_id: int) -> None:
        new = rows.where("id IS NOT NULL AND NOT envoyee").withColumn("accepted", F.array().cast("array<string>"))
        due = new.unionByName(self._open_after(batch_id - 1)).dropDuplicates(["id"])
        receipts = f"{self.root}/receipts/batch={batch_id}"
        if not is_written(self.spark, receipts):
            accepted = due.select(F.col("id").alias("notification_id"), F.explode("accepted").alias("channel"))
            _send(due, accepted, self.channels, self.sender).write.mode("append").parquet(receipts)
        now = (self.spark.read.schema(RECEIPT_SCHEMA).parquet(receipts).where("ok")
               .groupBy(F.col("notification_id").alias("id")).agg(F.collect_set("channel").alias("_now")))
        names = F.array(*(F.lit(c.name) for c in self.channels))
        left = (due.join(now, "id", "left")
                .withColumn("accepted", F.array_union("accepted", F.coalesce("_now", F.array().cast("array<string>"))))
                .where(F.size(F.array_except(names, F.col("accepted"))) > 0).drop("_now"))
        if not is_written(self.spark, f"{self.root}/open/{batch_id}"):
            left.write.mode("append").parquet(f"{self.root}/open/{batch_id}")

    def start(self, landing: str, retry_every: str | None = None, base_path: str | None = None) -> StreamingQuery:
        """Send what lands at ``landing``; with ``retry_every`` on and on, else what is due now."""
        reader = self.spark.readStream.schema(schemas.NOTIFICATIONS)
        if base_path:
            reader = reader.option("basePath", base_path)
        clock = self.spark.readStream.format("rate").load().where("value < 0").select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schemas.NOTIFICATIONS))
        trigger = {"processingTime": retry_every} if retry_every else {"availableNow": True}
        return (reader.parquet(landing).select(*schemas.NOTIFICATIONS.names).union(clock).writeStream
                .foreachBatch(self._handle).option("checkpointLocation", f"{self.root}/checkpoint")
                .trigger(**trigger).start())


def stream_outbox(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream a folder's notifications through two validation channels, and restart the stream once.

    Returns for every notification that was due how many channels accepted it and whether it counts as sent.
    """
    ensure_utc(spark)
    stream = OutboxStream(spark, new_run_dir(spark, "stream_outbox"), [Channel("chat", "card"), Channel("webhook", "flat")],
                          dry_run_sender)
    for _ in range(2):
        stream.start(f"{sf_dir.rstrip('/')}/notifications*.parquet", base_path=sf_dir).awaitTermination()
    return (stream.receipts().groupBy("notification_id")
            .agg(F.count_distinct(F.when(F.col("ok"), F.col("channel"))).cast("int").alias("channels_ok"))
            .withColumn("sent", F.col("channels_ok") == len(stream.channels)))
