"""Page files and outbox rows that arrive in folders.  All files and rows are made up for the tests."""

from __future__ import annotations

import os
import tempfile
import time
from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F

from dockflow import schemas
from dockflow.plans import changes as J
from dockflow.session import new_run_dir
from dockflow.sources.tables import Tables
from dockflow.streaming.outbox import Channel, OutboxStream


def _scan(folder: str, name: str, contents: bytes, at: int) -> None:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as file:
        file.write(contents)
    os.utime(path, (at, at))


class Sender:
    """Accepts what its folder has no refusal for, and notes each call in a file, as calls are made elsewhere."""

    def __init__(self):
        self.folder = tempfile.mkdtemp(prefix="outbox-")

    def __call__(self, channel: str, body: str, key: str) -> int:
        with open(f"{self.folder}/calls-{os.getpid()}", "a") as file:
            file.write(f"{channel}\n")
        return 503 if os.path.exists(f"{self.folder}/refuse-{channel}") else 200

    def refuse(self, channel: str) -> None:
        open(f"{self.folder}/refuse-{channel}", "w").close()

    def accept(self, channel: str) -> None:
        os.remove(f"{self.folder}/refuse-{channel}")

    def calls(self) -> Counter:
        return Counter(line.strip() for name in os.listdir(self.folder) if name.startswith("calls")
                       for line in open(f"{self.folder}/{name}"))


def _land(spark, folder: str, *ids: int) -> None:
    rows = [(i, "TEST", f"BL-{i}", "text", datetime(2026, 7, 1), "u", i < 0) for i in ids]
    spark.createDataFrame(rows, schemas.NOTIFICATIONS).coalesce(1).write.mode("append").parquet(folder)


def test_outbox_stream_sends_once_and_retries_without_new_rows(spark):
    work, sender = new_run_dir(spark, "outbox-test"), Sender()
    channels = [Channel("chat"), Channel("hook", "flat")]

    def run() -> Counter:
        time.sleep(1.1)  # the clock has to move on
        OutboxStream(spark, f"{work}/state", channels, sender).start(f"{work}/landing").awaitTermination()
        return sender.calls()

    _land(spark, f"{work}/landing", 1, 2, -3)
    sender.refuse("hook")
    assert run() == {"chat": 2, "hook": 2}
    assert run() == {"chat": 2, "hook": 4}  # nothing new has landed
    sender.accept("hook")
    _land(spark, f"{work}/landing", 4)
    assert run() == {"chat": 3, "hook": 7}
    assert run() == {"chat": 3, "hook": 7}


def test_a_batch_that_runs_again_sends_nothing(spark):
    work, sender = new_run_dir(spark, "outbox-test"), Sender()
    stream = OutboxStream(spark, f"{work}/state", [Channel("chat")], sender)
    _land(spark, f"{work}/landing", 1, 2)
    rows = spark.read.parquet(f"{work}/landing")
    for _ in range(2):
        stream._handle(rows, 0)
    assert sender.calls() == {"chat": 2} and stream.receipts().count() == 2


def test_notes_moved_to_ok_reach_the_channels(spark, data_dir):
    notes = Tables(spark, f"{data_dir}/sf0.001").suivi_bl
    selected = notes.where("statut_bl = '0'").select("id_bl")
    work, sender = new_run_dir(spark, "outbox-test"), Sender()
    for _ in range(2):  # the second run is a repeat of the first
        J.resolve_nok(spark, notes, selected, "u", datetime(2026, 7, 15, 9), "b1", f"{work}/journals")
    OutboxStream(spark, f"{work}/state", [Channel("chat")], sender).start(
        f"{work}/journals/notifications").awaitTermination()
    assert sender.calls() == {"chat": selected.count()}
