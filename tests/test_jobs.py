"""Properties of the whole jobs: re-runs, restarts, late data, failed channels."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import functions as F

from dockflow import schemas
from dockflow.operators import changes as CH
from dockflow.operators import erp as E
from dockflow.operators import listings as L
from dockflow.plans import changes as J
from dockflow.plans import erp_sync
from dockflow.session import new_run_dir
from dockflow.sources.tables import Tables
from dockflow.streaming.latest_messages import LatestMessageTable
from dockflow.streaming.outbox import Channel, outbox_run, read_receipts
from tests.helpers import assert_same_rows


def test_second_sync_changes_nothing(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    erp = erp_sync.read_erp(spark, folder)
    t = Tables(spark, folder)
    first = erp_sync.run_sync(spark, erp, t.base_tiers, t.base_desadv, t.suivi_bl, erp_sync.SYNC_RUN_TIME,
                              new_run_dir(spark, "sync-test"))
    done = first.report.collect()[0]
    assert done.new_suppliers + done.new_customers == first.parties.count() - t.base_tiers.count() > 0
    assert done.advices_inserted == first.advices.count() - t.base_desadv.count() > 0
    assert done.notes_flagged == (first.notes.where("desadv_rapproche").count()
                                  - t.suivi_bl.where("desadv_rapproche").count()) > 0
    second = erp_sync.run_sync(spark, erp, first.parties, first.advices, first.notes, datetime(2026, 7, 16, 5, 30),
                               new_run_dir(spark, "sync-test"))
    report = second.report.collect()[0]
    assert report.new_suppliers == 0 and report.new_customers == 0 and report.advices_inserted == 0
    assert report.notes_flagged == 0
    assert_same_rows(second.advices.collect(), first.advices.collect(), "advices")
    assert_same_rows(second.notes.collect(), first.notes.collect(), "notes")


def test_stream_in_any_order_equals_batch(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    messages = Tables(spark, folder).siledimessage
    work = new_run_dir(spark, "stream-test")
    landing = f"{work}/landing"
    # Three files, split so that versions of one reference arrive out of time order.
    for i in (2, 0, 1):
        messages.where((F.col("recid") % 3) == i).coalesce(1).write.parquet(f"{landing}/part={i}")
    table = LatestMessageTable(spark, f"{work}/latest")
    table.run(f"{landing}/*", f"{work}/checkpoint", base_path=landing, max_files_per_trigger=1)
    snapshots = len(os.listdir(f"{work}/latest"))
    table.run(f"{landing}/*", f"{work}/checkpoint", base_path=landing, max_files_per_trigger=1)
    assert len(os.listdir(f"{work}/latest")) == snapshots
    expected = E.latest_edi_message(messages)
    assert_same_rows(table.current().select(*expected.columns).collect(), expected.collect(), "latest")


def test_outbox_sends_everything_and_retries_only_what_failed(spark):
    # Made-up outbox rows for the test.
    rows = [(i, "EDI_NOK_OK", f"BL-{i}", f"message {i}", datetime(2026, 7, 1, 8), "someone", False)
            for i in range(1, 251)]
    notifications = spark.createDataFrame(rows, schemas.NOTIFICATIONS)
    journal = f"{new_run_dir(spark, 'outbox-test')}/receipts"
    channels = [Channel("chat", "card"), Channel("webhook", "flat")]

    def flaky(channel, body, key):
        if channel == "webhook" and '"BL-2"' in body:
            raise TimeoutError
        return 500 if channel == "webhook" and '"BL-3"' in body else 200

    outcome = outbox_run(notifications, channels, flaky, journal).collect()
    assert {r.notification_id for r in outcome if not r.sent} == {2, 3} and len(outcome) == 250

    for run in range(2):
        outcome = outbox_run(notifications, channels, lambda *call: 200, journal)
        assert outcome.where("sent").count() == 250
        assert read_receipts(spark, journal).count() == 502


def test_numbered_rows_keep_their_places_with_further_columns(spark):
    rows = spark.range(0, 1_000_000, numPartitions=7).select((F.col("id") * 7919 % 1_000_000).alias("k"),
                                                             F.sha2(F.col("id").cast("string"), 256).alias("other"))
    found = L.numbered(rows, [F.col("k").desc()])
    assert found.where("position != 1000000 - k").count() == 0 and found.count() == 1_000_000


def test_apply_diff_leaves_other_rows_alone(spark):
    table = spark.createDataFrame([(" m1 ", "p1"), ("m2", "nan"), ("m3", "p3")], "code string, party string")
    diff = spark.createDataFrame([("delete", "m3", "p3"), ("insert", "m4", "")], "change string, code string, party string")
    rows = {(r.code, r.party) for r in CH.apply_diff(table, diff, ["code"]).collect()}
    assert rows == {(" m1 ", "p1"), ("m2", "nan"), ("m4", None)}


def test_two_patches_cannot_take_one_number(spark):
    notes = spark.createDataFrame([("a", "N1"), ("b", "N2"), ("c", "N3")], "id_bl string, numero_bl string")
    patches = spark.createDataFrame([("a", "n9", ["numero_bl"]), ("b", "N9", ["numero_bl"]), ("c", "n1", ["numero_bl"])],
                                    "id_bl string, numero_bl string, set_fields array<string>")
    assert {r.id_bl for r in CH.patch_clashes(notes, patches).collect()} == {"b", "c"}


def test_a_journal_is_not_shuffled_to_find_known_keys(spark, monkeypatch):
    path = f"{new_run_dir(spark, 'journal-test')}/events"
    events = spark.range(1000).selectExpr("cast(id as string) as event_key", "id")
    assert J.append_journal(spark, path, events).count() == 1000
    known, batch = spark.read.parquet(path), events.where("id > 990").union(events.selectExpr("'new'", "id").limit(1))
    plan = J.known_keys(known, batch, "event_key")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    monkeypatch.setattr(J, "MOST_SENT_KEYS", 5)  # too many keys to send
    assert [row.event_key for row in J.append_journal(spark, path, batch).collect()] == ["new"]
    assert J.append_journal(spark, path, batch).count() == 0 and spark.read.parquet(path).count() == 1001
