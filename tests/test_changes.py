"""Change, intake and stream jobs: what they write, and that running a batch again adds nothing."""

from __future__ import annotations

import os
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from dockflow import schemas
from dockflow.operators import erp as E
from dockflow.operators import reconcile as R
from dockflow.plans import changes as J
from dockflow.session import new_run_dir
from dockflow.sources.tables import Tables
from dockflow.streaming.latest_messages import AdviceSync, LatestMessageTable
from tests.helpers import assert_same_rows

AT = datetime(2026, 7, 15, 9)


def note(id_bl, number, status="0", deleted=False, kind="RECEPTION"):
    """A made-up note."""
    row = dict.fromkeys(schemas.NOTES.names)
    return row | {"id_bl": id_bl, "numero_bl": number, "statut_bl": status, "est_supprime": deleted,
                  "type_operation": kind, "date_reception": date(2026, 7, 1), "supprime_par": "x" if deleted else None}


@pytest.fixture(scope="module")
def notes(spark):
    rows = [note("a", "N1"), note("b", "N2", "1"), note("c", "N3", None), note("d", "N4", deleted=True)]
    return spark.createDataFrame([tuple(r.values()) for r in rows], schemas.NOTES)


def ids(spark, *names):
    return spark.createDataFrame([(n,) for n in names], "id_bl string")


def journal(spark, folder, name="audit_bl"):
    return spark.read.parquet(f"{folder}/{name}")


def test_patches_write_notes_audit_and_rejects(spark, notes):
    folder = new_run_dir(spark, "changes-test")
    patches = spark.createDataFrame([("a", "1", "N1", ["statut_bl"]), ("b", "1", "n3", ["numero_bl"]),
                                     ("d", "0", None, ["statut_bl"])],
                                    "id_bl string, statut_bl string, numero_bl string, set_fields array<string>")
    for _ in range(2):
        result = J.patch_notes(spark, notes, patches, "me", AT, "batch", journals=folder)
        assert result.table.columns == notes.columns and result.table.count() == 4
        assert [tuple(r) for r in result.rejected.collect()] == [("b", "number_taken")]
        changed = result.changed.select("id_bl", "statut_bl", "modifie_par", "modifie_le").collect()
        assert_same_rows(changed, [("a", "1", "me", AT), ("d", "0", "me", AT)])
        rows = journal(spark, folder).select("id_bl", "evenement", "champ", "valeur_avant", "valeur_apres").collect()
        assert_same_rows(rows, [("a", "MODIFICATION", "statut_bl", "0", "1")])


def test_deletion_and_restoration(spark, notes):
    folder = new_run_dir(spark, "changes-test")
    for _ in range(2):
        gone = J.delete_notes(spark, notes, ids(spark, "a", "a", "d", "unknown"), "me", AT, "one", journals=folder)
    assert gone.table.columns == notes.columns
    assert_same_rows(gone.table.select("id_bl", "est_supprime", "supprime_par", "supprime_le").collect(),
                     [("a", True, "me", AT), ("b", False, None, None), ("c", False, None, None), ("d", True, "me", AT)])
    for _ in range(2):
        back = J.restore_notes(spark, gone.table, ids(spark, "a"), "you", AT, "two", journals=folder)
    assert_same_rows(back.changed.select("id_bl", "est_supprime", "modifie_par", "supprime_par").collect(),
                     [("a", False, "you", "me")])
    assert_same_rows(journal(spark, folder).select("id_bl", "evenement").collect(),
                     [("a", "SUPPRESSION"), ("d", "SUPPRESSION"), ("a", "RESTAURATION")])


def test_only_failed_notes_are_resolved_and_announced_once(spark, notes):
    folder = new_run_dir(spark, "changes-test")
    for _ in range(2):
        result = J.resolve_nok(spark, notes, ids(spark, "a", "b", "c"), "me", AT, "batch", journals=folder)
        assert_same_rows(J.changed_count(result).collect(), [("a", "1", "me", AT, 1)])
        assert journal(spark, folder).count() == journal(spark, folder, "notifications").count() == 1
    assert result.table.where("statut_bl is null").count() == 1


def test_changes_write_only_the_months_that_they_touch(spark):
    rows = [note(f"{month}-{i}", f"N{month}{i}") | {"date_reception": date(2026, month, 1 + i) if month else None}
            for month in (0, 1, 2, 3) for i in range(3)]
    base = spark.createDataFrame([tuple(r.values()) for r in rows], schemas.NOTES)
    root = new_run_dir(spark, "changes-test")
    store = J.monthly_notes(spark, root, base)
    journals = new_run_dir(spark, "changes-test")

    def written() -> set[str]:
        return {os.path.join(at, name) for at, _, names in os.walk(f"{root.removeprefix('file:')}/rows")
                for name in names if name.endswith(".parquet")}

    J.delete_notes(spark, store, ids(spark, "2-0", "0-1"), "me", AT, "one", journals=journals)
    first = written()
    assert {path.split("month=")[1].split("/")[0] for path in first} == {"2026-02", "none"}
    move = spark.createDataFrame([(f"2-{i}", date(2026, 3, 9), ["date_reception"]) for i in range(3)],
                                 "id_bl string, date_reception date, set_fields array<string>")
    J.patch_notes(spark, store, move, "me", AT, "two", journals=journals)  # leaves no note in February
    assert first < written() and {path.split("month=")[1].split("/")[0] for path in written() - first} == {"2026-03"}
    again = J.monthly_notes(spark, root, base).current()
    assert again.columns == base.columns and again.count() == again.select("id_bl").distinct().count() == 12
    assert {r.id_bl for r in again.where("est_supprime").collect()} == {"2-0", "0-1"}
    assert again.where("date_reception = '2026-03-09'").count() == 3
    assert J.delete_notes(spark, store, ids(spark, "unknown"), "me", AT, "three", journals=journals).table.count() == 12


def test_intake_adds_new_rows_only(spark, notes):
    store = new_run_dir(spark, "changes-test")
    day = date(2026, 7, 15)
    drafts = spark.createDataFrame(
        [("D1", "N9", "p", "Q01", day, "RECEPTION", 1, "me"), ("D2", "n9", "p", "Q01", day, "RECEPTION", 1, "me"),
         ("D3", "N8", "p", None, day, "RECEPTION", 1, "me"), ("D4", "n1", "p", "Q01", day, "RECEPTION", 1, "me")],
        "draft_id string, numero_bl string, nom_fournisseur string, quai_reception string, date_reception date, "
        "type_operation string, page_count int, author string")
    uploads = drafts.select(F.concat(F.lit("P"), "draft_id").alias("id_photo"), F.col("draft_id").alias("id_bl"),
                            F.encode("numero_bl", "UTF-8").alias("contenu"), F.lit(0).alias("index_page"))
    pages, known = spark.createDataFrame([], schemas.PAGES), notes
    for _ in range(2):
        result = J.run_intake(spark, drafts, uploads, known, pages, None, day, AT, "batch", store=store)
        assert_same_rows(result.outcomes.collect(), [("D1", "created", None), ("D2", "rejected", "number_taken"),
                                                     ("D3", "rejected", "no_dock"), ("D4", "rejected", "number_taken")])
        assert [r.id_bl for r in journal(spark, store, "suivi_bl").collect()] == ["D1"]
        assert [r.id_photo for r in journal(spark, store, "pieces_jointes_bl").collect()] == ["PD1"]
        assert [r.valeur_apres for r in journal(spark, store).collect()] == ["N9"]
        known = notes.unionByName(journal(spark, store, "suivi_bl"))


def test_stopped_advice_stream_goes_on_where_it_stopped(spark, data_dir):
    tables = Tables(spark, f"{data_dir}/sf0.001")
    work = new_run_dir(spark, "changes-test")
    tables.siledimessage.coalesce(1).write.parquet(f"{work}/landing")

    class Stopped(AdviceSync):
        """Fails before the advices are merged."""

        def _advance(self, name, batch_id, changes):
            if name == "base_desadv":
                raise InterruptedError
            return super()._advance(name, batch_id, changes)

    def sync(kind, name):
        return kind(spark, f"{work}/{name}", {n: getattr(tables, n) for n in ("siledi_item_line", "purch_table",
                                                                              "sales_table")},
                    {n: getattr(tables, n) for n in ("base_tiers", "base_desadv", "suivi_bl")}, AT)

    def run(name, job):
        LatestMessageTable(spark, f"{work}/{name}_latest").run(f"{work}/landing", f"{work}/{name}_checkpoint",
                                                               on_changes=job.on_changes)

    with pytest.raises(Exception, match="InterruptedError"):
        run("stopped", sync(Stopped, "stopped"))
    run("stopped", sync(AdviceSync, "stopped"))
    run("whole", sync(AdviceSync, "whole"))
    for name in ("base_tiers", "base_desadv", "suivi_bl"):
        found = sync(AdviceSync, "stopped").current(name)
        assert_same_rows(found.collect(), sync(AdviceSync, "whole").current(name).collect(), name)
        assert found.exceptAll(getattr(tables, name)).take(1)


def test_a_small_batch_writes_only_what_it_changes(spark, data_dir):
    tables = Tables(spark, f"{data_dir}/sf0.001")
    work = new_run_dir(spark, "changes-test")
    messages = tables.siledimessage.where("messagetype = 'DespatchAdvice-Purchase' AND documentreference1 > ''")
    late = messages.where("messagestate = '2'").orderBy("recid").limit(1).withColumns(
        {"recid": F.lit(10 ** 9), "issuedatetime": F.lit(datetime(2026, 7, 15)), "messagestate": F.lit("3")})
    number = late.first().documentreference1
    lines = tables.siledi_item_line.unionByName(
        tables.siledi_item_line.where("purchordernum LIKE 'CO%'").limit(1).withColumn("documentref", F.lit(10 ** 9)))
    sync = AdviceSync(spark, f"{work}/state", {"siledi_item_line": lines, "purch_table": tables.purch_table,
                                               "sales_table": tables.sales_table},
                      {n: getattr(tables, n) for n in ("base_tiers", "base_desadv", "suivi_bl")}, AT)
    latest = LatestMessageTable(spark, f"{work}/latest")
    for landing in (messages, late):
        landing.coalesce(1).write.mode("append").parquet(f"{work}/landing")
        latest.run(f"{work}/landing", f"{work}/checkpoint", on_changes=sync.on_changes)
    assert [(r.numero_bl, r.recid, r.statut_edi) for r in latest.rows.of_batch(1).collect()] == [
        (number, 10 ** 9, "EDI NOK")]
    assert {r.numero_bl for r in sync.tables["base_desadv"].of_batch(1).collect()} <= {number}
    assert sync.tables["base_tiers"].of_batch(1).isEmpty() and sync.tables["suivi_bl"].of_batch(1).count() <= 1
    assert latest.current().where(F.col("numero_bl") == number).first().statut_edi == "EDI NOK"

    whole = messages.unionByName(late)
    advices = R.merge_advices(tables.base_desadv, E.erp_advices(whole, lines, tables.purch_table)).drop("action")
    assert_same_rows(sync.current("base_desadv").collect(), advices.collect(), "advices")
    notes = R.mark_reconciled(tables.suivi_bl, advices, AT).drop("newly_flagged")
    assert_same_rows(sync.current("suivi_bl").collect(), notes.collect(), "notes")
