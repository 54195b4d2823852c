"""Audited changes to notes and master tables.

Parquet tables cannot be updated in place, so every change is a pure function
from (table, batch, actor, time) to the new table plus its side tables
(audit rows, rejects, notifications).  Jobs write the new table to a new
location; nothing is ever written over its own input.

Batches are joined to the table by key (left joins on ``id_bl``), so a batch
of any size is applied in one distributed pass.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.functions import columns as C

# Note fields a patch may change.
PATCHABLE = ["numero_bl", "date_reception", "plage_horaire", "nom_fournisseur", "quai_reception", "statut_bl",
             "comment_bl"]

MODIFICATION, DELETION, RESTORATION, CREATION = "MODIFICATION", "SUPPRESSION", "RESTAURATION", "CREATION"
NOK_TO_OK = "EDI_NOK_OK"


def ts_lit(at: datetime) -> Column:
    return F.lit(at).cast("timestamp")


def event_key(*parts: Column) -> Column:
    """Stable key of a journal event, so that replaying a batch can be detected."""
    return F.sha2(F.to_json(F.array(*[p.cast("string") for p in parts])), 256)


def audit_row(batch_id: str, id_col: Column, event: str, field: Column, before: Column, after: Column, actor: str,
              at: datetime) -> list[Column]:
    return [event_key(F.lit(batch_id), id_col, F.lit(event), field).alias("event_key"), id_col.alias("id_bl"),
            F.lit(event).alias("evenement"), field.cast("string").alias("champ"),
            before.cast("string").alias("valeur_avant"), after.cast("string").alias("valeur_apres"),
            F.lit(actor).alias("modifie_par"), ts_lit(at).alias("modifie_le")]


# ---------------------------------------------------------------------------
# Cells and snapshots
# ---------------------------------------------------------------------------

def normalize_cells(df: DataFrame, cols: list[str], keep: list[str] | None = None) -> DataFrame:
    """Cells as stripped text, with NULL and null-like words as ''."""
    return df.select(*(keep or []), *[C.normalize_cell(F.col(c)).alias(c) for c in cols])


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).count().where(F.col("count") > 1).drop("count")


def snapshot_diff(old: DataFrame, new: DataFrame, keys: list[str], values: list[str] | None = None) -> DataFrame:
    """Keyed difference of two snapshots after cell normalisation.

    Rows with an empty key part are ignored.  A key present twice in the new
    snapshot raises (checked with one small aggregation) and so yields no
    output.  A changed row is both a 'delete' and an 'insert'.
    """
    cols = keys + (values or [])
    o = normalize_cells(old, cols)
    n = normalize_cells(new, cols)
    non_empty = F.lit(True)
    for k in keys:
        non_empty = non_empty & (F.col(k) != "")
    o, n = o.where(non_empty).distinct(), n.where(non_empty)
    if duplicate_keys(n, keys).limit(1).count() > 0:
        raise ValueError(f"the new snapshot holds a key twice: {keys}")
    n = n.distinct()
    deletes = o.join(n, cols, "left_anti").select(F.lit("delete").alias("change"), *cols)
    inserts = n.join(o, cols, "left_anti").select(F.lit("insert").alias("change"), *cols)
    return deletes.unionByName(inserts)


def apply_diff(table: DataFrame, diff: DataFrame, keys: list[str], fixed: dict[str, object] | None = None
               ) -> DataFrame:
    """Apply a snapshot difference: deleted rows go, inserted rows come in with '' stored as NULL.

    Rows outside the loaded snapshot are untouched; ``fixed`` columns take the
    given values on inserted rows.  Callers validate before writing.
    """
    cols = [c for c in diff.columns if c != "change"]
    normal = normalize_cells(table.select(F.struct("*").alias("_row"), *cols), cols, keep=["_row"])
    deleted = diff.where(F.col("change") == "delete").select(*cols)
    kept = normal.join(deleted, cols, "left_anti").select("_row.*")
    inserted = diff.where(F.col("change") == "insert").select(
        *[F.when(F.col(c) == "", F.lit(None).cast("string")).otherwise(F.col(c)).alias(c) for c in cols])
    for c, v in (fixed or {}).items():
        inserted = inserted.withColumn(c, F.lit(v))
    return kept.unionByName(inserted, allowMissingColumns=True)


def with_diff_counts(table: DataFrame, diff: DataFrame) -> DataFrame:
    """The table with the number of ``deletes`` and ``inserts`` of the difference on every row."""
    counts = diff.agg(C.count_if(F.col("change") == "delete").alias("deletes"),
                      C.count_if(F.col("change") == "insert").alias("inserts")).withColumn("_one", F.lit(1))
    return table.withColumn("_one", F.lit(1)).join(F.broadcast(counts), "_one").drop("_one")


# ---------------------------------------------------------------------------
# Note patches
# ---------------------------------------------------------------------------

def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def patch_clashes(notes: DataFrame, patches: DataFrame) -> DataFrame:
    """Patches whose new number another note has or gets in the same batch, ignoring case; reason 'number_taken'.

    A number that its note gives up in this batch still counts as taken, so
    that rejecting one patch never makes another one wrong.  Of several notes
    that ask for one free number, the smallest id gets it.
    """
    asked = patches.join(notes.select("id_bl"), "id_bl", "left_semi").where(
        F.array_contains("set_fields", "numero_bl")).select("id_bl", F.upper("numero_bl").alias("_key"))
    taken = notes.select(F.upper("numero_bl").alias("_key"), F.col("id_bl").alias("_owner"))
    first = asked.groupBy("_key").agg(F.min("id_bl").alias("_first"))
    clash = asked.join(first, "_key").join(taken, "_key", "left").where(
        F.when(F.col("_owner").isNull(), F.col("_first") != F.col("id_bl")).otherwise(F.col("_owner") != F.col("id_bl")))
    return clash.select("id_bl").distinct().withColumn("reason", F.lit("number_taken"))


def update_notes(notes: DataFrame, patches: DataFrame, actor: str, at: datetime) -> tuple[DataFrame, DataFrame]:
    """Apply field patches; returns (new notes, rejected patches).

    ``patches`` has ``id_bl``, one column per patchable field and
    ``set_fields`` (array of the fields the patch sets), so "set to NULL"
    differs from "leave".  A patched note is stamped with the modifier even
    when no value differs; a patch renaming a note to a number another note
    uses, ignoring case, is rejected.
    """
    for f in PATCHABLE:
        if f not in patches.columns:
            patches = patches.withColumn(f, F.lit(None).cast(notes.schema[f].dataType))
    rejected = patch_clashes(notes, patches)
    accepted = patches.join(rejected.select("id_bl"), "id_bl", "left_anti")
    p = accepted.select("id_bl", F.col("set_fields").alias("_set"), *[F.col(f).alias(f"_new_{f}") for f in PATCHABLE],
                        F.lit(True).alias("_patched"))
    joined = notes.join(p, "id_bl", "left")
    patched = F.coalesce(F.col("_patched"), F.lit(False))
    cols = []
    for c in notes.columns:
        if c in PATCHABLE:
            cols.append(F.when(patched & F.array_contains("_set", c), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        elif c == "modifie_par":
            cols.append(F.when(patched, F.lit(actor)).otherwise(F.col(c)).alias(c))
        elif c == "modifie_le":
            cols.append(F.when(patched, ts_lit(at)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols), rejected


def audit_changes(notes: DataFrame, patches: DataFrame, actor: str, at: datetime, batch_id: str) -> DataFrame:
    """One MODIFICATION row per patched field whose text changes (NULL reads as '')."""
    fields = [f for f in PATCHABLE if f in patches.columns]
    p = patches.select("id_bl", F.col("set_fields").alias("_set"), *[F.col(f).alias(f"_new_{f}") for f in fields])
    old = notes.select("id_bl", *fields)
    joined = old.join(p, "id_bl", "inner")
    entries = F.array(*[F.struct(F.lit(f).alias("champ"), F.col(f).cast("string").alias("before"),
                                 F.col(f"_new_{f}").cast("string").alias("after"),
                                 (F.array_contains("_set", f) & (_text(F.col(f)) != _text(F.col(f"_new_{f}"))))
                                 .alias("changed")) for f in fields])
    exploded = joined.select("id_bl", F.explode(F.filter(entries, lambda e: e["changed"])).alias("e"))
    return exploded.select(*audit_row(batch_id, F.col("id_bl"), MODIFICATION, F.col("e.champ"), F.col("e.before"),
                                      F.col("e.after"), actor, at))


def _set_in_batch(notes: DataFrame, ids: DataFrame, new: dict[str, Column], only: Column | None = None) -> DataFrame:
    """All notes; those of the batch for which ``only`` holds take the values of ``new``."""
    joined = notes.join(_batch(ids).withColumn("_in", F.lit(True)), "id_bl", "left")
    hit = F.coalesce(F.col("_in") if only is None else F.col("_in") & only, F.lit(False))
    return joined.select(*[F.when(hit, new[c]).otherwise(F.col(c)).alias(c) if c in new else F.col(c)
                           for c in notes.columns])


def _batch(ids: DataFrame) -> DataFrame:
    return ids.select("id_bl").distinct()


def soft_delete(notes: DataFrame, ids: DataFrame, actor: str, at: datetime, batch_id: str
                ) -> tuple[DataFrame, DataFrame]:
    """Soft-delete a batch (pages are kept); already deleted notes are deleted and audited again."""
    new = _set_in_batch(notes, ids, {"est_supprime": F.lit(True), "supprime_par": F.lit(actor),
                                     "supprime_le": ts_lit(at)})
    audit = notes.join(_batch(ids), "id_bl", "left_semi").select(
        *audit_row(batch_id, F.col("id_bl"), DELETION, F.lit(None), F.lit(None), F.lit(None), actor, at))
    return new, audit


def restore_notes(notes: DataFrame, ids: DataFrame, actor: str, at: datetime, batch_id: str
                  ) -> tuple[DataFrame, DataFrame]:
    """Restore a batch: the flag is cleared, the modifier stamped, deletion stamps kept."""
    new = _set_in_batch(notes, ids, {"est_supprime": F.lit(False), "modifie_par": F.lit(actor),
                                     "modifie_le": ts_lit(at)})
    audit = notes.join(_batch(ids), "id_bl", "left_semi").select(
        *audit_row(batch_id, F.col("id_bl"), RESTORATION, F.lit(None), F.lit(None), F.lit(None), actor, at))
    return new, audit


def resolve_nok(notes: DataFrame, ids: DataFrame, actor: str, at: datetime, batch_id: str
                ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Move the selected NOK notes to OK; others (NULL status included) are skipped.

    Returns (new notes, audit rows, the changed notes as they were before the change).
    """
    nok = F.col("statut_bl") == C.STATUS_NOK
    new = _set_in_batch(notes, ids, {"statut_bl": F.lit(C.STATUS_OK), "modifie_par": F.lit(actor),
                                     "modifie_le": ts_lit(at)}, only=nok)
    before = notes.join(_batch(ids), "id_bl", "left_semi").where(nok)
    audit = before.select(*audit_row(batch_id, F.col("id_bl"), MODIFICATION, F.lit("statut_bl"), F.col("statut_bl"),
                                     F.lit(C.STATUS_OK), actor, at))
    return new, audit, before


def _or_dash(c: Column) -> Column:
    return F.when(c.isNull() | (c == ""), F.lit(C.DASH)).otherwise(c)


def transition_notifications(changed: DataFrame, actor: str, at: datetime) -> DataFrame:
    """One EDI_NOK_OK outbox row per note moved from NOK to OK, naming number, party, dock, date, actor."""
    msg = F.format_string("BL %s (%s, quai %s, reçu le %s) : état passé de EDI NOK à OK par %s.",
                          F.col("numero_bl"), _or_dash(F.col("nom_fournisseur")), _or_dash(F.col("quai_reception")),
                          _or_dash(F.date_format("date_reception", "yyyy-MM-dd")), F.lit(actor))
    return changed.select("id_bl", F.lit(NOK_TO_OK).alias("type_notif"), "numero_bl", msg.alias("message"),
                          ts_lit(at).alias("cree_le"), F.lit(actor).alias("cree_par"), F.lit(False).alias("envoyee"))


def audit_from_note_stamps(notes: DataFrame) -> DataFrame:
    """Backfill of the audit journal from the stamps the notes carry.

    Creation (author and entry time, the number as new value), the last
    modification and the deletion each give one event when stamped.
    """
    batch = "backfill"
    rows = []
    for event, who, when, field, after in [(CREATION, "saisie_par", "saisie_le", F.lit("numero_bl"), F.col("numero_bl")),
                                           (MODIFICATION, "modifie_par", "modifie_le", F.lit(None), F.lit(None)),
                                           (DELETION, "supprime_par", "supprime_le", F.lit(None), F.lit(None))]:
        part = notes.where(F.col(when).isNotNull()).select(
            event_key(F.lit(batch), F.col("id_bl"), F.lit(event), F.col(when)).alias("event_key"), "id_bl",
            F.lit(event).alias("evenement"), field.cast("string").alias("champ"),
            F.lit(None).cast("string").alias("valeur_avant"), after.cast("string").alias("valeur_apres"),
            F.col(who).alias("modifie_par"), F.col(when).alias("modifie_le"))
        rows.append(part)
    return rows[0].unionByName(rows[1]).unionByName(rows[2])
