"""Change jobs: apply a batch to a table, write the new table and its side tables.

Every job takes the batch as a DataFrame, validates it, writes the results
under a fresh folder and returns them read back from there.  Because
outputs never overwrite inputs, a job that fails half way leaves the current
tables intact and can be re-run with the same batch id.

Audit rows and notifications go to the journals under ``journals``, which all
runs share; by default they lie in the run's own folder.  Each event has a
key, so a batch that is run again adds nothing to them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow import schemas
from dockflow.operators import access as AC
from dockflow.operators import changes as CH
from dockflow.operators import constraints
from dockflow.operators import intake as IN
from dockflow.session import SITE_TIME_ZONE, materialize, new_run_dir
from dockflow.sources.monthly import MonthlyTable


@dataclass(frozen=True)
class ChangeResult:
    """What a change job wrote, and what it added to the journals.

    ``table`` is the whole new note table and ``changed`` its rows that the batch changed.
    """

    table: DataFrame
    changed: DataFrame
    audit: DataFrame
    rejected: DataFrame | None = None
    notifications: DataFrame | None = None
    folder: str = ""


#: Rows of a batch whose keys are sent to every task that reads a journal.
MOST_SENT_KEYS = 1_000_000

#: The note table, or the one kept under a folder that earlier changes wrote to.
Notes = DataFrame | MonthlyTable


def monthly_notes(spark: SparkSession, root: str, notes: DataFrame) -> MonthlyTable:
    """A note table by month of reception, to pass to one change job after another."""
    return MonthlyTable(spark, root, notes, ["id_bl"], "date_reception")


def _start(spark: SparkSession, notes: Notes, job: str) -> tuple[str, MonthlyTable, DataFrame]:
    out = new_run_dir(spark, job)
    store = notes if isinstance(notes, MonthlyTable) else monthly_notes(spark, f"{out}/suivi_bl", notes)
    return out, store, store.current()


def _finish(spark: SparkSession, out: str, store: MonthlyTable, journals: str | None, new: DataFrame,
            changed_ids: DataFrame, audit: DataFrame, **more: DataFrame) -> ChangeResult:
    """Write the months of the changed notes, and append the audit rows and, if given, the notifications.

    The journals come first, as they are computed from the notes before the
    change; appending again after a stop adds nothing.
    """
    journals = journals or f"{out}/journals"
    changed_ids = materialize(changed_ids.select("id_bl").distinct(), f"{out}/changed_ids")
    if "notifications" in more:
        more["notifications"] = append_journal(spark, f"{journals}/notifications", more["notifications"])
    audit = append_journal(spark, f"{journals}/audit_bl", audit)
    changed = materialize(new.join(changed_ids, "id_bl", "left_semi"), f"{out}/changed")
    return ChangeResult(store.replace(changed), changed, audit, folder=out, **more)


def patch_notes(spark: SparkSession, notes: Notes, patches: DataFrame, actor: str, at: datetime, batch_id: str,
                journals: str | None = None) -> ChangeResult:
    """Apply field patches: new note table, MODIFICATION audit rows, rejected patches with reasons."""
    out, store, notes = _start(spark, notes, "update_notes")
    new, rejected = CH.update_notes(notes, patches, actor, at)
    rejected = materialize(rejected, f"{out}/rejected")
    accepted = patches.join(rejected.select("id_bl"), "id_bl", "left_anti")
    return _finish(spark, out, store, journals, new, accepted, CH.audit_changes(notes, accepted, actor, at, batch_id),
                   rejected=rejected)


def delete_notes(spark: SparkSession, notes: Notes, ids: DataFrame, actor: str, at: datetime, batch_id: str,
                 journals: str | None = None) -> ChangeResult:
    """Soft-delete a batch of notes: new note table and SUPPRESSION audit rows; pages are untouched."""
    out, store, notes = _start(spark, notes, "soft_delete")
    new, audit = CH.soft_delete(notes, ids, actor, at, batch_id)
    return _finish(spark, out, store, journals, new, ids, audit)


def restore_notes(spark: SparkSession, notes: Notes, ids: DataFrame, actor: str, at: datetime, batch_id: str,
                  journals: str | None = None) -> ChangeResult:
    """Restore a batch of notes: new note table and RESTAURATION audit rows."""
    out, store, notes = _start(spark, notes, "restore_notes")
    new, audit = CH.restore_notes(notes, ids, actor, at, batch_id)
    return _finish(spark, out, store, journals, new, ids, audit)


def resolve_nok(spark: SparkSession, notes: Notes, ids: DataFrame, actor: str, at: datetime, batch_id: str,
                journals: str | None = None) -> ChangeResult:
    """Move selected NOK notes to OK: new note table, audit rows and outbox notifications."""
    out, store, notes = _start(spark, notes, "resolve_nok")
    new, audit, before = CH.resolve_nok(notes, ids, actor, at, batch_id)
    sent = CH.transition_notifications(before, actor, at).withColumn(
        "event_key", CH.event_key(F.lit(batch_id), F.col("id_bl"), F.lit(CH.NOK_TO_OK))).withColumn(
        "id", F.xxhash64("event_key"))
    return _finish(spark, out, store, journals, new, before, audit, notifications=sent)


def changed_count(result: ChangeResult) -> DataFrame:
    """The changed notes of a NOK -> OK run with the number of changes on every row."""
    count = result.changed.agg(F.count(F.lit(1)).alias("changed_count")).withColumn("_one", F.lit(1))
    return (result.changed.select("id_bl", "statut_bl", "modifie_par", "modifie_le", F.lit(1).alias("_one"))
            .join(F.broadcast(count), "_one").drop("_one"))


# --- journals ------------------------------------------------------------------

def append_journal(spark: SparkSession, journal_path: str, rows: DataFrame, key: str = "event_key") -> DataFrame:
    """Append ``rows`` to the journal at ``journal_path`` unless their key is already there.

    The anti join on the event key makes a replayed batch add nothing.
    Returns the rows actually appended by this call.

    The keys of a small batch go to the journal, which is then only scanned.
    A batch of more than ``MOST_SENT_KEYS`` rows is joined by a shuffle.
    """
    try:
        existing = spark.read.parquet(journal_path).select(key)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        fresh = rows
    else:
        rows = materialize(rows, f"{journal_path}_batches/{uuid.uuid4().hex}")
        fresh = rows.join(known_keys(existing, rows, key), key, "left_anti")
    staged = materialize(fresh, f"{journal_path}_batches/{uuid.uuid4().hex}")
    staged.write.mode("append").parquet(journal_path)
    return staged


def known_keys(journal: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """The keys of ``rows``, a written table, that the journal has."""
    keys = rows.select(key)
    if rows.count() <= MOST_SENT_KEYS:
        keys = F.broadcast(keys)
    return journal.join(keys, key, "left_semi")


def seed_journal(spark: SparkSession, journal_path: str, table: DataFrame) -> None:
    """Start a journal from an existing table (imported rows keep their ``id`` and get no event key)."""
    table.withColumn("event_key", F.lit(None).cast("string")).write.mode("errorifexists").parquet(journal_path)


# --- master-table edits -----------------------------------------------------------

class BrokenRules(ValueError):
    """An edit that would break rules; ``examples`` names some of the rows (table, rule, key)."""

    def __init__(self, table: str, examples: list[tuple[str, str, str]]):
        super().__init__(f"the edit of {table} breaks rules and nothing was written: "
                         + "; ".join(f"{rule} in {name}: {key}" for name, rule, key in examples))
        self.examples = examples


def edit_table(spark: SparkSession, tables: dict[str, DataFrame], name: str, diff: DataFrame,
               fixed: dict[str, object] | None = None) -> DataFrame:
    """Apply a snapshot difference to master table ``name``, unless the result breaks a rule.

    ``tables`` holds it and the tables that it refers to or that refer to it, so
    that a row which others still name can't be deleted.  ``fixed`` columns take
    the given values on inserted rows.  Returns the written table with the
    numbers of deletes and inserts on every row.
    """
    new = CH.apply_diff(tables[name], diff, list(constraints.RULES[name].key), fixed)
    checked = [name, *(other for other in constraints.referring_tables(name) if other in tables)]
    broken = constraints.violations(tables | {name: new}, checked)
    untouched = (F.col("table_name") != name) & (F.col("rule") != "foreign_key")  # an edit of another table can't matter
    if examples := broken.where(~untouched).take(20):
        raise BrokenRules(name, [tuple(row) for row in examples])
    return CH.with_diff_counts(materialize(new, f"{new_run_dir(spark, 'edit_table')}/{name}"), diff)


# --- schema upgrades ----------------------------------------------------------------

def upgrade_schema(df: DataFrame, target: T.StructType) -> DataFrame:
    """Add the columns of ``target`` that ``df`` lacks, as typed NULLs, in the target's order.

    Idempotent: upgrading an up-to-date table changes nothing.
    """
    cols = []
    for f in target.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def upgrade_notes(spark: SparkSession, old_notes: DataFrame) -> DataFrame:
    """Write an older note table in the current 18-column schema."""
    return materialize(upgrade_schema(old_notes, schemas.NOTES), f"{new_run_dir(spark, 'schema_upgrade')}/suivi_bl")


# --- intake -----------------------------------------------------------------------

@dataclass(frozen=True)
class IntakeResult:
    """Outcome of each draft, and the notes, pages and audit rows that the run added."""

    outcomes: DataFrame
    notes: DataFrame
    pages: DataFrame
    audit: DataFrame
    rejected: DataFrame


def run_intake(spark: SparkSession, drafts: DataFrame, draft_pages: DataFrame, notes: DataFrame, pages: DataFrame,
               roles: DataFrame | None, as_of: date, entry_time: datetime, batch_id: str,
               site_time_zone: str = SITE_TIME_ZONE, store: str | None = None) -> IntakeResult:
    """Screen drafts (author rights when ``roles`` is given, then rules) and create the valid ones.

    Only new rows are written: created notes, their pages that are not stored
    yet and one CREATION audit row per note are appended to the tables under
    ``store``, which batches may share and which add to ``notes`` and
    ``pages``.  A draft's own note from an earlier run of the batch doesn't
    count as a clash, so that running a batch again gives the same outcomes
    and adds nothing.
    """
    out = new_run_dir(spark, "intake")
    store = store or out
    others = notes.join(drafts.select(F.col("draft_id").alias("id_bl")), "id_bl", "left_anti")
    if roles is not None:
        screened = IN.intake_outcomes(drafts, others, AC.allowed_operations(roles), as_of)
    else:
        screened = IN.validate_intake(drafts, others, as_of).withColumn(
            "outcome", F.when(F.col("reject_reason").isNull(), F.lit("created")).otherwise(F.lit("rejected")))
    screened = materialize(screened, f"{out}/screened")
    created = materialize(IN.create_notes(screened, entry_time, site_time_zone), f"{out}/created")
    batch_pages = draft_pages.join(created.select("id_bl"), "id_bl", "left_semi")
    new_notes = append_journal(spark, f"{store}/suivi_bl", created.join(notes.select("id_bl"), "id_bl", "left_anti"),
                               key="id_bl")
    new_pages = append_journal(spark, f"{store}/pieces_jointes_bl",
                               IN.missing_pages(batch_pages, pages).select(*pages.columns), key="id_photo")
    audit = append_journal(spark, f"{store}/audit_bl", IN.creation_audit(created, "saisie_par", entry_time, batch_id))
    rejected = materialize(screened.where(F.col("reject_reason").isNotNull())
                           .select("draft_id", "numero_bl", F.col("reject_reason").alias("reason")), f"{out}/rejected")
    outcomes = screened.select("draft_id", "outcome", F.col("reject_reason").alias("reason"))
    return IntakeResult(outcomes, new_notes, new_pages, audit, rejected)
