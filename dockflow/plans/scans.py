"""Jobs for scanned notes: reading, prefilling and storing drafts with their pages."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.operators import access as AC
from dockflow.operators import extraction as X
from dockflow.operators import intake as IN
from dockflow.plans.changes import append_journal
from dockflow.plans.resolution import DEFAULT_DOCK, KNOWN_DOCKS
from dockflow.session import SITE_TIME_ZONE, ensure_utc, materialize, new_run_dir
from dockflow.sources.tables import Tables

#: Entry time of the notes, used when the caller passes none.
ENTRY_TIME = datetime(2026, 7, 15, 8, 0, 0)


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    ensure_utc(spark)
    return Tables(spark, tables_dir)


def page_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the scan folder into the page table; returns what was added, without the images."""
    t = _tables(spark, tables_dir)
    new = IN.missing_pages(IN.page_files(t.fichiers_pages), t.pieces_jointes_bl)
    return materialize(new, f"{new_run_dir(spark, 'page_ingest')}/pieces_jointes_bl").select(
        "id_photo", "id_bl", "index_page", "n_bytes", "too_large")


def extract_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fields read from each draft's pages, refined against parties and advices."""
    t = _tables(spark, tables_dir)
    return X.extracted_fields(t.brouillons_bl, t.base_tiers, t.base_desadv)


def extraction_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the fields read from the pages agree with the saved notes, one row per measured field."""
    t = _tables(spark, tables_dir)
    saved = t.brouillons_bl.join(t.suivi_bl.select("id_bl"), "id_bl", "left_semi")
    return X.extraction_quality(X.extracted_fields(saved, t.base_tiers, t.base_desadv), t.suivi_bl)


def _prefilled(t: Tables, entry_time: datetime) -> DataFrame:
    drafts = t.brouillons_bl.join(t.suivi_bl.select("id_bl"), "id_bl", "left_anti")
    return IN.prefill(drafts, X.extracted_fields(drafts, t.base_tiers, t.base_desadv), t.suivi_bl, t.base_desadv,
                      t.base_tiers, t.pla, KNOWN_DOCKS, DEFAULT_DOCK, entry_time, SITE_TIME_ZONE)


def prefill_intake(spark: SparkSession, tables_dir: str, entry_time: datetime = ENTRY_TIME) -> DataFrame:
    """Open drafts completed from their pages, advices, protocols and defaults."""
    return _prefilled(_tables(spark, tables_dir), entry_time).drop("taken")


def scan_intake(spark: SparkSession, tables_dir: str, entry_time: datetime = ENTRY_TIME,
                store: str | None = None) -> DataFrame:
    """Take in the open drafts: prefill, screen, store the valid ones with pages and audit, report each outcome.

    Notes, pages and audit rows are appended to the tables under ``store``,
    which runs may share; a run that is repeated adds nothing.
    """
    t = _tables(spark, tables_dir)
    out = new_run_dir(spark, "scan_intake")
    store = store or out
    pages = IN.page_files(t.fichiers_pages)
    roles = t.roles_utilisateurs
    allowed = None if roles.isEmpty() else AC.allowed_operations(roles)
    screened = materialize(IN.screen_scanned(_prefilled(t, entry_time), pages, allowed), f"{out}/screened")
    created = IN.create_notes(screened.withColumnRenamed("id_bl", "draft_id"), entry_time, SITE_TIME_ZONE)
    append_journal(spark, f"{store}/suivi_bl", created, key="id_bl")
    new_pages = IN.missing_pages(pages.join(created.select("id_bl"), "id_bl", "left_semi"), t.pieces_jointes_bl)
    append_journal(spark, f"{store}/pieces_jointes_bl", new_pages.select(*t.pieces_jointes_bl.columns), key="id_photo")
    append_journal(spark, f"{store}/audit_bl",
                   IN.creation_audit(created, "saisie_par", entry_time, f"scans-{entry_time:%Y%m%d}"))
    reason = F.col("reject_reason").alias("reason")
    materialize(screened.where("reject_reason IS NOT NULL").select("id_bl", "numero_bl", reason), f"{out}/rejected")
    return screened.select("id_bl", "numero_bl", F.when(reason.isNull(), "created").otherwise("rejected")
                           .alias("outcome"), reason, "pages")
