"""Report jobs: read a table folder, return one report as a DataFrame.

Each function takes ``(spark, tables_dir)`` plus keyword parameters with the
defaults of the standard daily reports, and returns a lazy DataFrame; the
caller decides where it goes.  ``as_of`` is always explicit: no job reads
the clock.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions import columns as C
from dockflow.operators import analytics as A
from dockflow.operators import filters as flt
from dockflow.operators import listings as L
from dockflow.operators import reconcile as R
from dockflow.operators.filters import AdviceFilter, DashboardFilter, DimensionRead, NoteFilter
from dockflow.session import ensure_utc, new_run_dir
from dockflow.sources.tables import Tables

# Reporting day of the delivered extracts, used when the caller passes none.
REPORT_DAY = date(2026, 7, 15)
# Manager whose portfolio the standard portfolio reports show.
DEFAULT_MANAGER = "acheteur 01"


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    ensure_utc(spark)
    return Tables(spark, tables_dir)


def _mtd(as_of: date) -> DashboardFilter:
    return DashboardFilter(period=flt.month_to_date(as_of))


# --- dashboard ------------------------------------------------------------

def dashboard_scope(spark: SparkSession, tables_dir: str, as_of: date = REPORT_DAY) -> DataFrame:
    """Notes and purchase advices of the month-to-date dashboard."""
    t = _tables(spark, tables_dir)
    return flt.dashboard_scope(t.suivi_bl, t.base_desadv, _mtd(as_of))


def dashboard_kpis(spark: SparkSession, tables_dir: str, as_of: date = REPORT_DAY) -> DataFrame:
    """Month-to-date KPIs with deltas against the preceding period of equal length."""
    t = _tables(spark, tables_dir)
    return A.dashboard_kpis(t.suivi_bl, t.base_desadv, _mtd(as_of))


def activity_by_day(spark: SparkSession, tables_dir: str, as_of: date = REPORT_DAY) -> DataFrame:
    """Receptions and shipments per day of the year, zero-filled."""
    return A.activity_by_day(_tables(spark, tables_dir).suivi_bl, as_of)


def activity_by_slot(spark: SparkSession, tables_dir: str, as_of: date = REPORT_DAY) -> DataFrame:
    """Notes per day and slot from the quarter's start to ``as_of``, zero-filled."""
    return A.activity_by_slot(_tables(spark, tables_dir).suivi_bl, as_of)


def nok_trend(spark: SparkSession, tables_dir: str, as_of: date = REPORT_DAY) -> DataFrame:
    """Daily NOK percentages of receptions and purchase advices, month to date."""
    t = _tables(spark, tables_dir)
    return A.nok_trend(t.suivi_bl, t.base_desadv, _mtd(as_of))


def supplier_nok_rates(spark: SparkSession, tables_dir: str, as_of: date = REPORT_DAY) -> DataFrame:
    """Pooled NOK rate per supplier, month to date."""
    t = _tables(spark, tables_dir)
    return A.supplier_nok_rates(t.suivi_bl, t.base_desadv, _mtd(as_of))


def worst_suppliers(spark: SparkSession, tables_dir: str, as_of: date = REPORT_DAY) -> DataFrame:
    """The ten suppliers with the worst pooled NOK rate this month."""
    return A.worst_suppliers(supplier_nok_rates(spark, tables_dir, as_of))


def period_bounds(spark: SparkSession, tables_dir: str, as_of: date = REPORT_DAY,
                  choices: tuple[str, ...] = ("yesterday", "week_to_date")) -> DataFrame:
    """Notes tagged as in the chosen period (envelope of the choices) or the one before."""
    current = flt.chosen_period(as_of, choices)
    return flt.period_bounds(_tables(spark, tables_dir).suivi_bl, current)


def operation_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notes, NOK notes and deleted notes per operation type."""
    return A.operation_mix(_tables(spark, tables_dir).suivi_bl)


def manager_dashboard(spark: SparkSession, tables_dir: str, as_of: date = REPORT_DAY) -> DataFrame:
    """Month-to-date KPIs of every manager's portfolio."""
    t = _tables(spark, tables_dir)
    return A.manager_dashboard(t.suivi_bl, t.base_desadv, t.portefeuilles, flt.month_to_date(as_of))


def feed_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest integration date and issue time of the advice feed per direction."""
    return A.feed_freshness(_tables(spark, tables_dir).base_desadv)


def extraction_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of machine-read fields per field."""
    return A.extraction_accuracy(_tables(spark, tables_dir).qualite_extraction)


# --- searches and listings --------------------------------------------------

JUNE = (date(2026, 6, 1), date(2026, 6, 30))
NUMBER_SEARCH = "bl_2026"


def _june_search() -> NoteFilter:
    return NoteFilter(number=NUMBER_SEARCH, period=flt.Period(*JUNE))


def filter_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live notes whose number contains 'bl_2026' (LIKE), dated in June 2026."""
    t = _tables(spark, tables_dir)
    return flt.filter_notes(t.suivi_bl, _june_search()).select(
        "id_bl", "numero_bl", "date_reception", "nom_fournisseur", "type_operation", "statut_bl")


def note_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of the June number search, status criterion dropped."""
    t = _tables(spark, tables_dir)
    return A.note_stats(t.suivi_bl, t.pieces_jointes_bl, _june_search())


def search_notes(spark: SparkSession, tables_dir: str, page: int = 2, page_size: int = 50) -> DataFrame:
    """Page 2 of the live NOK receptions, newest entry first."""
    t = _tables(spark, tables_dir)
    criteria = NoteFilter(types=[C.RECEPTION], status=C.STATUS_NOK)
    return L.search_notes(t.suivi_bl, criteria, page, page_size)


def last_search_page(spark: SparkSession, tables_dir: str, page_size: int = 50) -> DataFrame:
    """The last page of the live NOK receptions: the search is stored once, and a page reads only its own range."""
    t = _tables(spark, tables_dir)
    criteria = NoteFilter(types=[C.RECEPTION], status=C.STATUS_NOK)
    stored = L.store_search(t.suivi_bl, criteria, f"{new_run_dir(spark, 'stored_search')}/matches")
    return L.stored_page(stored, None, page_size)


def note_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every note with labels, marks and page counts."""
    t = _tables(spark, tables_dir)
    return L.note_listing(t.suivi_bl, t.pieces_jointes_bl)


def filter_advices(spark: SparkSession, tables_dir: str, manager: str = DEFAULT_MANAGER) -> DataFrame:
    """NOK purchase advices of May 2026 in a manager's portfolio."""
    t = _tables(spark, tables_dir)
    criteria = AdviceFilter(C.PURCHASE, flt.Period(date(2026, 5, 1), date(2026, 5, 31)), manager=manager,
                            status=C.EDI_NOK)
    return flt.filter_advices(t.base_desadv, criteria, t.portefeuilles).select(
        "numero_bl", "nom_fournisseur", "sens", "issuedatetime", "integrationdate", "statut_edi")


def advice_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and NOK rate of the purchase advices integrated in June 2026."""
    t = _tables(spark, tables_dir)
    return A.advice_stats(t.base_desadv, AdviceFilter(C.PURCHASE, flt.Period(*JUNE)))


def portfolio_scope(spark: SparkSession, tables_dir: str, manager: str = DEFAULT_MANAGER) -> DataFrame:
    """Notes (deleted included) whose party is in a manager's portfolio."""
    t = _tables(spark, tables_dir)
    return flt.portfolio_scope(t.suivi_bl, t.portefeuilles, manager).select("id_bl", "numero_bl", "nom_fournisseur")


def filter_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Portfolio pairs whose supplier contains 'sa', and the customer parties."""
    t = _tables(spark, tables_dir)
    p = flt.filter_dimension(t.portefeuilles, DimensionRead("portefeuilles", contains={"nom_fournisseur": "sa"}))
    b = flt.filter_dimension(t.base_tiers, DimensionRead("base_tiers", equals={"type_tiers": "CLIENT",
                                                                              "code_gestionnaire": "ignored"}))
    return (p.select(F.lit("portefeuilles").alias("dimension"), F.col("code_gestionnaire").alias("k1"),
                     F.col("nom_fournisseur").alias("k2"))
            .unionByName(b.select(F.lit("base_tiers").alias("dimension"), F.col("name").alias("k1"),
                                  F.col("type_tiers").alias("k2"))))


def sort_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All notes by date descending (NULLs last), then newest entry, then id; numbered."""
    notes = _tables(spark, tables_dir).suivi_bl.select("id_bl", "date_reception", "saisie_le")
    return L.sort_listing(notes, "date_reception", descending=True).select(
        "position", "id_bl", "date_reception", "saisie_le")


def pages_by_note(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered page ids of the live receptions dated in June 2026."""
    t = _tables(spark, tables_dir)
    chosen = flt.filter_notes(t.suivi_bl, NoteFilter(types=[C.RECEPTION], period=flt.Period(*JUNE)))
    return L.pages_by_note(chosen, t.pieces_jointes_bl)


def latest_journal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest 200 notifications and newest 500 extraction-quality rows."""
    t = _tables(spark, tables_dir)
    return L.latest_journal(t.notifications, t.qualite_extraction)


def pending_notifications(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The oldest unsent notifications: the batch an outbox run sends."""
    return L.pending_notifications(_tables(spark, tables_dir).notifications, n=n).drop("message")


def dossier_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One archive record per note."""
    t = _tables(spark, tables_dir)
    return L.dossier_export(t.suivi_bl, t.pieces_jointes_bl)


# --- reconciliation ---------------------------------------------------------

def notes_without_advice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live notes with no advice of their direction."""
    t = _tables(spark, tables_dir)
    return R.notes_without_advice(t.suivi_bl, t.base_desadv)


def advices_without_note(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advices with no live note of their direction."""
    t = _tables(spark, tables_dir)
    return R.advices_without_note(t.suivi_bl, t.base_desadv)


def gap_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sizes of both gap lists per direction."""
    t = _tables(spark, tables_dir)
    return R.gap_summary(t.suivi_bl, t.base_desadv)


def gaps_by_party(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap counts per direction and party."""
    t = _tables(spark, tables_dir)
    return R.gaps_by_party(t.suivi_bl, t.base_desadv)


def gap_repairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unmatched notes and advices that are probably one delivery, its number written in two ways."""
    t = _tables(spark, tables_dir)
    return R.gap_repairs(t.suivi_bl, t.base_desadv)


def manager_gaps(spark: SparkSession, tables_dir: str, as_of: date = REPORT_DAY) -> DataFrame:
    """Each manager's work list: the month's unmatched notes and advices of the suppliers in their portfolio."""
    t = _tables(spark, tables_dir)
    return R.manager_gaps(t.suivi_bl, t.base_desadv, t.portefeuilles, as_of.replace(day=1), as_of)


def supplier_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures, unannounced deliveries, protocol breaches and delay of each supplier, month by month."""
    t = _tables(spark, tables_dir)
    return A.supplier_scorecard(t.suivi_bl, t.base_desadv, t.pla)


def dedupe_advices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One advice per exact (number, direction), the most recently issued."""
    return R.dedupe_advices(_tables(spark, tables_dir).base_desadv).select(
        "numero_bl", "sens", "nom_fournisseur", "issuedatetime", "integrationdate", "statut_edi")


def party_from_advice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The party advised under each note's number and direction."""
    t = _tables(spark, tables_dir)
    return R.party_from_advice(t.suivi_bl, t.base_desadv)


# --- note columns -----------------------------------------------------------

def operation_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direction, party kind and applicable fields of each note's operation type."""
    t = F.col("type_operation")
    return _tables(spark, tables_dir).suivi_bl.select(
        "id_bl", C.direction_default_purchase().alias("sens"),
        F.when(t.isin(C.SALE_TYPES), F.lit("Client")).otherwise(F.lit("Fournisseur")).alias("party_kind"),
        F.coalesce(t.isin(C.RECEPTION, C.EXPEDITION), F.lit(False)).alias("has_slot_dock"),
        F.coalesce(t == C.RECEPTION, F.lit(False)).alias("has_status"))


def time_slot(spark: SparkSession, tables_dir: str, site_time_zone: str = "Europe/Paris") -> DataFrame:
    """Site-local hour and slot of each note's entry time."""
    notes = _tables(spark, tables_dir).suivi_bl.where(F.col("saisie_le").isNotNull())
    hour = C.local_hour("saisie_le", site_time_zone)
    return notes.select("id_bl", hour.cast("int").alias("local_hour"), C.time_slot(hour).alias("slot"))


def normalize_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number, party, comment and date of each note as normalised text."""
    notes = _tables(spark, tables_dir).suivi_bl
    return notes.select("id_bl", *[C.normalize_cell(F.col(c)).alias(c)
                                   for c in ["numero_bl", "nom_fournisseur", "comment_bl", "date_reception"]])


def party_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each party label split into normalised code and name."""
    code, name = C.split_party_label(F.col("name"))
    return _tables(spark, tables_dir).base_tiers.select("name", code.alias("code"), name.alias("party_name"))


def status_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Machine-read status texts read as NOK, OK or unknown."""
    q = _tables(spark, tables_dir).qualite_extraction
    values = q.where(F.col("champ") == "statut").select(F.col("valeur_ia").alias("value")).distinct()
    return values.select("value", C.status_is_nok(F.col("value")).alias("is_nok"))


def parse_note_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Machine-read date texts parsed to dates (NULL when not a real ISO day)."""
    q = _tables(spark, tables_dir).qualite_extraction
    values = (q.where((F.col("champ") == "date") & F.col("valeur_ia").isNotNull())
              .select(F.col("valeur_ia").alias("value")).distinct())
    return values.select("value", C.parse_iso_date(F.col("value")).alias("parsed"))
