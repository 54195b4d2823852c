"""Operational analytics: period KPIs, activity grids, failure rates, rankings.

Each KPI set is one aggregation over a tagged union of its inputs, so a
dashboard is a single pass per table with map-side partial aggregation; only
aggregates reach the driver.  Calendars are generated with ``sequence`` and
``explode``, whose size is fixed by the dates (a year, a quarter), not by the
data.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockflow.functions import columns as C
from dockflow.operators import filters as flt
from dockflow.operators.filters import AdviceFilter, NoteFilter, Period


def _nok_note() -> Column:
    return F.col("statut_bl") == C.STATUS_NOK


def _nok_advice() -> Column:
    return F.col("statut_edi") == C.EDI_NOK


# ---------------------------------------------------------------------------
# Search totals
# ---------------------------------------------------------------------------

def page_counts(pages: DataFrame) -> DataFrame:
    """Pages per note (only ``id_bl`` is read, never the page bytes)."""
    return pages.groupBy("id_bl").agg(F.count(F.lit(1)).alias("_pages"))


def note_stats(notes: DataFrame, pages: DataFrame, criteria: NoteFilter, portfolios: DataFrame | None = None
               ) -> DataFrame:
    """Total, OK, NOK, NOK rate and attached pages of a note search, status criterion dropped."""
    scope = flt.filter_notes(notes, criteria.without_status(), portfolios)
    joined = scope.select("id_bl", "statut_bl").join(page_counts(pages), "id_bl", "left")
    agg = joined.agg(
        F.count(F.lit(1)).alias("total"),
        C.count_if(F.col("statut_bl") == C.STATUS_OK).alias("ok"),
        C.count_if(_nok_note()).alias("nok"),
        F.coalesce(F.sum("_pages"), F.lit(0)).cast("bigint").alias("pages"))
    return agg.select("total", "ok", "nok", C.percent_half_even(F.col("nok"), F.col("total")).alias("nok_rate"),
                      "pages")


def advice_stats(advices: DataFrame, criteria: AdviceFilter, portfolios: DataFrame | None = None) -> DataFrame:
    """Count, OK, NOK and NOK rate of an advice search, status criterion included."""
    scope = flt.filter_advices(advices, criteria, portfolios)
    agg = scope.agg(F.count(F.lit(1)).alias("advices"),
                    C.count_if(F.col("statut_edi") == C.EDI_OK).alias("ok"),
                    C.count_if(_nok_advice()).alias("nok"))
    return agg.select("advices", "ok", "nok", C.percent_half_even(F.col("nok"), F.col("advices")).alias("nok_rate"))


# ---------------------------------------------------------------------------
# Dashboard
# ---------------------------------------------------------------------------

def dashboard_kpis(notes: DataFrame, advices: DataFrame, scope: flt.DashboardFilter,
                   portfolios: DataFrame | None = None) -> DataFrame:
    """Period KPIs with deltas against the preceding period of equal length.

    One scan of the notes covers both periods; advices count NOK advices of
    the current period only (always purchases).
    """
    cur, prev = scope.period, scope.period.previous()
    envelope = Period(prev.start, cur.end)
    n = flt.dashboard_notes(notes, scope, portfolios, period=envelope).select(
        F.when(cur.contains("date_reception"), F.lit(1)).otherwise(F.lit(0)).alias("_cur"),
        "type_operation", "statut_bl", F.lit(0).alias("_nok_adv"))
    a = flt.dashboard_advices(advices, scope, portfolios).select(
        F.lit(None).cast("int").alias("_cur"), F.lit(None).cast("string").alias("type_operation"),
        F.lit(None).cast("string").alias("statut_bl"),
        F.when(_nok_advice(), F.lit(1)).otherwise(F.lit(0)).alias("_nok_adv"))
    is_cur, is_prev = F.col("_cur") == 1, F.col("_cur") == 0
    rec = F.col("type_operation") == C.RECEPTION
    shp = F.col("type_operation") == C.EXPEDITION
    nok = rec & _nok_note()
    agg = n.unionByName(a).agg(
        C.count_if(is_cur).alias("notes"), C.count_if(is_prev).alias("_p_notes"),
        C.count_if(is_cur & rec).alias("receptions"), C.count_if(is_prev & rec).alias("_p_rec"),
        C.count_if(is_cur & shp).alias("shipments"), C.count_if(is_prev & shp).alias("_p_shp"),
        C.count_if(is_cur & nok).alias("nok_receptions"), C.count_if(is_prev & nok).alias("_p_nok"),
        F.coalesce(F.sum("_nok_adv"), F.lit(0)).cast("bigint").alias("nok_advices"))
    return agg.select(
        "notes", (F.col("notes") - F.col("_p_notes")).alias("notes_delta"),
        "receptions", (F.col("receptions") - F.col("_p_rec")).alias("receptions_delta"),
        "shipments", (F.col("shipments") - F.col("_p_shp")).alias("shipments_delta"),
        "nok_receptions", (F.col("nok_receptions") - F.col("_p_nok")).alias("nok_receptions_delta"),
        C.percent_half_even(F.col("nok_receptions"), F.col("receptions")).alias("nok_rate"),
        "nok_advices")


def _calendar(spark: SparkSession, start: date, end: date) -> DataFrame:
    return spark.range(1).select(F.explode(F.sequence(C.date_lit(start), C.date_lit(end))).alias("day"))


def _active_notes(notes: DataFrame, first: date, last: date) -> DataFrame:
    """Live receptions and shipments dated in [first, last] (archives and other types excluded)."""
    return notes.where(C.is_live() & F.col("type_operation").isin(C.RECEPTION, C.EXPEDITION)
                       & Period(first, last).contains("date_reception"))


def activity_by_day(notes: DataFrame, as_of: date) -> DataFrame:
    """Receptions and shipments per day of ``as_of``'s whole year, zero-filled, with week start and weekday."""
    first, last = date(as_of.year, 1, 1), date(as_of.year, 12, 31)
    counts = _active_notes(notes, first, last).groupBy(F.col("date_reception").alias("day")).agg(
        F.count(F.lit(1)).alias("notes"))
    cal = _calendar(notes.sparkSession, first, last)
    return cal.join(counts, "day", "left").select(
        "day", F.coalesce("notes", F.lit(0)).cast("bigint").alias("notes"),
        F.date_sub("day", F.weekday("day")).alias("week_start"), F.weekday("day").cast("int").alias("weekday"))


def quarter_start(d: date) -> date:
    return date(d.year, 3 * ((d.month - 1) // 3) + 1, 1)


def activity_by_slot(notes: DataFrame, as_of: date) -> DataFrame:
    """Notes per day x slot from the quarter's first day to ``as_of``, zero-filled.

    The grid is a double ``explode`` of two fixed arrays, not a join; notes
    with a NULL or unknown slot count nowhere.
    """
    first = quarter_start(as_of)
    counts = (_active_notes(notes, first, as_of).where(F.col("plage_horaire").isin(C.TIME_SLOTS))
              .groupBy(F.col("date_reception").alias("day"), F.col("plage_horaire").alias("slot"))
              .agg(F.count(F.lit(1)).alias("notes")))
    grid = (_calendar(notes.sparkSession, first, as_of)
            .select("day", F.explode(F.array(*[F.lit(s) for s in C.TIME_SLOTS])).alias("slot")))
    return grid.join(counts, ["day", "slot"], "left").select(
        "day", "slot", F.coalesce("notes", F.lit(0)).cast("bigint").alias("notes"))


def nok_trend(notes: DataFrame, advices: DataFrame, scope: flt.DashboardFilter,
              portfolios: DataFrame | None = None) -> DataFrame:
    """Daily NOK percentage of receptions and of purchase advices; empty days are absent."""
    n = (flt.dashboard_notes(notes, scope, portfolios).where(F.col("type_operation") == C.RECEPTION)
         .select(F.lit("RECEPTIONS NOK").alias("series"), F.col("date_reception").alias("day"),
                 _nok_note().alias("_nok")))
    a = flt.dashboard_advices(advices, scope, portfolios).select(
        F.lit("DESADV NOK").alias("series"), F.col("integrationdate").alias("day"), _nok_advice().alias("_nok"))
    return (n.unionByName(a).groupBy("series", "day")
            .agg(C.percent_raw(C.count_if(F.col("_nok")), F.count(F.lit(1))).alias("rate")))


def supplier_nok_rates(notes: DataFrame, advices: DataFrame, scope: flt.DashboardFilter,
                       portfolios: DataFrame | None = None, scoped_advices: DataFrame | None = None) -> DataFrame:
    """Per party, receptions and purchase advices pooled: total, NOK and rounded rate.

    A delivery both noted and advised counts twice.  ``scoped_advices`` may
    replace the stored advices (already restricted to the period).
    """
    n = (flt.dashboard_notes(notes, scope, portfolios).where(F.col("type_operation") == C.RECEPTION)
         .select(F.coalesce("nom_fournisseur", F.lit(C.DASH)).alias("party"), _nok_note().alias("_nok")))
    adv = scoped_advices if scoped_advices is not None else flt.dashboard_advices(advices, scope, portfolios)
    a = adv.select(F.col("nom_fournisseur").alias("party"), _nok_advice().alias("_nok"))
    agg = n.unionByName(a).groupBy("party").agg(F.count(F.lit(1)).alias("total"),
                                                 C.count_if(F.col("_nok")).alias("nok"))
    return agg.select("party", "total", "nok", C.percent_half_even(F.col("nok"), F.col("total")).alias("rate"))


def worst_suppliers(rates: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` parties by rounded rate (above 0), then total, then party; ranked from 1.

    ``orderBy().limit()`` plans as a top-k (``TakeOrderedAndProject``); the
    rank is numbered over those ``n`` rows only.
    """
    top = (rates.where(F.col("rate") > 0)
           .orderBy(F.col("rate").desc(), F.col("total").desc(), F.col("party").asc()).limit(n))
    w = Window.orderBy(F.col("rate").desc(), F.col("total").desc(), F.col("party").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "party", "total", "nok", "rate")


def manager_dashboard(notes: DataFrame, advices: DataFrame, portfolios: DataFrame, period: Period) -> DataFrame:
    """Period KPIs of every manager's portfolio at once.

    Notes and advices are first aggregated per party, then joined to the
    distinct (manager, supplier) pairs and summed per manager: the fan-out of
    a supplier shared by several managers touches one row per party, never
    the raw notes.
    """
    n = notes.where(C.is_live() & period.contains("date_reception")).select(
        F.col("nom_fournisseur").alias("party"), F.lit(1).alias("_note"),
        (F.col("type_operation") == C.RECEPTION).cast("int").alias("_rec"),
        ((F.col("type_operation") == C.RECEPTION) & _nok_note()).cast("int").alias("_nok_rec"),
        F.lit(0).alias("_adv"), F.lit(0).alias("_nok_adv"))
    a = advices.where((F.col("sens") == C.PURCHASE) & period.contains("integrationdate")).select(
        F.col("nom_fournisseur").alias("party"), F.lit(0).alias("_note"), F.lit(0).alias("_rec"),
        F.lit(0).alias("_nok_rec"), F.lit(1).alias("_adv"), F.coalesce(_nok_advice(), F.lit(False)).cast("int").alias("_nok_adv"))
    sums = ["_note", "_rec", "_nok_rec", "_adv", "_nok_adv"]
    per_party = (n.unionByName(a).where(F.col("party").isNotNull())
                 .groupBy("party").agg(*[F.sum(F.coalesce(F.col(c), F.lit(0))).alias(c) for c in sums]))
    pairs = portfolios.select("code_gestionnaire", F.col("nom_fournisseur").alias("party")).distinct()
    per_manager = (pairs.join(per_party, "party", "inner").groupBy("code_gestionnaire")
                   .agg(*[F.sum(c).alias(c) for c in sums]))
    managers = portfolios.select("code_gestionnaire").distinct()
    out = managers.join(per_manager, "code_gestionnaire", "left")

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return out.select(
        "code_gestionnaire", z("_note").alias("notes"), z("_rec").alias("receptions"),
        z("_nok_rec").alias("nok_receptions"), C.percent_half_even(z("_nok_rec"), z("_rec")).alias("nok_rate"),
        z("_adv").alias("advices"), z("_nok_adv").alias("nok_advices"))


# ---------------------------------------------------------------------------
# Feed and log summaries
# ---------------------------------------------------------------------------

def feed_freshness(advices: DataFrame) -> DataFrame:
    """Per direction: latest integration date and latest issue time (taken independently), and the count."""
    return advices.groupBy("sens").agg(F.max("integrationdate").alias("last_integration"),
                                       F.max("issuedatetime").alias("last_issue"),
                                       F.count(F.lit(1)).alias("advices"))


def extraction_accuracy(quality: DataFrame) -> DataFrame:
    """Per field: measures, exact ones, and the percentage rounded half up to one decimal."""
    agg = quality.groupBy("champ").agg(F.count(F.lit(1)).alias("measures"),
                                       C.count_if(F.col("identique")).alias("exact"))
    return agg.select("champ", "measures", "exact",
                      C.percent_half_up_1(F.col("exact"), F.col("measures")).alias("precision_pct"))


def operation_mix(notes: DataFrame) -> DataFrame:
    """Per operation type (NULL its own row): notes, NOK notes, deleted notes."""
    return notes.groupBy("type_operation").agg(F.count(F.lit(1)).alias("notes"), C.count_if(_nok_note()).alias("nok"),
                                               C.count_if(C.is_deleted()).alias("deleted"))


#: Days of the week as delivery protocols name them, Monday first.
WEEKDAYS = ["lundi", "mardi", "mercredi", "jeudi", "vendredi", "samedi", "dimanche"]


def supplier_scorecard(notes: DataFrame, advices: DataFrame, protocols: DataFrame) -> DataFrame:
    """Per supplier and month: receptions, failures, unannounced ones, protocol breaches, median delay after the advice.

    The delay runs from the UTC day of the earliest issue among the advices of
    the note's number.  Suppliers without a protocol can't breach it.
    """
    receptions = notes.where(C.is_live() & (F.col("type_operation") == C.RECEPTION) & F.col("date_reception").isNotNull()
                             & F.col("nom_fournisseur").isNotNull()).select(
        "nom_fournisseur", "date_reception", "quai_reception", "statut_bl", F.upper("numero_bl").alias("_key"))
    announced = (advices.where(F.col("sens") == C.PURCHASE).groupBy(F.upper("numero_bl").alias("_key"))
                 .agg(F.min("issuedatetime").alias("_issued"), F.lit(True).alias("_announced")))
    agreed = protocols.select("nom_fournisseur", "code_quai", F.transform(
        F.split("jours_livraison", ","), lambda day: F.lower(C.strip(day))).alias("_days"))
    weekday = F.element_at(F.array(*map(F.lit, WEEKDAYS)), F.weekday("date_reception") + 1)
    return (receptions.join(announced, "_key", "left").join(agreed, "nom_fournisseur", "left")
            .groupBy("nom_fournisseur", F.trunc("date_reception", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("receptions"), C.count_if(_nok_note()).alias("nok"),
                 C.count_if(F.col("_announced").isNull()).alias("unannounced"),
                 C.count_if(~F.array_contains("_days", weekday)).alias("off_day"),
                 C.count_if(F.col("quai_reception") != F.col("code_quai")).alias("off_dock"),
                 F.median(F.datediff("date_reception", C.utc_date("_issued"))).alias("median_delay")))
