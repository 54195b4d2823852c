"""Jobs for master-data resolution, entitlements, constraints and extraction context."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions import columns as C
from dockflow.operators import access as AC
from dockflow.operators import changes as CH
from dockflow.operators import constraints
from dockflow.operators import filters as flt
from dockflow.operators import listings as L
from dockflow.operators import extraction as X
from dockflow.operators import matching as M
from dockflow.operators import notify as N
from dockflow.plans.reports import REPORT_DAY
from dockflow.session import ensure_utc
from dockflow.sources.tables import Tables

# Known docks of the site, in vocabulary order.
DOCKS = ["Q01", "Q02", "Q03N", "Q07S", "QEXT"]
# Dock used when a note names none and its party has no protocol dock.
KNOWN_DOCKS = [*DOCKS, "B15", "Q04"]
DEFAULT_DOCK = "B15"


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    ensure_utc(spark)
    return Tables(spark, tables_dir)


def _vocabulary(spark: SparkSession, entries: list[str]) -> DataFrame:
    return spark.createDataFrame([(e, i) for i, e in enumerate(entries)], "entry string, position int")


def match_party(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Machine-read supplier texts of the accuracy log resolved to supplier labels."""
    t = _tables(spark, tables_dir)
    probes = (t.qualite_extraction.where(F.col("champ") == "tiers")
              .select(F.col("valeur_ia").alias("probe")))
    suppliers = t.base_tiers.where(F.col("type_tiers") == "FOURNISSEUR").select("name")
    return M.match_party(probes, suppliers)


def match_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Free-text docks of the notes snapped to the dock vocabulary."""
    t = _tables(spark, tables_dir)
    probes = t.suivi_bl.select(F.col("quai_reception").alias("probe"))
    return M.match_value(probes, _vocabulary(spark, DOCKS))


def recent_advices_per_party(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 200 most recently integrated numbers of each party and direction."""
    return M.recent_advices_per_party(_tables(spark, tables_dir).base_desadv)


def match_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Machine-read note numbers of the accuracy log resolved to their party's recent advice numbers.

    The note of a log row is the one whose stripped, upper-cased number equals
    the row's upper-cased number; its direction is VENTE for shipment types,
    else ACHAT.
    """
    t = _tables(spark, tables_dir)
    rows = t.qualite_extraction.where(F.col("champ") == "numero_bl").select(
        "id", F.col("valeur_ia").alias("probe"), F.upper("numero_bl").alias("_key"))
    notes = (t.suivi_bl.select(F.upper(C.strip(F.col("numero_bl"))).alias("_key"), "id_bl",
                               F.col("nom_fournisseur").alias("party"), C.direction_default_purchase().alias("sens"))
             .groupBy("_key").agg(F.min_by(F.struct("party", "sens"), "id_bl").alias("n"))
             .select("_key", F.col("n.party").alias("party"), F.col("n.sens").alias("sens")))
    probes = rows.join(notes, "_key", "left").select(F.col("id").alias("key"), "probe", "party", "sens")
    out = M.match_number(probes, M.recent_advices_per_party(t.base_desadv))
    return out.select(F.col("key").alias("id"), "probe", "matched")


def default_dock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dock of each note: given, else the party's protocol dock, else the default; NULL if unknown."""
    t = _tables(spark, tables_dir)
    docks = spark.createDataFrame([(d,) for d in KNOWN_DOCKS], "code_quai string")
    return M.default_dock(t.suivi_bl, t.pla.select("nom_fournisseur", "code_quai"), docks, DEFAULT_DOCK)


def primary_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The smallest site address of each party; NULL for a party without sites."""
    t = _tables(spark, tables_dir)
    return t.base_tiers.select(F.col("name").alias("nom_fournisseur")).join(
        M.primary_address(t.sites_logistiques), "nom_fournisseur", "left")


def view_permissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Access level of every user on every administration view."""
    return AC.view_permissions(_tables(spark, tables_dir).roles_utilisateurs)


def allowed_operations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operation types each user may create."""
    return AC.allowed_operations(_tables(spark, tables_dir).roles_utilisateurs)


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking the operational schema's rules."""
    t = _tables(spark, tables_dir)
    return constraints.violations({name: getattr(t, name) for name in (
        "suivi_bl", "pieces_jointes_bl", "base_tiers", "base_desadv", "portefeuilles", "roles_utilisateurs")})


def extraction_requests(spark: SparkSession, tables_dir: str, as_of=REPORT_DAY) -> DataFrame:
    """Per live reception of the month: first four non-empty pages and the party's recent numbers."""
    t = _tables(spark, tables_dir)
    notes = flt.filter_notes(t.suivi_bl, flt.NoteFilter(types=[C.RECEPTION], period=flt.month_to_date(as_of))).select(
        "id_bl", "nom_fournisseur")
    pages = L.ordered_page_ids(t.pieces_jointes_bl.join(notes.select("id_bl"), "id_bl", "left_semi"),
                               non_empty_only=True).select("id_bl", F.slice("page_ids", 1, 4).alias("page_ids"))
    recent = M.recent_advices_per_party(t.base_desadv).where(F.col("sens") == C.PURCHASE)
    context = (recent.groupBy("nom_fournisseur")
               .agg(F.array_sort(F.collect_list(F.struct("rank", "numero_bl"))).alias("_r"))
               .select("nom_fournisseur", F.transform("_r", lambda r: r["numero_bl"]).alias("number_context")))
    empty = F.array().cast("array<string>")
    return (notes.join(pages, "id_bl", "left").join(context, "nom_fournisseur", "left")
            .select("id_bl", F.coalesce("page_ids", empty).alias("page_ids"), F.lit("Fournisseur").alias("party_kind"),
                    F.coalesce("number_context", empty).alias("number_context")))


def notification_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chat card and flat JSON body of each pending notification."""
    return N.notification_payloads(L.pending_notifications(_tables(spark, tables_dir).notifications))


def note_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit events of every note, newest first, from the journal backfilled off the notes' own stamps."""
    notes = _tables(spark, tables_dir).suivi_bl
    return L.note_history(CH.audit_from_note_stamps(notes), notes)


def parse_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fields that the model read for each draft, one row per response kept, by what the call sent along."""
    responses = X.recorded_responses(_tables(spark, tables_dir).brouillons_bl)
    return X.parse_responses(responses).drop("response", "sens")
