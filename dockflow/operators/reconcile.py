"""Reconciling delivery notes with dispatch advices, and merging ERP output.

Notes and advices match on the upper-cased number (no trimming) and the
direction.  Advice keys are case-sensitive, so ``bl-1`` and ``BL-1`` can both
exist: every join below goes against the *distinct* upper-cased keys, or is a
semi / anti join, so a note is never duplicated by case variants.

Three direction rules coexist on purpose: the gap lists ignore unknown types,
the reconciliation flag reads them as sales (see ``columns``).
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions import columns as C


def advice_keys(advices: DataFrame) -> DataFrame:
    """Distinct (upper-cased number, direction) of the advices."""
    return advices.select(F.upper("numero_bl").alias("_key"), F.col("sens").alias("_sens")).distinct()


def live_note_keys(notes: DataFrame) -> DataFrame:
    """Distinct (upper-cased number, direction) of live notes of a known direction."""
    return (notes.where(C.is_live())
            .select(F.upper("numero_bl").alias("_key"), C.direction_strict().alias("_sens"))
            .where(F.col("_sens").isNotNull()).distinct())


def notes_without_advice(notes: DataFrame, advices: DataFrame) -> DataFrame:
    """Live notes of each direction with no advice of that direction under the same number.

    Advices cancel a gap whatever their party, dates or status.
    """
    live = notes.where(C.is_live()).withColumn("sens", C.direction_strict()).where(F.col("sens").isNotNull())
    keys = advice_keys(advices)
    gaps = live.join(keys, (F.upper(live.numero_bl) == keys._key) & (live.sens == keys._sens), "left_anti")
    return gaps.select("sens", "id_bl", "numero_bl", "date_reception", "nom_fournisseur", "saisie_par", "saisie_le")


def advices_without_note(notes: DataFrame, advices: DataFrame) -> DataFrame:
    """Advices with no live note of their direction under the same number (case variants apart)."""
    keys = live_note_keys(notes)
    adv = advices.where(F.col("sens").isin(C.PURCHASE, C.SALE))
    gaps = adv.join(keys, (F.upper(adv.numero_bl) == keys._key) & (adv.sens == keys._sens), "left_anti")
    return gaps.select("sens", "numero_bl", "nom_fournisseur", "integrationdate", "statut_edi")


def gap_summary(notes: DataFrame, advices: DataFrame) -> DataFrame:
    """Sizes of both gap lists per direction; both directions always appear."""
    spark = notes.sparkSession
    directions = spark.createDataFrame([(C.PURCHASE,), (C.SALE,)], "sens string")
    n = notes_without_advice(notes, advices).groupBy("sens").agg(F.count(F.lit(1)).alias("notes_without_advice"))
    a = advices_without_note(notes, advices).groupBy("sens").agg(F.count(F.lit(1)).alias("advices_without_note"))
    return (directions.join(n, "sens", "left").join(a, "sens", "left")
            .select("sens", F.coalesce("notes_without_advice", F.lit(0)).cast("bigint").alias("notes_without_advice"),
                    F.coalesce("advices_without_note", F.lit(0)).cast("bigint").alias("advices_without_note")))


def gaps_by_party(notes: DataFrame, advices: DataFrame) -> DataFrame:
    """Gap counts per direction and party ('—' for a missing party)."""
    party = F.coalesce(F.col("nom_fournisseur"), F.lit(C.DASH)).alias("party")
    n = notes_without_advice(notes, advices).select("sens", party, F.lit(1).alias("n"), F.lit(0).alias("a"))
    a = advices_without_note(notes, advices).select("sens", party, F.lit(0).alias("n"), F.lit(1).alias("a"))
    return (n.unionByName(a).groupBy("sens", "party")
            .agg(F.sum("n").cast("bigint").alias("notes_without_advice"),
                 F.sum("a").cast("bigint").alias("advices_without_note")))


def gap_repairs(notes: DataFrame, advices: DataFrame) -> DataFrame:
    """Unmatched notes and advices whose numbers differ only in case, spaces and punctuation."""
    def bare(number: str) -> F.Column:
        return F.upper(F.regexp_replace(number, "[^A-Za-z0-9]", ""))

    n = notes_without_advice(notes, advices).select(
        "sens", "id_bl", F.col("numero_bl").alias("numero_note"), F.col("nom_fournisseur").alias("_party"),
        bare("numero_bl").alias("_bare")).where("_bare != ''")
    a = advices_without_note(notes, advices).select(
        "sens", F.col("numero_bl").alias("numero_advice"), F.col("nom_fournisseur").alias("_advised"),
        bare("numero_bl").alias("_bare")).where("_bare != ''")
    return n.join(a, ["sens", "_bare"]).select(
        "sens", "id_bl", "numero_note", "numero_advice",
        F.coalesce(F.col("_party") == F.col("_advised"), F.lit(False)).alias("same_party"))


def manager_gaps(notes: DataFrame, advices: DataFrame, portfolios: DataFrame, first: date, last: date) -> DataFrame:
    """Each manager's unmatched notes and advices of a period, both days included.

    Period and portfolio limit only what is reported: any advice or note
    closes a gap.
    """
    n = notes_without_advice(notes, advices).select(
        F.lit("note").alias("kind"), "sens", "numero_bl", "id_bl", "nom_fournisseur",
        F.col("date_reception").alias("day"))
    a = advices_without_note(notes, advices).select(
        F.lit("advice").alias("kind"), "sens", "numero_bl", F.lit(None).cast("string").alias("id_bl"),
        "nom_fournisseur", F.col("integrationdate").alias("day"))
    gaps = n.unionByName(a).where(F.col("day").between(C.date_lit(first), C.date_lit(last)))
    return (gaps.join(portfolios.select("code_gestionnaire", "nom_fournisseur").distinct(), "nom_fournisseur")
            .select("code_gestionnaire", "kind", "sens", "numero_bl", "id_bl", "nom_fournisseur", "day"))


def mark_reconciled(notes: DataFrame, advices: DataFrame, run_time: datetime) -> DataFrame:
    """Flag notes (deleted included) that have an advice of their direction; never clear a flag.

    Returns every note with all its columns, the two flag columns updated,
    plus ``newly_flagged``.  The advice side is reduced to distinct keys, so
    several advices give one row.
    """
    keys = advice_keys(advices).withColumn("_has", F.lit(True))
    joined = notes.join(
        keys, (F.upper(notes.numero_bl) == keys._key) & (C.direction_default_sale() == keys._sens), "left")
    newly = (~F.coalesce(F.col("desadv_rapproche"), F.lit(False))) & F.coalesce(F.col("_has"), F.lit(False))
    out = joined.withColumn("newly_flagged", newly)
    cols = []
    for c in notes.columns:
        if c == "desadv_rapproche":
            cols.append(F.when(F.col("newly_flagged"), F.lit(True)).otherwise(F.col(c)).alias(c))
        elif c == "desadv_rapproche_le":
            cols.append(F.when(F.col("newly_flagged"), F.lit(run_time).cast("timestamp")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return out.select(*cols, "newly_flagged")


def dedupe_advices(advices: DataFrame) -> DataFrame:
    """One advice per exact (number, direction): the most recently issued.

    Ties: smallest party, then greatest integration date, then greatest
    status, NULLs lowest.  ``row_number() == 1`` is planned with a group limit
    that trims each partition before the shuffle.
    """
    w = Window.partitionBy("numero_bl", "sens").orderBy(
        F.col("issuedatetime").desc_nulls_last(), F.col("nom_fournisseur").asc_nulls_last(),
        F.col("integrationdate").desc_nulls_last(), F.col("statut_edi").desc_nulls_last())
    return (advices.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .select(*advices.columns))


def party_from_advice(notes: DataFrame, advices: DataFrame) -> DataFrame:
    """For each note of a known direction, the smallest party advised under its number, ignoring case."""
    n = notes.select("id_bl", F.upper("numero_bl").alias("_key"), C.direction_strict().alias("sens")).where(
        F.col("sens").isNotNull())
    a = (advices.groupBy(F.upper("numero_bl").alias("_key"), F.col("sens"))
         .agg(F.min("nom_fournisseur").alias("advice_party")))
    return n.join(a, ["_key", "sens"], "left").select("id_bl", "sens", "advice_party")


def merge_parties(parties: DataFrame, suppliers: DataFrame, customers: DataFrame) -> DataFrame:
    """Party table with missing ERP labels added; existing beats supplier, supplier beats customer.

    ``suppliers`` and ``customers`` carry a ``name`` column.  Returns
    ``name, type_tiers, inserted``; a second run inserts nothing.
    """
    existing = parties.select("name", "type_tiers", F.lit(False).alias("inserted"))
    new_sup = (suppliers.select("name").distinct().join(parties.select("name"), "name", "left_anti")
               .select("name", F.lit("FOURNISSEUR").alias("type_tiers"), F.lit(True).alias("inserted")))
    known = parties.select("name").unionByName(suppliers.select("name"))
    new_cust = (customers.select("name").distinct().join(known, "name", "left_anti")
                .select("name", F.lit("CLIENT").alias("type_tiers"), F.lit(True).alias("inserted")))
    return existing.unionByName(new_sup).unionByName(new_cust)


def merge_advices(target: DataFrame, source: DataFrame) -> DataFrame:
    """Upsert purchase advices: a known (number, 'ACHAT') takes only the source status, even NULL.

    Returns every target row (``action`` 'updated' or 'unchanged') and each new
    source row (``action`` 'inserted').  Nothing is deleted.
    """
    src = source.select(F.col("numero_bl").alias("_src_num"), F.col("statut_edi").alias("_src_status"),
                        F.lit(True).alias("_matched"))
    t = target.join(src, (target.numero_bl == src._src_num) & (target.sens == C.PURCHASE), "left")
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    kept = t.select(
        "numero_bl", "nom_fournisseur", "sens", "issuedatetime", "integrationdate",
        F.when(matched, F.col("_src_status")).otherwise(F.col("statut_edi")).alias("statut_edi"),
        F.when(matched, F.lit("updated")).otherwise(F.lit("unchanged")).alias("action"))
    purchases = target.where(F.col("sens") == C.PURCHASE).select("numero_bl")
    inserted = source.join(purchases, "numero_bl", "left_anti").select(
        "numero_bl", "nom_fournisseur", F.lit(C.PURCHASE).alias("sens"), "issuedatetime", "integrationdate",
        "statut_edi", F.lit("inserted").alias("action"))
    return kept.unionByName(inserted)
