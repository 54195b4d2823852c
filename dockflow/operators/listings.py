"""Listings: search pages, sorted reports, journals, page lists and note dossiers.

Top-k listings use ``orderBy().limit()``, which Spark plans as a bounded
``TakeOrderedAndProject``; the rank is numbered over those k rows only.  A
full sorted listing numbers rows without a single-partition window: the sort
is range-partitioned, each partition numbers its rows locally and a tiny table
of per-partition counts gives the offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions import columns as C
from dockflow.operators import filters as flt
from dockflow.operators.analytics import page_counts
from dockflow.operators.filters import NoteFilter
from dockflow.session import materialize, new_run_dir

_PARTITION_SHIFT = 33  # monotonically_increasing_id = partition index << 33 | row number in partition


def numbered(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Sort ``df`` and number the rows 1..n in that order, distributed.

    The sorted rows are written once with their partition and place in it.
    Both the partitions' sizes and the rows are read from there: a second sort
    could draw other boundaries between partitions.
    """
    spark = df.sparkSession
    placed = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    placed = materialize(placed, f"{new_run_dir(spark, 'numbered')}/sorted").withColumn(
        "_pid", F.shiftright("_mid", _PARTITION_SHIFT))
    offsets = placed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n")).select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"))
    position = F.col("_offset") + F.col("_mid") - F.shiftleft("_pid", _PARTITION_SHIFT) + 1
    return placed.join(F.broadcast(offsets), "_pid").withColumn(name, position).drop("_mid", "_pid", "_offset")


def search_order() -> list[Column]:
    """Search order: newest entry first (NULL entry times first), then id."""
    return [F.col("saisie_le").desc_nulls_first(), F.col("id_bl").asc()]


def search_notes(notes: DataFrame, criteria: NoteFilter, page: int = 1, page_size: int = 50,
                 portfolios: DataFrame | None = None) -> DataFrame:
    """One page of a note search with the total match count and the page count.

    A page below 1 reads as 1.  Rows are a top-k of ``page * page_size``;
    the total is a separate count joined on a one-row key.
    """
    page = max(1, page)
    scope = flt.filter_notes(notes, criteria, portfolios).select(
        "id_bl", "numero_bl", "saisie_le", "nom_fournisseur")
    order = search_order()
    top = scope.orderBy(*order).limit(page * page_size)
    ranked = top.select("*", F.row_number().over(Window.orderBy(*order)).alias("_rn"))
    rows = ranked.where(F.col("_rn") > (page - 1) * page_size).select(
        (F.col("_rn") - (page - 1) * page_size).cast("int").alias("position"), "id_bl", "numero_bl",
        "saisie_le", "nom_fournisseur", F.lit(1).alias("_one"))
    total = scope.agg(F.count(F.lit(1)).alias("total")).select(
        "total", F.greatest(F.lit(1), F.ceil(F.col("total") / F.lit(page_size))).cast("int").alias("page_count"),
        F.lit(1).alias("_one"))
    return rows.join(F.broadcast(total), "_one").drop("_one")


#: Positions in one folder of a stored search.
RANGE_SIZE = 1_000_000


def store_search(notes: DataFrame, criteria: NoteFilter, path: str, portfolios: DataFrame | None = None) -> DataFrame:
    """All matches of a search, numbered in search order and written once for ``stored_page``.

    Every folder holds a range of positions, sorted, so that any page reads the
    part of one or two folders that it lies in.
    """
    scope = flt.filter_notes(notes, criteria, portfolios).select("id_bl", "numero_bl", "saisie_le", "nom_fournisseur")
    placed = numbered(scope, search_order(), "place").withColumn(
        "range", F.floor((F.col("place") - 1) / RANGE_SIZE).cast("long"))
    return materialize(placed.repartitionByRange("place").sortWithinPartitions("range", "place"), path, ["range"])


def stored_page(stored: DataFrame, page: int | None = 1, page_size: int = 50) -> DataFrame:
    """A page of a stored search, with the columns of ``search_notes``; None asks for the last page."""
    total = stored.count()
    page_count = max(1, -(-total // page_size))
    before = (max(1, page_count if page is None else page) - 1) * page_size
    ranges = [before // RANGE_SIZE, (before + page_size - 1) // RANGE_SIZE]
    return (stored.where(F.col("range").between(*ranges) & F.col("place").between(before + 1, before + page_size))
            .select((F.col("place") - before).cast("int").alias("position"), "id_bl", "numero_bl", "saisie_le",
                    "nom_fournisseur", F.lit(total).cast("long").alias("total"),
                    F.lit(page_count).cast("int").alias("page_count")))


def sort_listing(notes: DataFrame, column: str, descending: bool, previous: list[Column] | None = None
                 ) -> DataFrame:
    """Stable listing sort on ``column`` with NULLs last either way, then the previous order."""
    c = F.col(column)
    key = c.desc_nulls_last() if descending else c.asc_nulls_last()
    return numbered(notes, [key] + list(previous if previous is not None else search_order()))


def latest_rows(df: DataFrame, n: int, journal: str) -> DataFrame:
    """Newest ``n`` rows of a journal by creation time then id, ranked from 1."""
    order = [F.col("cree_le").desc(), F.col("id").desc()]
    top = df.select("id", "cree_le").orderBy(*order).limit(n)
    return top.select(F.lit(journal).alias("journal"), F.row_number().over(Window.orderBy(*order)).cast("int")
                      .alias("rank"), "id", "cree_le")


def latest_journal(notifications: DataFrame, quality: DataFrame, notifications_n: int = 200,
                   quality_n: int = 500) -> DataFrame:
    """Newest notifications and extraction-quality rows."""
    return latest_rows(notifications, notifications_n, "notifications").unionByName(
        latest_rows(quality, quality_n, "qualite_extraction"))


def note_history(audit: DataFrame, notes: DataFrame) -> DataFrame:
    """Audit events of the chosen notes, newest first, then by event key."""
    chosen = notes.select("id_bl").distinct()
    return (audit.join(chosen, "id_bl", "left_semi")
            .orderBy(F.col("modifie_le").desc_nulls_last(), F.col("id_bl"), F.col("event_key")))


def pending_notifications(notifications: DataFrame, n: int = 100) -> DataFrame:
    """Oldest unsent notifications, ranked 1..n."""
    pending = notifications.where(~F.col("envoyee"))
    order = [F.col("cree_le").asc(), F.col("id").asc()]
    top = pending.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "id", "type_notif",
                      "numero_bl", "message", "cree_le", "cree_par")


def status_label(col: str = "statut_bl") -> Column:
    """'OK' for status '1', otherwise 'EDI NOK' (NULL included)."""
    return F.when(F.col(col) == C.STATUS_OK, F.lit(C.EDI_OK)).otherwise(F.lit(C.EDI_NOK))


def note_listing(notes: DataFrame, pages: DataFrame) -> DataFrame:
    """Report projection of notes with labels, marks and page counts (0 if none)."""
    return notes.join(page_counts(pages), "id_bl", "left").select(
        "id_bl", "numero_bl", status_label().alias("status_label"), C.operation_label().alias("operation_label"),
        F.coalesce(F.col("desadv_rapproche"), F.lit(False)).alias("reconciled"),
        F.coalesce(F.col("est_supprime"), F.lit(False)).alias("deleted"),
        F.coalesce(F.col("_pages"), F.lit(0)).cast("bigint").alias("pages"))


def ordered_page_ids(pages: DataFrame, non_empty_only: bool = False) -> DataFrame:
    """Per note: page ids ordered by page index (NULL last) then id, and their count.

    A note has a handful of pages, so the per-note list is small; page bytes
    are never carried, only tested for emptiness when asked.
    """
    p = pages
    if non_empty_only:
        p = p.where(F.length("contenu") > 0)
    keyed = p.select("id_bl", F.struct(F.col("index_page").isNull().alias("_null_last"),
                                       F.col("index_page").alias("_idx"), F.col("id_photo").alias("_id")).alias("k"))
    return keyed.groupBy("id_bl").agg(F.array_sort(F.collect_list("k")).alias("_ks")).select(
        "id_bl", F.transform("_ks", lambda k: k["_id"]).alias("page_ids"),
        F.size("_ks").cast("int").alias("page_count"))


def pages_by_note(chosen: DataFrame, pages: DataFrame) -> DataFrame:
    """Ordered page ids and count of the chosen notes that have pages."""
    ids = chosen.select("id_bl").distinct()
    return ordered_page_ids(pages.select("id_bl", "index_page", "id_photo").join(ids, "id_bl", "left_semi"))


def _who_when(who: str, when: str) -> Column:
    return F.concat(F.coalesce(F.col(who), F.lit(C.DASH)), F.lit(" · "),
                    F.coalesce(C.iso_text(F.col(when)), F.lit(C.DASH)))


def dossier_export(notes: DataFrame, pages: DataFrame) -> DataFrame:
    """One archive record per note: ten ordered label/value pairs, ordered page ids, count, file name."""
    def pair(label: Column | str, value: Column) -> Column:
        lab = F.lit(label) if isinstance(label, str) else label
        return F.struct(lab.alias("label"), value.cast("string").alias("value"))

    t = F.col("type_operation")
    party_label = F.when(t.isin(C.SALE_TYPES), F.lit("Client")).otherwise(F.lit("Fournisseur"))
    state = F.when(t == C.RECEPTION, F.when(F.col("statut_bl") == C.STATUS_OK, F.lit(C.EDI_OK))
                   .otherwise(F.lit(C.EDI_NOK))).otherwise(F.lit(C.DASH))
    meta = F.array(
        pair("Numéro de BL", F.col("numero_bl")),
        pair("Opération", C.operation_label()),
        pair("Date", F.date_format("date_reception", "yyyy-MM-dd")),
        pair("Plage horaire", F.col("plage_horaire")),
        pair(party_label, F.col("nom_fournisseur")),
        pair("Quai", F.col("quai_reception")),
        pair("État de réception", state),
        pair("Commentaire", F.col("comment_bl")),
        pair("Saisi par / le", _who_when("saisie_par", "saisie_le")),
        pair("Modifié par / le", _who_when("modifie_par", "modifie_le")),
    )
    ordered = ordered_page_ids(pages.select("id_bl", "index_page", "id_photo"))
    return notes.join(ordered, "id_bl", "left").select(
        "id_bl", F.replace(F.concat(F.lit("BL_"), F.col("numero_bl")), F.lit(" "), F.lit("_")).alias("name"),
        meta.alias("meta"),
        F.coalesce(F.col("page_ids"), F.array().cast("array<string>")).alias("page_ids"),
        F.coalesce(F.col("page_count"), F.lit(0)).cast("int").alias("page_count"))
