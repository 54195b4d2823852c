"""Preparing the ERP extracts: EDI messages, purchase orders, customers, advices.

The ERP keeps one row per version of an EDI message and one row per item
line; an advice is the latest purchase message of a delivery-note number,
joined to the supplier of the purchase orders its lines point at.

Scale notes.  "Latest per key" is a grouped ``max`` over a struct whose first
fields are the ordering keys: it aggregates map-side before the shuffle, so a
reference with very many versions costs one partial row per task instead of
one shuffled row per version.  Item lines are the largest table and one
framework order carries about a tenth of them: lines are reduced to distinct
(message, order) pairs before any join, and AQE splits the skewed join
partition of that order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.functions import columns as C

PURCHASE_MESSAGE_TYPE = "DespatchAdvice-Purchase"
ORDER_PREFIX = "CO"
# EDI message states and the status they mean.
STATE_OK, STATE_NOK = 2, 3


def edi_status(state: Column) -> Column:
    """'OK' for state 2, 'EDI NOK' for state 3, else NULL (including text that is not an integer)."""
    n = state.try_cast("int")
    return F.when(n == STATE_OK, F.lit(C.EDI_OK)).when(n == STATE_NOK, F.lit(C.EDI_NOK))


def is_purchase_message() -> Column:
    ref = F.col("documentreference1")
    return (F.col("messagetype") == PURCHASE_MESSAGE_TYPE) & ref.isNotNull() & (ref != "")


def edi_decode(messages: DataFrame) -> DataFrame:
    """Purchase dispatch-advice messages with decoded status and UTC integration date.

    The reference is kept as is: no trimming, case kept; every version stays.
    """
    return messages.where(is_purchase_message()).select(
        "recid",
        F.col("documentreference1").alias("numero_bl"),
        "issuedatetime",
        C.utc_date("integrationdate").alias("integrationdate"),
        edi_status(F.col("messagestate")).alias("statut_edi"),
    )


def latest_per_reference(decoded: DataFrame) -> DataFrame:
    """Latest version of each reference: greatest issue time (NULL lowest), then greatest recid.

    Struct ordering puts NULL first, so ``max`` skips a NULL issue time
    whenever another version has one; the map-side partial aggregation keeps
    the shuffle at one row per reference and task.
    """
    best = F.max(F.struct("issuedatetime", "recid", "integrationdate", "statut_edi")).alias("m")
    return decoded.groupBy("numero_bl").agg(best).select(
        "numero_bl", F.col("m.recid").alias("recid"), F.col("m.issuedatetime").alias("issuedatetime"),
        F.col("m.integrationdate").alias("integrationdate"), F.col("m.statut_edi").alias("statut_edi"))


def latest_edi_message(messages: DataFrame) -> DataFrame:
    """Latest purchase message per exact reference."""
    return latest_per_reference(edi_decode(messages))


def purchase_orders(purch: DataFrame) -> DataFrame:
    """Purchase orders usable for advices ('CO…', account and name set) with the label 'account : name'."""
    return purch.where(
        F.col("purchid").startswith(ORDER_PREFIX) & F.col("orderaccount").isNotNull() & F.col("purchname").isNotNull()
    ).select("purchid", "orderaccount", "purchname",
             F.concat_ws(" : ", "orderaccount", "purchname").alias("supplier"))


def erp_suppliers(purch: DataFrame) -> DataFrame:
    """Distinct supplier labels of the usable purchase orders; a renamed account yields two."""
    return purchase_orders(purch).select(F.col("supplier").alias("name")).distinct()


def erp_customers(sales: DataFrame) -> DataFrame:
    """One label 'account : name' per customer account, from its greatest sales id (text order).

    Two aggregations: the smallest label per (account, sales id), then the
    greatest sales id per account; both combine map-side.
    """
    usable = sales.where(F.col("custaccount").isNotNull() & F.col("salesname").isNotNull()).select(
        "custaccount", "salesid", F.concat_ws(" : ", "custaccount", "salesname").alias("label"))
    per_order = usable.groupBy("custaccount", "salesid").agg(F.min("label").alias("label"))
    best = per_order.groupBy("custaccount").agg(F.max(F.struct("salesid", "label")).alias("m"))
    return best.select("custaccount", F.col("m.label").alias("name"))


def order_links(lines: DataFrame) -> DataFrame:
    """Distinct (message, order) pairs of the item lines that point at a 'CO' order."""
    return (lines.where(F.col("purchordernum").startswith(ORDER_PREFIX))
            .select("documentref", "purchordernum").distinct())


def message_suppliers(lines: DataFrame, purch: DataFrame) -> DataFrame:
    """Distinct (message recid, supplier label) pairs through the usable purchase orders."""
    orders = purchase_orders(purch).select("purchid", "supplier").distinct()
    links = order_links(lines)
    return (links.join(orders, links.purchordernum == orders.purchid, "inner")
            .select("documentref", "supplier").distinct())


def erp_advices(messages: DataFrame, lines: DataFrame, purch: DataFrame) -> DataFrame:
    """One purchase advice per number: the latest message, with the smallest supplier label of its lines.

    The latest message is chosen before the joins, so a number whose latest
    version has no line on a usable order gives no advice.
    """
    return advices_from_latest(latest_edi_message(messages), lines, purch)


def advices_from_latest(latest: DataFrame, lines: DataFrame, purch: DataFrame) -> DataFrame:
    """Advices from an already reduced latest-message table (``numero_bl, recid, ...``)."""
    supplier = (message_suppliers(lines, purch).groupBy("documentref")
                .agg(F.min("supplier").alias("nom_fournisseur")))
    return latest.join(supplier, latest.recid == supplier.documentref, "inner").select(
        "numero_bl", "nom_fournisseur", "issuedatetime", "integrationdate", "statut_edi")


def ambiguous_advices(messages: DataFrame, lines: DataFrame, purch: DataFrame) -> DataFrame:
    """Numbers whose latest message points at orders of two or more suppliers.

    ``suppliers`` is the sorted set of labels and ``chosen`` its first, the
    label the advice keeps.  The set is bounded by the lines of one message.
    """
    latest = latest_edi_message(messages).select("numero_bl", "recid")
    pairs = message_suppliers(lines, purch)
    per_message = (pairs.groupBy("documentref").agg(F.array_sort(F.collect_set("supplier")).alias("suppliers"))
                   .where(F.size("suppliers") >= 2))
    return latest.join(per_message, latest.recid == per_message.documentref, "inner").select(
        "numero_bl", "suppliers", F.col("suppliers")[0].alias("chosen"))
