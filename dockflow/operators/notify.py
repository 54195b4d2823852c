"""Notification bodies: a chat card and a flat JSON object per outbox row.

Both are built with ``to_json(struct(...))`` on the executors; NULL fields of
the flat object are kept as JSON null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.functions import columns as C

# Fixed parts of the chat card.
CARD_TYPE = "MessageCard"
CARD_CONTEXT = "http://schema.org/extensions"
CARD_COLOR = "43B02A"


def _or_dash(c: Column) -> Column:
    return F.when(c.isNull() | (c == ""), F.lit(C.DASH)).otherwise(c)


def _fact(name: str, value: Column) -> Column:
    return F.struct(F.lit(name).alias("name"), value.alias("value"))


def notification_payloads(pending: DataFrame) -> DataFrame:
    """``id, card, flat`` for each notification row (``numero_bl, type_notif, message, cree_le, cree_par``)."""
    when = C.iso_text(F.col("cree_le"))
    number = F.coalesce(F.col("numero_bl"), F.lit("None"))
    section = F.struct(
        F.concat(F.lit("✅ BL "), number, F.lit(" passé de EDI NOK à OK")).alias("activityTitle"),
        F.array(_fact("Type", _or_dash(F.col("type_notif"))), _fact("Quand", when),
                _fact("Par", _or_dash(F.col("cree_par")))).alias("facts"),
        F.col("message").alias("text"))
    card = F.struct(
        F.lit(CARD_TYPE).alias("@type"), F.lit(CARD_CONTEXT).alias("@context"), F.lit(CARD_COLOR).alias("themeColor"),
        F.concat(F.lit("BL "), number, F.lit(" : EDI NOK -> OK")).alias("summary"),
        F.array(section).alias("sections"))
    flat = F.struct("numero_bl", "type_notif", "message", when.alias("cree_le"), "cree_par")
    options = {"ignoreNullFields": "false"}
    return pending.select("id", F.to_json(card, options).alias("card"), F.to_json(flat, options).alias("flat"))
