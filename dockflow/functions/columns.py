"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls Python per row.
"""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Operation types of a delivery note and the direction each one belongs to.
RECEPTION, EXPEDITION = "RECEPTION", "EXPEDITION"
ARCHIVE_RECEPTION, ARCHIVE_EXPEDITION = "ARCHIVAGE_RECEPTION", "ARCHIVAGE_EXPEDITION"
PURCHASE_TYPES = [RECEPTION, ARCHIVE_RECEPTION]
SALE_TYPES = [EXPEDITION, ARCHIVE_EXPEDITION]
OPERATION_TYPES = [RECEPTION, EXPEDITION, ARCHIVE_RECEPTION, ARCHIVE_EXPEDITION]
PURCHASE, SALE = "ACHAT", "VENTE"

# Display labels of the operation types, as printed in listings and exports.
OPERATION_LABELS = {
    RECEPTION: "Nouvelle réception",
    EXPEDITION: "Nouvelle expédition",
    ARCHIVE_RECEPTION: "Archivage d'un ancien BL réception",
    ARCHIVE_EXPEDITION: "Archivage d'un ancien BL expédition",
}

# The nine entry-time slots of a day, in order.
TIME_SLOTS = ["00h-06h", "06h-08h", "08h-10h", "10h-12h", "12h-14h", "14h-16h", "16h-18h", "18h-20h", "20h-00h"]

# Note status codes and EDI status texts.
STATUS_OK, STATUS_NOK = "1", "0"
EDI_OK, EDI_NOK = "OK", "EDI NOK"

# Placeholder shown for a missing party, dock or date.
DASH = "—"

# White space as Python's str.strip() sees it: Unicode White_Space plus the
# four ASCII information separators.
_WS = r"[\s\x1c-\x1f]"
_STRIP_PATTERN = rf"(?U)^{_WS}+|{_WS}+$"


def is_deleted(col: str = "est_supprime") -> Column:
    """Soft-deleted: the flag is true (NULL reads as false)."""
    return F.coalesce(F.col(col), F.lit(False))


def is_live(col: str = "est_supprime") -> Column:
    """A live note is one whose deletion flag is NULL or false."""
    return ~is_deleted(col)


def strip(c: Column) -> Column:
    """Remove surrounding white space like Python's ``str.strip``."""
    return F.regexp_replace(c, _STRIP_PATTERN, "")


def direction_strict(type_col: str = "type_operation") -> Column:
    """ACHAT for purchase types, VENTE for sale types, NULL for anything else."""
    t = F.col(type_col)
    return F.when(t.isin(PURCHASE_TYPES), F.lit(PURCHASE)).when(t.isin(SALE_TYPES), F.lit(SALE))


def direction_default_purchase(type_col: str = "type_operation") -> Column:
    """VENTE for sale types, ACHAT otherwise (NULL and unknown types included)."""
    return F.when(F.col(type_col).isin(SALE_TYPES), F.lit(SALE)).otherwise(F.lit(PURCHASE))


def direction_default_sale(type_col: str = "type_operation") -> Column:
    """ACHAT for purchase types, VENTE otherwise (NULL and unknown types included).

    This is the rule of the reconciliation flag, which differs on purpose from
    :func:`direction_default_purchase`.
    """
    return F.when(F.col(type_col).isin(PURCHASE_TYPES), F.lit(PURCHASE)).otherwise(F.lit(SALE))


def operation_label(type_col: str = "type_operation") -> Column:
    """Display label of an operation type; other values are kept, NULL stays NULL."""
    t = F.col(type_col)
    expr = None
    for code, label in OPERATION_LABELS.items():
        expr = (F.when(t == code, F.lit(label)) if expr is None else expr.when(t == code, F.lit(label)))
    return expr.otherwise(t)


def like_pattern(text: str) -> str:
    """SQL LIKE pattern for 'contains' on lower-cased text.

    The input stays unescaped, so ``%`` and ``_`` are wildcards.  A backslash
    escapes the next character; before an ordinary character it is dropped,
    which is what it means there, and a trailing one is dropped too.
    """
    lowered = text.lower()
    cleaned = re.sub(r"\\([^%_\\])", r"\1", lowered)
    if cleaned.endswith("\\") and not cleaned.endswith("\\\\"):
        cleaned = cleaned[:-1]
    return f"%{cleaned}%"


def contains(col: Column | str, text: str, literal: bool = False) -> Column:
    """'Contains' test of the searches: lower-cased LIKE, or a literal substring test.

    A NULL column never matches.
    """
    c = F.lower(F.col(col) if isinstance(col, str) else col)
    if literal:
        return F.coalesce(c.contains(text.lower()), F.lit(False))
    return F.coalesce(c.like(like_pattern(text)), F.lit(False))


def regex_contains(col: Column | str, pattern: str) -> Column:
    """'Contains' of the dashboard filters: a regular expression on lower-cased text."""
    c = F.lower(F.col(col) if isinstance(col, str) else col)
    return F.coalesce(c.rlike(pattern.lower()), F.lit(False))


def percent_half_even(numerator: Column, denominator: Column) -> Column:
    """100 x numerator / denominator rounded half to even to an integer; NULL when the denominator is 0."""
    return F.when(denominator > 0, F.bround(F.lit(100.0) * numerator / denominator, 0).cast("int"))


def percent_raw(numerator: Column, denominator: Column) -> Column:
    """100 x numerator / denominator, unrounded; NULL when the denominator is 0."""
    return F.when(denominator > 0, F.lit(100.0) * numerator / denominator)


def percent_half_up_1(numerator: Column, denominator: Column) -> Column:
    """100 x numerator / denominator rounded half up to one decimal, computed in decimal."""
    ratio = numerator.cast("decimal(20,0)") * F.lit(100) / denominator.cast("decimal(20,0)")
    return F.when(denominator > 0, F.round(ratio, 1).cast("double"))


def count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def local_hour(ts: Column | str, time_zone: str) -> Column:
    """Hour of an instant on the wall clock of ``time_zone`` (session in UTC)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.hour(F.from_utc_timestamp(c, time_zone))


def time_slot(hour: Column) -> Column:
    """Entry-time slot of a local hour: 00h-06h, seven two-hour slots from 06h-08h to 18h-20h, 20h-00h."""
    start = hour - hour % 2
    return (F.when(hour < 6, F.lit(TIME_SLOTS[0]))
            .when(hour >= 20, F.lit(TIME_SLOTS[-1]))
            .otherwise(F.format_string("%02dh-%02dh", start, start + 2)))


def iso_text(ts: Column) -> Column:
    """An instant as 'YYYY-MM-DD HH:MM:SS[.ffffff]+00:00' (fraction only when non-zero), UTC session."""
    base = F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
    micros = F.unix_micros(ts) % 1_000_000
    frac = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.when(ts.isNotNull(), F.concat(base, frac, F.lit("+00:00")))


def party_code(code: Column) -> Column:
    """Normalised party code: ASCII letters and digits only, upper-cased."""
    return F.upper(F.regexp_replace(code, "[^A-Za-z0-9]", ""))


def split_party_label(label: Column) -> tuple[Column, Column]:
    """Split ``CODE : NAME`` at the first ':' into (normalised code, stripped name).

    Without ':' the code is '' and the whole label is the name.
    """
    parts = F.split(label, ":", 2)
    has_colon = F.size(parts) > 1
    code = F.when(has_colon, party_code(F.get(parts, 0))).otherwise(F.lit(""))
    name = strip(F.when(has_colon, F.get(parts, 1)).otherwise(label))
    return code, name


def status_is_nok(text: Column) -> Column:
    """Hand-written status: true when it says NOK, false when it says OK, else NULL.

    'EDI' is removed first, so 'EDI NOK' is NOK and 'EDI OK' is OK; 'NOT OK' reads as OK.
    """
    cleaned = strip(F.replace(F.upper(strip(text)), F.lit("EDI"), F.lit("")))
    return (F.when(cleaned.isNull() | (cleaned == ""), F.lit(None).cast("boolean"))
            .when(cleaned.contains("NOK"), F.lit(True))
            .when(cleaned.contains("OK"), F.lit(False)))


def parse_iso_date(text: Column) -> Column:
    """Date from the first ten characters when they read 'YYYY-MM-DD' or 'YYYYMMDD' and name a real day."""
    head = F.substring(text, 1, 10)
    year_ok = ~head.startswith("0000")
    return (F.when(head.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & year_ok, F.try_to_date(head, "yyyy-MM-dd"))
            .when(head.rlike("^[0-9]{8}$") & year_ok, F.try_to_date(head, "yyyyMMdd")))


_NULL_WORDS = ["nan", "none", "nat"]


def normalize_cell(c: Column) -> Column:
    """Text of a cell, stripped; NULL and the words nan, none, nat (any case) become ''."""
    s = strip(c.cast("string"))
    return F.when(s.isNull() | F.lower(s).isin(_NULL_WORDS), F.lit("")).otherwise(s)


def date_lit(d: date | None) -> Column:
    return F.lit(d).cast("date") if d is not None else F.lit(None).cast("date")
