"""Finds credentials in texts by their form and by the randomness of their characters.

Three base patterns find assigned values, access keys and long hex strings.
In what they leave, every run of key characters is a candidate; the parts of
paths and assignments are candidates of their own where they are long enough.
A window of fixed width slides over a candidate, and its Shannon entropy is kept
up to date from the counts of the character that comes in and the one that goes
out.  A candidate whose best window exceeds the limit of its alphabet is a secret, unless an
allow-list pattern explains it.  Everything is built from SQL functions.

Defined results: a null text counts as empty and has no spans; repeated rows
have the same spans; positions are code points, ends exclusive.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNED = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

#: Base patterns by kind; a match fails unless the expression over ``value`` holds.
BASE = {
    "assign": (ASSIGNED, lambda value: F.char_length(F.regexp_extract(value, ASSIGNED, 2)) >= 12),
    "access": (r"AKIA[A-Z0-9]+", lambda value: F.char_length(value) >= 18),
    "hex": (r"[0-9a-f]{16,}", lambda value: F.lit(True)),
}

WINDOW = 24
#: Bits per character by alphabet, for candidates of less than 32, less than 40 and more characters.  The best window of
#: 99 % of random keys exceeds them; longer keys have more windows to choose from.
LIMITS = [
    (r"^[0-9A-Fa-f]+$", (3.05, 3.22, 3.3)),
    (r"^([a-z2-7]+|[A-Z2-7]+)$", (3.55, 3.68, 3.8)),
    (r"^([a-z0-9]+|[A-Z0-9]+)$", (3.6, 3.8, 3.85)),
    (r"^(?=.*[a-z])(?=.*[A-Z])", (3.88, 4.02, 4.1)),
]
#: For words and keys of one case that are joined by other characters; their long parts are judged by alphabet, too.
JOINED_LIMIT = 4.1
#: A long part between '/' and '=', with neighbours that look like pieces of the same base64 key.
_PIECE = r"(?=[a-z0-9+]*[A-Z])(?=[A-Z0-9+]*[a-z])(?=[A-Za-z+]*[0-9])[A-Za-z0-9+]{1,23}"
PART = (rf"(?<![A-Za-z0-9+_-])(?:{_PIECE}/){{0,9}}[A-Za-z0-9+_-]{{24,}}+"
        rf"(?:/{_PIECE}(?![A-Za-z0-9+_-])){{0,9}}={{0,2}}")
#: What is left between the long parts.
REST = r"[A-Za-z0-9+/_=-]{24,}"

#: Candidates that are no secrets: without a digit or without a letter, words with a number, UUIDs, placeholders, paths of words.
ALLOWED = [
    r"^[^0-9]*$",
    r"^[A-Za-z]+[0-9]{1,4}$",
    r"^[^A-Za-z]*$",
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    r"(?i)(?<![a-z0-9])(?=[a-z0-9]{16})[a-z0-9]*(example|sample|placeholder)|x{6}|0123456789|abcdefgh",
    r"^(?!.*[A-Za-z0-9]{13})[A-Za-z0-9]*[/_=-][A-Za-z0-9/_=-]*$",
]

#: What one more copy of a character adds to the sum of n * log2(n) over the counts n of a window.
_STEPS = [(n + 1) * math.log2(n + 1) - (n * math.log2(n) if n else 0.0) for n in range(WINDOW + 1)]


def _matches(text: Column, pattern: str) -> Column:
    """All matches of a pattern as structs (start, end, value); the gaps between them give the places."""
    values, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    none = F.expr("cast(array() as array<struct<start: int, end: int, value: string>>)")
    placed = F.aggregate(
        F.zip_with(gaps, values, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value"))),
        F.struct(F.lit(0).alias("at"), none.alias("found")),
        lambda s, x: F.when(x["value"].isNull(), s).otherwise(F.struct(
            (s["at"] + F.char_length(x["gap"]) + F.char_length(x["value"])).alias("at"),
            F.array_append(s["found"], F.struct(
                (s["at"] + F.char_length(x["gap"])).alias("start"),
                (s["at"] + F.char_length(x["gap"]) + F.char_length(x["value"])).alias("end"),
                x["value"].alias("value"))).alias("found"))),
        lambda s: s["found"])
    return F.when(F.size(values) > 0, placed).otherwise(none)


def window_entropy(value: Column) -> Column:
    """The highest Shannon entropy, in bits per character, of any window of ``WINDOW`` characters."""
    steps = F.array(*map(F.lit, _STEPS))

    def count(text: Column, char: Column) -> Column:
        return F.char_length(text) - F.char_length(F.replace(text, char, F.lit("")))

    def slide(s: Column, char: Column) -> Column:
        full = F.char_length(s["window"]) == WINDOW
        first = F.substring(s["window"], 1, 1)
        rest = F.when(full, F.substring(s["window"], 2, WINDOW)).otherwise(s["window"])
        less = F.when(full, F.get(steps, count(s["window"], first) - 1)).otherwise(0.0)
        return F.struct(F.concat(rest, char).alias("window"),
                        (s["sum"] - less + F.get(steps, count(rest, char))).alias("sum"),
                        F.when(full, F.least(s["least"], s["sum"])).otherwise(s["least"]).alias("least"))

    return F.aggregate(F.split(value, ""), F.struct(F.lit("").alias("window"), F.lit(0.0).alias("sum"),
                                                    F.lit(float("inf")).alias("least")), slide,
                       lambda s: math.log2(WINDOW) - F.least(s["least"], s["sum"]) / WINDOW)


def _exceeds(value: Column) -> Column:
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | value.rlike(pattern)
    size, limit = F.char_length(value), F.lit(JOINED_LIMIT)
    for alphabet, (short, medium, long) in reversed(LIMITS):
        own = F.when(size < 32, short).when(size < 40, medium).otherwise(long)
        limit = F.when(value.rlike(alphabet), own).otherwise(limit)
    return F.when(allowed, False).otherwise(window_entropy(value) > limit)


def _random(value: Column) -> Column:
    """Whether a candidate, or a long run of letters and digits in it, is random."""
    runs = F.regexp_extract_all(value, F.lit(r"[A-Za-z0-9]{24,}"), F.lit(0))
    return F.exists(F.array_distinct(F.concat(F.array(value), runs)), _exceeds)


def _holding(matches: Column, holds: Callable[[Column], Column]) -> Column:
    return F.filter(matches, lambda m: holds(m["value"]))


def _replaced(text: Column, spans: str, mark: Callable[[Column, Column], Column]) -> Column:
    """The text with ``mark`` in place of each span; it gets the end of the spans before, and the span."""
    def cut(s: Column, span: Column) -> Column:
        between = F.substring(text, s["at"] + 1, F.greatest(span["start"] - s["at"], F.lit(0)))
        return F.struct(F.greatest(s["at"], span["end"]).alias("at"),
                        F.concat(s["text"], between, mark(s["at"], span)).alias("text"))

    return F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), cut, lambda s: F.concat(
        s["text"], F.substring(text, s["at"] + 1, F.char_length(text))))


def _spans(rows: DataFrame) -> DataFrame:
    """Columns ``base`` and ``spans``, sorted arrays of structs (start, rank, kind, end), for column ``text``."""
    def ranked(kind: str, rank: int) -> Column:
        return F.transform(kind, lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"),
                                                    F.lit(kind).alias("kind"), m["end"].alias("end")))

    def blank(at: Column, span: Column) -> Column:
        return F.repeat(F.lit(" "), span["end"] - F.greatest(at, span["start"]))

    def without(text: Column, spans: str) -> Column:
        """The text with blanks in place of the spans, so that places stay the same."""
        return F.when(F.size(spans) > 0, _replaced(text, spans, blank)).otherwise(text)

    text = F.col("text")
    return (rows.withColumns({kind: _holding(_matches(text, pattern), holds)
                              for kind, (pattern, holds) in BASE.items()})
            .withColumn("base", F.array_sort(F.concat(*(ranked(kind, k) for k, kind in enumerate(BASE)))))
            .withColumn("left", without(text, "base"))
            .withColumn("parts", _matches(F.col("left"), PART))
            .withColumn("rest", _matches(without(F.col("left"), "parts"), REST))
            .withColumn("entropy", _holding(F.concat("parts", "rest"), _random))
            .withColumn("spans", F.array_sort(F.concat("base", ranked("entropy", len(BASE))))))


def find_secrets(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document the base spans and all spans, as sorted arrays of structs (start, rank, kind, end)."""
    rows = docs.select(F.col(id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return _spans(rows).select("doc_id", "base", "spans")


def listed(spans: Column | str) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame, text: str = "text", length: str | None = "n_chars",
           mark: str = "[secret]") -> DataFrame:
    """The documents with every secret replaced by ``mark``; column ``length``, if present, follows the new text."""
    def marked(at: Column, span: Column) -> Column:
        """Spans that overlap share one mark."""
        return F.when(span["start"] >= at, F.lit(mark)).otherwise("")

    found = (_spans(docs.select(F.struct("*").alias("row"), F.col(text).alias("text")))
             .withColumn("clean", F.when(F.size("spans") > 0, _replaced(F.col("text"), "spans", marked))))
    new = {text: F.coalesce("clean", f"row.{text}")}
    if length in docs.columns:
        new[length] = F.coalesce(F.char_length("clean").cast(docs.schema[length].dataType), f"row.{length}")
    return found.select(*(new.get(name, F.col("row")[name]).alias(name) for name in docs.columns))
