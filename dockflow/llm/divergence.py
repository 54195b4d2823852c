"""How the sources of each language differ in the terms that they use.

Copies weigh as much as their number but are read once: equal texts of a
language are collapsed to one, with the number of copies in each source.
Their terms are counted once and multiplied, both as occurrences and as
documents.  Sources are then compared two by two over all terms that enough
documents of the language have.  For two sources that lack a term its share of
their difference is the same for all such terms, so only occurring terms are
looked at one by one.

All arithmetic is in whole numbers.  A term with ``count`` occurrences among
the ``total`` ones of a source or language gets the smoothed share

    p = 1 + floor(SCALE * (count + 2) / (total + 2 * number of terms))

and two shares differ by ``floor((p - q) ** 2 / (p + q))``.

Terms are runs of letters and non-ASCII characters, ASCII letters in lower
case.  Defined results: a null text, language or source counts as empty; a
source without terms is compared all the same; repeated rows count as often as
they occur; an empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockflow.llm.tables import Workspace

SCALE = 1_000_000_000

_LETTERS = bytes(c if c >= 0x80 or chr(c).isalpha() else 0x20 for c in range(256)).lower()
#: Terms that a task gathers before it hands on their counts.
_GATHERED = 1_000_000
#: Entries (term, source) that are compared together.
_BLOCK = 100_000


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8, in order."""
    return (text or b"").translate(_LETTERS).split()


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term and documents with it, per language and source, times the copies of each text."""
    names = ["lang", "source", "term", "occurrences", "documents"]
    gathered: dict[tuple, tuple[Counter, Counter]] = {}

    def hand_on() -> Iterator[pa.RecordBatch]:
        for (lang, copies), (occurrences, documents) in gathered.items():
            keys, n = pa.array(list(occurrences), pa.binary()).cast(pa.string()), len(occurrences)
            counts = np.fromiter(occurrences.values(), np.int64, n)
            having = np.fromiter((documents[term] for term in occurrences), np.int64, n)
            for source, times in copies:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()), keys,
                     pa.array(counts * times), pa.array(having * times)], names)
        gathered.clear()

    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        for lang, copies, text in zip(batch.column("lang").to_pylist(), batch.column("copies").to_pylist(), texts):
            key = lang, tuple((c["source"], c["n"]) for c in copies)
            occurrences, documents = gathered.setdefault(key, (Counter(), Counter()))
            found = terms(text.as_py())
            occurrences.update(found)
            documents.update(set(found))
        if sum(len(occurrences) for occurrences, _ in gathered.values()) > _GATHERED:
            yield from hand_on()
    yield from hand_on()


def count_terms(spark: SparkSession, docs: DataFrame, text: str = "text", lang: str = "lang",
                source: str = "source") -> tuple[DataFrame, DataFrame]:
    """All (lang, source), and per term that a source has its ``occurrences`` and the ``documents`` with it."""
    work = Workspace(spark, "divergence")
    filled = {name: F.coalesce(F.col(c).cast("string"), F.lit("")) for name, c in
              (("text", text), ("lang", lang), ("source", source))}
    rows = docs.select(*(c.alias(name) for name, c in filled.items()),
                       F.unhex(F.sha2(filled["text"], 256)).alias("digest"))
    copies = (rows.groupBy("lang", "digest", "source").agg(F.count("*").alias("n"))
              .groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "n")).alias("copies")))
    texts = rows.groupBy("lang", "digest").agg(F.any_value("text").alias("text"))
    counted = texts.join(copies, ["lang", "digest"]).select("lang", "copies", "text").mapInArrow(
        _count_terms, "lang string, source string, term string, occurrences long, documents long")
    counts = counted.groupBy("lang", "source", "term").agg(F.sum("occurrences").alias("occurrences"),
                                                           F.sum("documents").alias("documents"))
    return work.keep(rows.select("lang", "source").distinct(), "sources"), work.keep(counts, "counts")


def share(occurrences: Column | str, total: str, size: str) -> Column:
    """The smoothed share of a term; see above.  Products are decimals, as they exceed a long in large corpora."""
    count = occurrences if isinstance(occurrences, Column) else F.col(occurrences)
    scaled = F.lit(SCALE).cast("decimal(10,0)") * (count + 2).cast("decimal(20,0)")
    return F.call_function("div", scaled, (F.col(total) + 2 * F.col(size)).cast("decimal(20,0)")) + 1


def difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _differences(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def extra_differences(absent: np.ndarray, term: np.ndarray, source: np.ndarray, p: np.ndarray) -> np.ndarray:
    """What occurring terms add to the differences of all pairs of sources, over terms that both sources lack.

    ``absent`` holds every source's share of a term that it lacks; the others
    name each entry's term and source, by number, and its share.
    """
    both_lack = _differences(absent[:, None], absent)
    shares = np.tile(absent, (int(term.max(initial=-1)) + 1, 1))
    shares[term, source] = p
    has = np.zeros(shares.shape, bool)
    has[term, source] = True
    extra = np.zeros_like(both_lack)
    for s in np.unique(source):
        own = has[:, s]
        added = _differences(shares[own, s, None], shares[own]) - both_lack[s]
        # A term that both sources have is added once, with the source of the smaller number.
        extra[s] = np.where(has[own] & (np.arange(len(absent)) <= s), 0, added).sum(0)
    return extra + extra.T


def _compare_sources(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            lang, absent, entries = (batch.column(name).slice(row, 1) for name in ("lang", "absent", "entries"))
            sizes = np.array([len(entry) for entry in entries.flatten()])
            found = entries.flatten().flatten()
            source, p = (found.field(name).to_numpy() for name in ("number", "p"))
            extra = extra_differences(absent.flatten().to_numpy(), np.repeat(np.arange(len(sizes)), sizes), source, p)
            a, b = np.nonzero(~np.eye(len(extra), dtype=bool))
            yield pa.RecordBatch.from_arrays(
                [pa.array(lang.to_pylist() * len(a), pa.string()), pa.array(a.astype(np.int32)),
                 pa.array(b.astype(np.int32)), pa.array(extra[a, b])], ["lang", "number", "other", "extra"])


def _ranked(found: DataFrame, most: int | None = None) -> DataFrame:
    group = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = found.withColumn("rank", F.row_number().over(group))
    return ranked if most is None else ranked.where(F.col("rank") <= most)


def audit(spark: SparkSession, docs: DataFrame, least_documents: int = 10, most_terms: int = 10,
          **columns: str) -> DataFrame:
    """Rows (lang, source, part, item, value, rank).

    Part ``pair`` ranks every other source of the language by its difference.
    Part ``term`` names the ``most_terms`` terms that most set the source apart
    from its language by being more frequent.
    """
    work = Workspace(spark, "divergence")
    sources, counts = count_terms(spark, docs, **columns)
    kept = (counts.groupBy("lang", "term").agg(F.sum("documents").alias("documents"),
                                               F.sum("occurrences").alias("in_lang"))
            .where(F.col("documents") >= least_documents).drop("documents"))
    counts = work.keep(counts.drop("documents").join(kept, ["lang", "term"]), "kept")

    langs = kept.groupBy("lang").agg(F.count("*").alias("size"), F.sum("in_lang").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("occurrences").alias("total"), F.count("*").alias("entries"))
    # The table of sources is small against the result, which has a row for every two sources of a language.
    sources = sources.join(langs, "lang", "left").join(totals, ["lang", "source"], "left").na.fill(0)
    sources = work.keep(
        sources.withColumn("number", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1)
        .withColumn("absent", F.when(F.col("size") > 0, share(F.lit(0), "total", "size"))), "sources")

    entries = counts.join(sources.select("lang", "source", "number", "size", "total", "lang_total"),
                          ["lang", "source"]).withColumn("p", share("occurrences", "total", "size"))
    lang_share = share("in_lang", "lang_total", "size")
    apart = _ranked(entries.where(F.col("p") > lang_share).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        difference(F.col("p"), lang_share).alias("value")), most_terms)

    absent = sources.where("size > 0").groupBy("lang").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("number", "absent"))), lambda s: s["absent"]).alias("absent"),
        F.ceil(F.sum("entries") / _BLOCK).alias("blocks"))
    blocks = (entries.groupBy("lang", "term").agg(F.collect_list(F.struct("number", "p")).alias("entry"))
              .join(absent.select("lang", "blocks"), "lang")
              .groupBy("lang", F.expr("pmod(xxhash64(term), blocks)").alias("block"))
              .agg(F.collect_list("entry").alias("entries")).join(absent, "lang"))
    extra = (blocks.select("lang", "absent", "entries").mapInArrow(
        _compare_sources, "lang string, number int, other int, extra long")
        .groupBy("lang", "number", "other").agg(F.sum("extra").alias("extra")))
    others = sources.select("lang", F.col("source").alias("item"), F.col("number").alias("other"),
                            F.col("absent").alias("other_absent"))
    pairs = (sources.join(others, "lang").where("number != other").join(extra, ["lang", "number", "other"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item",
                     F.coalesce(F.col("size") * difference(F.col("absent"), F.col("other_absent")) + F.col("extra"),
                                F.lit(0)).alias("value")))
    return _ranked(pairs).unionByName(apart)
