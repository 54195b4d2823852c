"""Finds contained and similar names through the runs of characters (grams) that they share.

No name is compared with all others, and no hit is missed:

* a name that lies in another one has all of its grams in it, so it is looked
  up by its rarest gram alone;
* two similar names must share a number of grams that follows from the cutoff
  (:func:`least_shared`), so a name is looked up by so many of its rarest grams
  that one of the shared ones must be among them.  The gram size whose grams
  occur in the fewest names is used.

The most similar name is searched with high cutoffs first.  Whatever reaches
one beats every name that doesn't, so only names without a near match are
searched with lower cutoffs, where grams tell less.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.functions.similarity import similarity
from dockflow.session import materialize, new_run_dir

SIZES = (1, 2, 3, 4)
CUTOFFS = (0.85,)
_CONTAINED_SIZE = 3


def grams(text: str, size: int) -> Column:
    """All runs of ``size`` characters, in order and with repeats; none if the text is shorter."""
    t, n = F.col(text), F.length(text)
    return F.when(n >= size, F.transform(F.sequence(F.lit(1), n - size + 1), lambda at: F.substring(t, at, size))
                  ).otherwise(F.array().cast("array<string>"))


def _postings(names: DataFrame, text: str, sizes: tuple[int, ...]) -> DataFrame:
    """Rows (gram, text) for each gram that a name has."""
    found = F.array_distinct(F.concat(*(grams(text, size) for size in sizes)))
    return names.select(text, F.explode(found).alias("gram"))


def index_names(names: DataFrame, name: str, sizes: tuple[int, ...] = SIZES) -> tuple[DataFrame, DataFrame]:
    """The index of distinct names: which names have each gram, and how many there are of these."""
    folder = new_run_dir(names.sparkSession, "ngram_index")
    postings = materialize(_postings(names.select(name).distinct(), name, sizes), f"{folder}/postings")
    return postings, materialize(postings.groupBy("gram").agg(F.count("*").alias("n")), f"{folder}/counts")


def containing_pairs(inner: DataFrame, inner_text: str, index: tuple[DataFrame, DataFrame],
                     outer_text: str) -> DataFrame:
    """All pairs of distinct texts of which the first, of one character at least, lies in the second.

    ``index`` is that of the second texts, with sizes up to three at least.  A text shorter than that is its own gram.
    """
    postings, counts = index
    size = F.length(inner_text)
    own = F.when(size < _CONTAINED_SIZE, F.array(inner_text)).otherwise(
        F.array_distinct(grams(inner_text, _CONTAINED_SIZE)))
    rarest = (inner.select(inner_text).where(size > 0).distinct().select(inner_text, F.explode(own).alias("gram"))
              .join(counts, "gram", "left").groupBy(inner_text)
              .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "gram")).alias("rarest"))
              .where("rarest.n > 0").select(inner_text, F.col("rarest.gram").alias("gram")))
    return (rarest.join(postings, "gram").where(F.col(outer_text).contains(F.col(inner_text)))
            .select(inner_text, outer_text))


def least_shared(total: Column | float, cutoff: float, size: int) -> Column | float:
    """Grams that two texts of ``total`` characters together share at least if their similarity reaches ``cutoff``.

    Matching blocks hold M >= cutoff * total / 2 characters of each text.  Between two blocks lies an unmatched
    character, so there are at most total - 2 M + 1 of them, and one of L characters holds L - size + 1 grams.
    """
    return total * (cutoff / 2 - (size - 1) * (1 - cutoff)) - (size - 1)


def similar_candidates(texts: DataFrame, text: str, index: tuple[DataFrame, DataFrame], name: str,
                       cutoff: float) -> DataFrame:
    """Pairs (text, name) among which are all of similarity ``cutoff`` and more."""
    postings, counts = index
    shortest = F.length(text) * (2 / (2 - cutoff))  # of both texts together
    usable = [size for size in SIZES if cutoff / 2 > (size - 1) * (1 - cutoff)]
    counted = (texts.select(text, F.explode(F.concat(*(grams(text, size) for size in usable))).alias("gram"))
               .join(counts, "gram", "left").groupBy(text)
               .agg(F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "gram"))).alias("grams")))

    def rarest(size: int) -> Column:
        """How many names have the grams of this size that have to be looked up, and these grams."""
        own = F.filter("grams", lambda gram: F.length(gram["gram"]) == size)
        shared = F.ceil(least_shared(shortest, cutoff, size) - 1e-9)
        chosen = F.slice(own, F.lit(1), F.greatest(F.size(own) - shared + 1, F.lit(0)).cast("int"))
        cost = F.aggregate(chosen, F.lit(0).cast("long"), lambda total, gram: total + gram["n"])
        return F.when(shared > 0, F.struct(cost.alias("cost"), F.array_distinct(chosen["gram"]).alias("grams")))

    looked_up = counted.select(text, F.explode(F.array_min(F.array(*map(rarest, usable)))["grams"]).alias("gram"))

    def outside(a: str, b: str) -> Column:
        """Characters of ``a`` that ``b`` doesn't have."""
        return F.length(F.call_function("translate", F.col(a), F.col(b), F.lit("")))

    own, other = F.length(text), F.length(name)
    most = F.least(own - outside(text, name), other - outside(name, text))  # characters that can match
    pairs = F.size(F.filter(grams(text, 2), lambda gram: F.col(name).contains(gram)))
    return (looked_up.join(postings, "gram").select(text, name).distinct()
            .where(2 * F.least(own, other) >= cutoff * (own + other) - 1e-9)  # the cheapest bound first
            .where(2 * most >= cutoff * (own + other) - 1e-9)
            .where(pairs >= least_shared(own + other, cutoff, 2) - 1e-9))


def most_similar(texts: DataFrame, text: str, index: tuple[DataFrame, DataFrame], name: str,
                 cutoff: float) -> DataFrame:
    """For each distinct text the most similar name of the index (ties to the greatest), if any reaches ``cutoff``."""
    folder, cores = new_run_dir(texts.sparkSession, "most_similar"), texts.sparkSession.sparkContext.defaultParallelism
    rest, found = texts.select(text).where(F.length(text) > 0).distinct(), None
    for least in [*(c for c in CUTOFFS if c > cutoff), cutoff]:
        pairs = similar_candidates(rest, text, index, name, least).repartition(cores, text)  # scores take long
        scored = pairs.withColumn("ratio", similarity(F.col(name), F.col(text), F.lit(least))).where(
            F.col("ratio") >= least)
        best = materialize(scored.groupBy(text).agg(F.max(F.struct("ratio", name)).alias("best"))
                           .select(text, f"best.{name}", "best.ratio"), f"{folder}/{least}")
        found = best if found is None else found.unionByName(best)
        rest = rest.join(best.select(text), text, "left_anti")
    return found
