"""Allows or blocks URLs: by rules where one fits, else by a classifier trained on labelled URLs.

The classifier is a logistic regression on hashed character n-grams of host
and path.  It trains on at most ``most`` labelled rows, chosen by a hash of
their text, so that the choice doesn't depend on how rows are stored.

Defined results: a null URL or one without ``://`` has an empty host and path
and goes to the classifier; repeated rows get the same verdict; without any
labelled row every URL is allowed unless a rule blocks it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.tables import Workspace

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Fits ``host`` and its subdomains where the URL's path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, in lower case, and path."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(rules: list[Rule]) -> Column:
    """The longest rule that fits columns ``host`` and ``path``, as a struct (rule, verdict)."""
    host, path = F.col("host"), F.col("path")
    longest_first = sorted(rules, key=lambda rule: -len(rule.text))
    none = F.lit(None).cast("struct<rule: string, verdict: string>")
    return F.coalesce(*(F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                               F.struct(F.lit(r.text).alias("rule"), F.lit(r.verdict).alias("verdict")))
                        for r in longest_first), none)


def character_grams(text: Column, size: int, mark: str) -> Column:
    """All runs of ``size`` characters, each marked with where it comes from."""
    chars = F.split(F.concat(F.lit("^"), text, F.lit("$")), "")
    return F.transform(F.sequence(F.lit(1), F.greatest(F.size(chars) - size + 1, F.lit(1))),
                       lambda i: F.concat(F.lit(mark), *(F.coalesce(F.get(chars, i + k - 1), F.lit(""))
                                                         for k in range(size))))


def _with_grams(urls: DataFrame) -> DataFrame:
    return urls.withColumn("grams", F.concat(*(character_grams(F.col(name), size, mark)
                                               for name, mark in (("host", "h"), ("path", "p")) for size in (3, 4))))


def train(spark: SparkSession, labelled: DataFrame, most: int = 20_000,
          features: int = 1 << 16) -> PipelineModel | None:
    """A classifier from rows (host, path, blocked); None if there are no rows."""
    rows = (labelled.select("host", "path", F.col("blocked").cast("double").alias("label")).where("label is not null")
            .orderBy(F.xxhash64("host", "path"), "host", "path", "label").limit(most))
    rows = Workspace(spark, "url_filter").keep(_with_grams(rows).select("grams", "label"), "labelled")
    if not rows.take(1):
        return None
    hashing = HashingTF(inputCol="grams", outputCol="features", numFeatures=features, binary=True)
    return Pipeline(stages=[hashing, LogisticRegression(maxIter=30, regParam=0.001)]).fit(rows)


def judge(urls: DataFrame, rules: list[Rule], model: PipelineModel | None) -> DataFrame:
    """Rows (host, path, ...) with the fitting rule, if any, and the verdict."""
    scored = urls.withColumn("prediction", F.lit(0.0)) if model is None else model.transform(_with_grams(urls))
    return (scored.withColumn("fitting", fitting_rule(rules))
            .withColumn("rule", F.col("fitting.rule"))
            .withColumn("verdict", F.coalesce("fitting.verdict", F.when(F.col("prediction") > 0.5, "block")
                                              .otherwise("allow"))))
