"""Quality rules for documents and for the hosts that they come from.

Every document is measured once.  ``BASE_RULES`` reject single documents.
``HOST_RULES`` are counted per host; a host's failure rate is shrunk towards
the rate of all hosts with a beta prior fitted to them, so that a host with a
few documents is not condemned by chance.  A host whose shrunk rate exceeds
``max_rate`` for any rule is rejected with all its documents.

Defined results: a null text counts as empty and fails; documents without a
host are judged on their own; repeated rows are judged alike; an empty table
gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow.llm import text_hash
from dockflow.llm.tables import Workspace

WINDOW = 5
BASE_RULES = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
}
HOST_RULES = BASE_RULES | {
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "odd_word_length": "word_chars < 3 * n_words or word_chars > 15 * n_words",
}

_MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_LATER_BYTE = (np.arange(256) & 0xC0) == 0x80
_SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def repeated_words(words: np.ndarray, window: int = WINDOW) -> int:
    """Words that lie in a window of ``window`` words found twice or more, the first time included."""
    grams = text_hash.shingles(words, window)
    if not len(grams):
        return 0
    _, which, times = np.unique(grams, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[which] > 1)
    change = np.zeros(len(words) + 1, np.int64)
    change[starts] += 1
    change[starts + window] -= 1
    return int(np.count_nonzero(np.cumsum(change)))


def _measure(text: str | None) -> tuple[int, ...]:
    data = (text or "").encode()
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    lines = [line for line in data.split(b"\n") if line.split(None, 1)]
    words = text_hash.word_hashes(data)
    return (len(words), int(counts[~_SPACES & ~_LATER_BYTE].sum()), int(counts[_SYMBOL].sum()), len(lines),
            len(lines) - len(set(lines)), repeated_words(words))


@F.pandas_udf(T.StructType([T.StructField(name, T.LongType()) for name in _MEASURES]))
def measure(texts: pd.Series) -> pd.DataFrame:
    """Counts of one text each; see ``judge``."""
    return pd.DataFrame([_measure(text) for text in texts], columns=_MEASURES)


def _host_rates(measured: DataFrame) -> DataFrame:
    """Per host the number of documents and, for every rule, the failure rate shrunk by the beta prior of all hosts."""
    hosts = measured.where("host is not null").groupBy("host").agg(
        F.count("*").alias("n"), *(F.count_if(F.expr(rule)).alias(name) for name, rule in HOST_RULES.items()))
    spread = hosts.agg(*(f(F.col(name) / F.col("n")).alias(f"{name}_{f.__name__}")
                         for name in HOST_RULES for f in (F.avg, F.var_pop)))
    rates = []
    for name in HOST_RULES:
        mean, variance = F.col(f"{name}_avg"), F.col(f"{name}_var_pop")
        strength = F.when(variance > 0, F.greatest(mean * (1 - mean) / variance - 1, F.lit(1.0))).otherwise(F.col("n"))
        rates.append(((F.col(name) + mean * strength) / (F.col("n") + strength)).alias(name))
    return hosts.join(F.broadcast(spread)).select("host", F.col("n").alias("host_documents"),
                                                  F.greatest(*rates).alias("host_rate"))


def judge(spark: SparkSession, docs: DataFrame, max_rate: float = 0.6, id: str = "doc_id", text: str = "text",
          host: str = "source") -> DataFrame:
    """Measures and verdict of every document: ``base_failed``, the host's rate and ``kept``."""
    work = Workspace(spark, "quality")
    measured = work.keep(docs.select(F.col(id).alias("doc_id"), F.col(host).alias("host"), measure(text).alias("m"))
                         .select("doc_id", "host", "m.*"), "measured")
    hosts = work.keep(_host_rates(measured), "hosts")
    failed = F.expr(" or ".join(f"({rule})" for rule in BASE_RULES.values()))
    return (measured.join(hosts, "host", "left").withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.coalesce("host_rate", F.lit(0.0)) <= max_rate)))


def keep_good(spark: SparkSession, docs: DataFrame, id: str = "doc_id", text: str = "text", host: str = "source",
              **options) -> DataFrame:
    """The documents that ``judge`` keeps, with all their columns; rows that share an id are judged one by one."""
    row = F.struct(F.col(id).alias("id"), F.col(host).alias("host"),
                   F.sha2(F.coalesce(F.col(text), F.lit("")), 256).alias("digest"))
    rows = docs.select(row.alias("row"), F.col(text).alias("text"), F.col(host).alias("host"))
    rejected = (judge(spark, rows, id="row", text="text", host="host", **options).where("not kept")
                .select(F.col("doc_id").alias("rejected_row")).distinct())
    return docs.join(rejected, row == F.col("rejected_row"), "left_anti")
