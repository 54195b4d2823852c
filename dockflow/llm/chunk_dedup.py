"""Finds passages that earlier documents have already, by content-defined chunks.

A gear hash rolls over the bytes of a text and cuts it wherever the hash is the
least of some window of neighbours.  Cuts depend on the text nearby alone, so
an insertion changes the chunks around it and leaves the later ones as they
are.  Every window has a cut, so that no chunk is longer than a window.  Chunks
are compared by digest.  The first occurrence, by id and place, stays.  Of the
others, runs of neighbouring chunks with at least ``least`` bytes together count
as a repeated passage; shorter ones are common phrases, unless they are the
whole document.

The whole chunks of a passage leave out less than a window and the bytes of one
hash at its start, and less than a window at its end.  So every repeated passage
of ``least`` + 108 bytes is found; of shorter ones, those with enough whole chunks.

Defined results: null and empty texts have no chunks and no spans; repeated
rows share an id and are one document; repetitions within a document count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm import text_hash
from dockflow.llm.tables import Workspace

#: Bytes in a hash, and hashes in a window: chunks have 24 bytes on average and 47 at most.
_ROLL, _WINDOW = 16, 47
_BLOCK = 1 << 20
_GEAR = (text_hash.mix(np.arange(1000, 1256, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def cuts(data: np.ndarray) -> np.ndarray:
    """The ends of the chunks of a text."""
    found, edge = [], np.zeros(_WINDOW - 1, np.uint32)
    for begin in range(0, len(data), _BLOCK):
        low = max(0, begin - _WINDOW + 1)
        first = max(0, low - _ROLL)
        rolled, span = _GEAR[data[first:begin + _BLOCK + _WINDOW - 1]], 1
        while span < _ROLL:
            later = rolled.copy()
            later[span:] += rolled[:-span] << np.uint32(span)
            rolled, span = later, 2 * span
        rolled = rolled[low - first:]
        if len(rolled) >= _WINDOW:
            least = np.concatenate((edge, text_hash.sliding(np.minimum, rolled, _WINDOW), edge))
            ends = np.flatnonzero(text_hash.sliding(np.maximum, least, _WINDOW) == rolled) + low
            found.append(ends[(ends >= begin) & (ends < begin + _BLOCK)] + 1)
    ends = np.concatenate(found) if found else np.empty(0, np.int64)
    return ends if len(data) == 0 or (len(ends) and ends[-1] == len(data)) else np.append(ends, len(data))


def _digests(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit digests of the chunks.  A chance match would have to recur in neighbouring chunks to do harm."""
    starts, found = np.concatenate(([0], ends[:-1])), np.empty(len(ends), np.uint64)
    begin = 0
    while begin < len(ends):
        end = max(begin + 1, int(np.searchsorted(ends, starts[begin] + _BLOCK, "right")))
        low = starts[begin]
        sums = text_hash.prefix_sums(data[low:ends[end - 1]])
        found[begin:end] = text_hash.range_hashes(sums, starts[begin:end] - low, ends[begin:end] - low)
        begin = end
    return text_hash.mix(found + (ends - starts).astype(np.uint64))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin in range(0, len(batch), 512):
            rows = batch.slice(begin, 512)
            owners, digests, starts, ends = [], [], [], []
            for row, text in enumerate(rows.column("text")):
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                if len(data):
                    ends.append(cuts(data))
                    starts.append(np.concatenate(([0], ends[-1][:-1])))
                    digests.append(_digests(data, ends[-1]).view(np.int64))
                    owners.append(np.full(len(ends[-1]), row))
            if owners:
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(pa.array(np.concatenate(owners))), pa.array(np.concatenate(digests)),
                     pa.array(np.concatenate(starts), pa.int64()), pa.array(np.concatenate(ends), pa.int64())],
                    ["doc_id", "digest", "start", "end"])


def _passages(least: int):
    """Joins neighbouring chunks and drops short runs, except at the start, where they may be the whole text."""
    @F.pandas_udf("array<struct<start: long, end: long>>")
    def run(chunks: pd.Series) -> pd.Series:
        found = []
        for row in chunks:
            spans = np.array(sorted({(c["start"], c["end"]) for c in row}), np.int64).reshape(-1, 2)
            apart = np.flatnonzero(spans[1:, 0] != spans[:-1, 1])
            starts, ends = spans[np.append(0, apart + 1), 0], spans[np.append(apart, len(spans) - 1), 1]
            found.append([{"start": int(a), "end": int(b)} for a, b in zip(starts, ends) if b - a >= least or a == 0])
        return pd.Series(found)
    return run


def repeated_passages(spark: SparkSession, docs: DataFrame, least: int = 64, id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Per document its bytes and the spans, in bytes, of the passages that occur earlier."""
    work = Workspace(spark, "chunk_dedup")
    docs = docs.select(F.col(id).alias("doc_id"), F.col(text).alias("text"))
    key = docs.schema["doc_id"].dataType.simpleString()
    chunks = docs.where("doc_id is not null").mapInArrow(_chunks, f"doc_id {key}, digest long, start long, end long")
    firsts = work.keep(chunks.groupBy("digest").agg(F.min(F.struct("doc_id", "start")).alias("first"),
                                                    F.count("*").alias("times"))
                       .where("times > 1").select("digest", "first"), "firsts")
    repeats = (chunks.join(firsts, "digest").where(F.struct("doc_id", "start") > F.col("first"))
               .groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("chunks"))
               .select("doc_id", _passages(least)("chunks").alias("spans")))
    repeats = work.keep(repeats.where("size(spans) > 0"), "repeats")
    return (docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
            .join(repeats, "doc_id", "left")
            .withColumn("spans", F.filter(F.coalesce("spans", F.array()), lambda s: (s["end"] - s["start"] >= least)
                                          | (s["end"] - s["start"] == F.col("n_bytes")))))
