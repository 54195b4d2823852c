"""Packs documents into training sequences of equal length without padding between them.

The documents' ids form one long stream that is cut every ``length`` ids.  Two
passes place every document in it.  The first encodes the documents once and
notes where each starts within its partition.  Prefix sums over the
partitions' totals, one number each, then give the global places, and the
second pass cuts the documents at the sequences' boundaries.  Between the passes
ids take two bytes where the vocabulary has no larger ones.  A document that
crosses boundaries gives a record on each side.  Only the last sequence is
shorter and needs padding.

Defined results: a null or empty text has the end id alone; repeated rows are
packed as often as they occur; an empty table has no sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockflow.llm import word_bpe
from dockflow.llm.tables import Workspace

_ROWS = 512


def _encode(tokenizer: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_bpe.encoder(tokenizer), end_id.to_bytes(4, "little")
        narrow = np.uint16 if max(encoder.largest_id, end_id) < 1 << 16 else np.uint32
        part, place = TaskContext.get().partitionId(), 0
        for batch in batches:
            for begin in range(0, len(batch), _ROWS):
                rows = batch.slice(begin, _ROWS)
                ids = [encoder.encode(text.as_py()) + end for text in rows.column("text")]
                totals = [len(found) // 4 for found in ids]
                starts = []
                for total in totals:
                    starts.append(place)
                    place += total
                ids = [np.frombuffer(found, np.uint32).astype(narrow).tobytes() for found in ids]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(ids, pa.binary()), pa.array(totals, pa.int64()),
                     pa.array([part] * len(ids), pa.int64()), pa.array(starts, pa.int64())],
                    ["doc_id", "ids", "total", "part", "place"])
    return run


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), _ROWS):
                rows = batch.slice(begin, _ROWS)
                owner, pieces = [], []
                for row, (ids, total, place) in enumerate(zip(*(rows.column(c).to_pylist()
                                                                for c in ("ids", "total", "place")))):
                    width, start = len(ids) // total, 0
                    ids = np.frombuffer(ids, f"<u{width}").astype("<u4").tobytes()
                    while start < total:
                        sequence, offset = divmod(place + start, length)
                        end = min(total, start + length - offset)
                        owner.append(row)
                        pieces.append((start, end - start, ids[4 * start:4 * end], total, sequence, offset))
                        start = end
                columns = [pa.array(column, kind) for column, kind in zip(
                    zip(*pieces), [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()])]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id").take(pa.array(owner)), *columns],
                                                 ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id",
                                                  "offset"])
    return run


def pack(spark: SparkSession, docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1,
         id: str = "doc_id", text: str = "text") -> DataFrame:
    """The pieces of all documents with their sequence and offset there.

    ``ids`` are unsigned 32-bit little-endian ids; ``start`` counts the
    document's ids before the piece, ``doc_tokens`` all of them.
    """
    work = Workspace(spark, "packing")
    docs = docs.select(F.col(id).alias("doc_id"), F.col(text).alias("text"))
    key = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}"
    encoded = work.keep(docs.mapInArrow(_encode(tokenizer, end_id),
                                        f"{key}, ids binary, total long, part long, place long"), "encoded")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = (encoded.groupBy("part").agg(F.sum("total").alias("part_total"))
              .select("part", F.coalesce(F.sum("part_total").over(before), F.lit(0)).alias("offset")))
    return (encoded.join(F.broadcast(totals), "part")
            .select("doc_id", "ids", "total", (F.col("offset") + F.col("place")).alias("place"))
            .mapInArrow(_cut(length), f"{key}, start long, length long, ids binary, doc_tokens long, sequence_id long, "
                                      "offset long"))


def sequences(pieces: DataFrame) -> DataFrame:
    """The packed sequences: ``ids`` and the documents in them, in order."""
    row = F.array_sort(F.collect_list(F.struct("offset", "doc_id", F.hex("ids").alias("ids"))))
    return (pieces.groupBy("sequence_id").agg(row.alias("p"))
            .select("sequence_id", F.unhex(F.array_join("p.ids", "")).alias("ids"), F.col("p.doc_id").alias("doc_ids")))
