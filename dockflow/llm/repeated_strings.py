"""Removes every byte covered by a string of ``size`` bytes that an earlier document has too.

Comparing the strings at all places would shuffle a row for each byte.
Instead, every window of ``size`` bytes is represented by its anchor, the
shorter string in it whose hash is least.  Neighbouring windows share anchors,
and equal windows have equal anchors.  Two questions then decide each window:

1. Does an earlier document have the anchor with the same surroundings, as far
   as any window around it reaches?  Then all of the anchor's windows repeat.
2. Else, if the anchor occurs with other surroundings, too: does an earlier
   document have the window itself?  An equal window has the anchor in common
   and half of what a window adds to it, before or after.  Where another
   document has such a half, the windows with it are compared one by one.  Only
   the first document with the same surroundings takes part.

Both rest on 64-bit hashes; no window is sampled or left out.

Texts meet their places in shuffled joins, and each step's shuffle files go as
soon as its result is written.  So the disk space needed grows with the texts.

Defined results: null and empty texts and those shorter than ``size`` lose
nothing; strings never cross documents; rows that share an id are no earlier
than each other; rows without an id lose nothing and count for no one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockflow.llm import text_hash
from dockflow.llm.tables import Workspace
from dockflow.session import settings

_BLOCK = 1 << 20
_DROP_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


class Block:
    """The windows that start in a part of a text, and what surrounds them."""

    def __init__(self, data: np.ndarray, begin: int, size: int, anchor: int):
        self.size, self.anchor, self.width, self.begin = size, anchor, size - anchor + 1, begin
        self.low, self.end = max(0, begin - size), len(data)
        part = data[self.low:begin + _BLOCK + 2 * size]
        self.sums = text_hash.prefix_sums(part)
        starts = np.arange(begin - self.low, min(len(part) - anchor + 1, begin - self.low + _BLOCK + self.width - 1))
        self.hashes = text_hash.range_hashes(self.sums, starts, starts + anchor)
        self.least = text_hash.sliding(np.minimum, self.hashes, self.width)

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of the anchors, their hashes and those of their surroundings."""
        edge = np.zeros(self.width - 1, np.uint64)
        chosen = np.flatnonzero(text_hash.sliding(np.maximum, np.concatenate((edge, self.least, edge)), self.width) == self.hashes)
        places = chosen + self.begin
        left, right = np.maximum(0, places - self.width + 1), np.minimum(self.end, places + self.size)
        around = text_hash.range_hashes(self.sums, left - self.low, right - self.low)
        clipped = ((places - left) * self.size + right - places).astype(np.uint64)
        return places, self.hashes[chosen], text_hash.mix(around + clipped)

    def halves(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the anchors in this block with half of the surroundings, and their places: 2 n before, 2 n + 1 after."""
        half, hashes, found = (self.width - 1) // 2, [], []
        places = places[(places >= self.begin) & (places < self.begin + len(self.hashes))]
        for side, (left, right) in enumerate(((half, self.anchor), (0, self.anchor + half))):
            inside = places[(places >= left) & (places + right <= self.end)]
            at = inside - self.low
            hashes.append(text_hash.range_hashes(self.sums, at - left, at + right) ^ np.uint64(side))
            found.append(2 * inside + side)
        return np.concatenate(hashes), np.concatenate(found)

    def windows(self, places: np.ndarray, least: int = 0, most: int | None = None) -> np.ndarray:
        """Whether each window has its anchor at one of ``places``, with ``least`` to ``most`` bytes before it."""
        most = self.width - 1 if most is None else most
        places = places[(places >= self.begin) & (places < self.begin + len(self.hashes))] - self.begin
        at = np.full(len(self.hashes), _NONE)
        at[places] = self.hashes[places]
        return text_hash.sliding(np.minimum, at, most - least + 1)[least:least + len(self.least)] == self.least

    def window_hashes(self, chosen: np.ndarray) -> np.ndarray:
        starts = chosen + self.begin - self.low
        return text_hash.range_hashes(self.sums, starts, starts + self.size)


def _blocks(text: str | None, size: int, anchor: int) -> Iterator[Block]:
    data = np.frombuffer((text or "").encode(), np.uint8)
    for begin in range(0, len(data) - size + 1, _BLOCK):
        yield Block(data, begin, size, anchor)


def _rows(name_types: dict[str, pa.DataType], of_row: Callable[[dict], Iterator[tuple[np.ndarray, ...]]]):
    """A mapInArrow function: for each document, rows of its id and of the columns that ``of_row`` yields."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), 256):
                rows, owners, columns = batch.slice(begin, 256), [], []
                for row, values in enumerate(rows.drop_columns("doc_id").to_pylist()):
                    for found in of_row(values):
                        owners.append(np.full(len(found[0]), row))
                        columns.append(found)
                if owners:
                    arrays = [pa.array(np.concatenate(c)).cast(t) for c, t in zip(zip(*columns), name_types.values())]
                    yield pa.RecordBatch.from_arrays(
                        [rows.column("doc_id").take(pa.array(np.concatenate(owners))), *arrays],
                        ["doc_id", *name_types])
    return run


def _removed(text: str | None, anchors: list[int] | None, windows: list[int] | None, size: int,
             anchor: int) -> np.ndarray:
    """Starts and ends of the removed runs of a text."""
    change = np.zeros(len((text or "").encode()) + 1, np.int32)
    for block in _blocks(text, size, anchor):
        starts = np.flatnonzero(block.windows(np.array(anchors or [], np.int64))) + block.begin
        change[starts] += 1
        change[starts + size] -= 1
    starts = np.unique(np.array(windows or [], np.int64))
    change[starts] += 1
    change[starts + size] -= 1
    covered = np.concatenate(([False], np.cumsum(change)[:-1] > 0, [False]))
    return np.flatnonzero(covered[1:] != covered[:-1]).reshape(-1, 2)


def _cleaned(size: int, anchor: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), 256):
                rows, spans, kept = batch.slice(begin, 256), [], []
                for row in rows.drop_columns("doc_id").to_pylist():
                    data, found = (row["text"] or "").encode(), np.empty((0, 2), np.int64)
                    if row["anchors"] or row["windows"]:
                        found = _removed(row["text"], row["anchors"], row["windows"], size, anchor)
                    spans.append([{"start": a, "end": b} for a, b in found.tolist()])
                    edges = [0, *found.reshape(-1).tolist(), len(data)]
                    kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()),
                                                                               ("end", pa.int64())]))),
                     pa.array(kept, pa.binary())], ["doc_id", "spans", "kept"])
    return run


def remove_repeats(spark: SparkSession, docs: DataFrame, size: int = 50, anchor: int = 26, id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Per document the removed runs, in bytes, and the bytes that stay."""
    work = Workspace(spark, "repeated_strings")
    docs = docs.select(F.col(id).alias("doc_id"), F.col(text).alias("text"))
    key = docs.schema["doc_id"].dataType.simpleString()

    def anchors_of(row: dict) -> Iterator[tuple[np.ndarray, ...]]:
        for block in _blocks(row["text"], size, anchor):
            places, hashes, around = block.anchors()
            yield *((h >> np.uint64(32)).astype(np.uint32).view(np.int32) for h in (hashes, around)), places

    def halves_of(row: dict) -> Iterator[tuple[np.ndarray, ...]]:
        for block in _blocks(row["text"], size, anchor):
            hashes, places = block.halves(np.array(row["places"], np.int64))
            yield hashes.view(np.int64), places

    def windows_of(row: dict) -> Iterator[tuple[np.ndarray, ...]]:
        places, added = np.array(row["places"], np.int64), size - anchor
        before, after = places[places % 2 == 0] // 2, places[places % 2 == 1] // 2
        for block in _blocks(row["text"], size, anchor):
            chosen = np.flatnonzero(block.windows(before, least=added // 2)
                                    | block.windows(after, most=added - added // 2))
            yield block.window_hashes(chosen).view(np.int64), chosen + block.begin

    def look_up(places: DataFrame, of_row: Callable[[dict], Iterator[tuple[np.ndarray, ...]]]) -> DataFrame:
        """Hashes around the places of each document, with the first and last document that has them."""
        places = places.where("size(places) > 0").select("doc_id", "places")
        group = Window.partitionBy("hash")
        return docs.join(places, "doc_id").mapInArrow(
            _rows({"hash": pa.int64(), "place": pa.int32()}, of_row), f"doc_id {key}, hash long, place int"
        ).withColumns({"first": F.min("doc_id").over(group), "last": F.max("doc_id").over(group)})

    found = docs.where("doc_id is not null").mapInArrow(
        _rows({"anchor": pa.int32(), "around": pa.int32(), "place": pa.int32()}, anchors_of),
        f"doc_id {key}, anchor int, around int, place int")
    same, alike = Window.partitionBy("anchor"), Window.partitionBy("anchor", "around")
    with settings(spark, _DROP_SHUFFLES):
        found = work.keep(
            found.withColumns({"first": F.min("doc_id").over(alike), "least": F.min("around").over(same),
                               "most": F.max("around").over(same)})
            .withColumn("repeats", F.col("doc_id") > F.col("first")).where("repeats or least < most")
            .groupBy("doc_id").agg(F.collect_list(F.when(F.col("repeats"), F.col("place"))).alias("anchors"),
                                   F.collect_list(F.when(~F.col("repeats"), F.col("place"))).alias("places")), "anchors")

        unsure = work.keep(look_up(found, halves_of).where("first < last").groupBy("doc_id")
                           .agg(F.collect_list("place").alias("places")), "halves")
        windows = work.keep(look_up(unsure, windows_of).where("doc_id > first").groupBy("doc_id")
                            .agg(F.collect_list("place").alias("windows")), "windows")
        repeats = work.keep(found.where("size(anchors) > 0").select("doc_id", "anchors")
                            .join(windows, "doc_id", "full"), "repeats")
    return docs.join(repeats, "doc_id", "left").mapInArrow(
        _cleaned(size, anchor), f"doc_id {key}, spans array<struct<start: long, end: long>>, kept binary")
