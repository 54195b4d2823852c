"""Byte-level BPE: texts to token ids and back, for vocabularies given as ranks of byte strings.

Each match of the split pattern is encoded separately.  Its bytes are mapped
to printable characters, one for one, so that the tokenizers library can merge
them; decoding reverses the table.  A character may be split over several
tokens: decoded tokens are joined as bytes before anything reads them as text.

Defined results: a null text counts as empty and has no ids; strings of
special tokens are ordinary text.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import models

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_MOST_KNOWN = 300_000
_ROWS = 512


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else the next free one from code point 256."""
    printable = {*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(256, 512))
    return [chr(b if b in printable else next(free)) for b in range(256)]


def _halves(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The two tokens that a token is merged from: what merging by lower ranks leaves of it."""
    parts = [token[i:i + 1] for i in range(len(token))]
    while len(parts) > 2:
        rank, at = min((ranks.get(a + b, len(ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return parts[0], parts[1]


@functools.cache
def token_table(path: str) -> dict[int, bytes]:
    """The bytes of each token of a rank file: all that decoding needs."""
    with open(path, "rb") as lines:
        return {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}


class ByteBPE:
    """Encoder and decoder for a rank file."""

    def __init__(self, path: str, pattern: str = PATTERN):
        self.tokens = token_table(path)
        ranks = {token: rank for rank, token in self.tokens.items()}
        self._characters = "".join(byte_characters())
        merges = [tuple(map(self._mapped, _halves(token, ranks)))
                  for token in sorted(ranks, key=ranks.get) if len(token) > 1]
        self._model = models.BPE({self._mapped(token): rank for token, rank in ranks.items()}, merges)
        self._split = regex.compile(pattern).findall
        self._known: dict[str, bytes] = {}

    def _mapped(self, data: bytes) -> str:
        return data.decode("latin-1").translate(self._characters)

    def _ids(self, piece: str) -> bytes:
        return np.array([token.id for token in self._model.tokenize(self._mapped(piece.encode()))], "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """Ids as unsigned 32-bit little-endian integers."""
        known, found = self._known, []
        for piece in self._split(text or ""):
            ids = known.get(piece)
            if ids is None:
                ids = self._ids(piece)
                if len(piece) <= 40:
                    if len(known) >= _MOST_KNOWN:
                        known.clear()
                    known[piece] = ids
            found.append(ids)
        return b"".join(found)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def offsets(self, ids: bytes) -> np.ndarray:
        """The byte of the text where each token starts, and the text's end."""
        lengths = [len(self.tokens[i]) for i in np.frombuffer(ids, "<u4").tolist()]
        return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


@functools.cache
def codec(path: str) -> ByteBPE:
    """The worker process's codec for a rank file, which every executor must be able to read."""
    return ByteBPE(path)


def encode(docs: DataFrame, ranks: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document ``ids``, packed as unsigned 32-bit little-endian integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), _ROWS):
                rows = batch.slice(begin, _ROWS)
                ids = [codec(ranks).encode(value.as_py()) for value in rows.column("text")]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    docs = docs.select(F.col(id).alias("doc_id"), F.col(text).alias("text"))
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary")


def _read(ranks: str):
    """What packed ids stand for, a few rows at a time, as numbers and texts take far more room than ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = token_table(ranks)
        for batch in batches:
            for begin in range(0, len(batch), _ROWS):
                rows, counts, numbers, texts = batch.slice(begin, _ROWS), [], [], []
                for packed in rows.column("ids"):
                    ids = np.frombuffer(packed.as_py(), "<u4").tolist()
                    counts.append(len(ids))
                    numbers.append(" ".join(map(str, ids)))
                    texts.append(b"".join(map(known.__getitem__, ids)))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(counts, pa.int64()), pa.array(numbers, pa.string()),
                     pa.array(texts, pa.binary())], ["doc_id", "n_tokens", "numbers", "decoded"])
    return run


def read_back(tokens: DataFrame, ranks: str) -> DataFrame:
    """For each row of ``encode``'s result, what its ids stand for.

    ``n_tokens`` counts them, ``numbers`` has them as decimal numbers joined by
    blanks, and ``decoded`` is the text in bytes.
    """
    key = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.mapInArrow(_read(ranks), f"doc_id {key}, n_tokens long, numbers string, decoded binary")
