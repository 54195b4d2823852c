"""Formats conversations as token ids for training, with a mask of what the model learns.

A turn becomes ``<|start|>role<|message|>text<|end|>``.  The three marks are
reserved ids that no text can produce: role and text are encoded separately
and the marks are spliced in between.  Control strings of this and other chat
templates that occur inside a text are escaped by a backslash after their
first character, so that the formatted text is safe to read as a string, too;
strings that already have backslashes there get one more, which makes the
escape reversible.

The result has a row for each turn, and needs no shuffle: a conversation is
its rows in the order of ``turn``, however long it is.

Defined results: a null role or text counts as empty; rows with the same turn
are ordered by role and text; a null conversation id is an id of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm import byte_bpe

MARKS = ("<|start|>", "<|message|>", "<|end|>")

#: Control strings of common chat templates: first character and rest.
_CONTROL = regex.compile(r"([<\[])(\\*)(\|[a-z_]+\|>|/?s>|/?INST\]|/?SYS>>)")


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _CONTROL.sub(lambda m: m[1] + m[2][1:] + m[3], text)


def _format_turn(codec: byte_bpe.ByteBPE, role: str, text: str, learned: str) -> tuple[bytes, bytes]:
    """Ids and mask of a turn.  The mask is the prefix sum of +1 where the learned text begins and -1 where it ends."""
    start, message, end = (np.array([len(codec.tokens) + k], "<u4").tobytes() for k in range(len(MARKS)))
    head = start + codec.encode(escape(role)) + message
    body = codec.encode(escape(text))
    change = np.zeros((len(head) + len(body)) // 4 + 1, np.int8)
    if role == learned and body:
        change[len(head) // 4] += 1
        change[(len(head) + len(body)) // 4] -= 1
    return head + body + end, np.cumsum(change, dtype=np.int8).tobytes()


def format_turns(conversations: DataFrame, ranks: str, learned: str = "assistant") -> DataFrame:
    """Per turn its ids, as unsigned 32-bit little-endian integers, and the loss mask, a byte for each id."""
    @F.pandas_udf("ids binary, mask binary")
    def run(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        codec = byte_bpe.codec(ranks)
        return pd.DataFrame([_format_turn(codec, role or "", text or "", learned) for role, text in zip(roles, texts)],
                            columns=["ids", "mask"])

    return conversations.select("conv_id", "turn", run("role", "text").alias("f")).select("conv_id", "turn", "f.*")


def read_turns(formatted: DataFrame, ranks: str) -> DataFrame:
    """Role, text, learned text and length of the formatted text of each turn, read from its ids and mask alone."""
    def read(codec: byte_bpe.ByteBPE, packed: bytes, mask: bytes) -> tuple[str, str, str, int]:
        ids = np.frombuffer(packed, "<u4")
        start, message, end = np.flatnonzero(ids >= len(codec.tokens))
        role, text = (codec.decode(part.tobytes()).decode() for part in (ids[start + 1:message], ids[message + 1:end]))
        learned = codec.decode(ids[np.frombuffer(mask, np.int8) == 1].tobytes()).decode()
        return unescape(role), unescape(text), unescape(learned), len("".join(MARKS)) + len(role) + len(text)

    @F.pandas_udf("role string, text string, learned string, formatted_chars long")
    def run(ids: pd.Series, masks: pd.Series) -> pd.DataFrame:
        codec = byte_bpe.codec(ranks)
        return pd.DataFrame([read(codec, *turn) for turn in zip(ids, masks)],
                            columns=["role", "text", "learned", "formatted_chars"])

    return formatted.select("conv_id", "turn", run("ids", "mask").alias("r")).select("conv_id", "turn", "r.*")


_SUMMARY = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]


def _summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Digests of sorted turns; only the running digest of one conversation is held, however long it is."""
    now, turns, loss, counts = None, None, None, None

    def summary() -> list:
        n_turns, loss_chars, formatted_chars = counts
        return [now[0], n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), formatted_chars]

    for batch in batches:
        done = []
        for conv_id, role, text, learned, chars in zip(*(batch[c] for c in (
                "conv_id", "role", "text", "learned", "formatted_chars"))):
            key = (None if pd.isna(conv_id) else conv_id,)
            if key != now:
                if now:
                    done.append(summary())
                now, turns, loss, counts = key, hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
            turns.update(f"{role}\n{text}\n".encode())
            loss.update(learned.encode())
            counts = [counts[0] + 1, counts[1] + len(learned), counts[2] + chars]
        yield pd.DataFrame(done, columns=_SUMMARY).astype({"conv_id": object})
    if now:
        yield pd.DataFrame([summary()], columns=_SUMMARY).astype({"conv_id": object})


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation the number of turns and digests of its turns and of its learned text, in order."""
    key = turns.schema["conv_id"].dataType.simpleString()
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInPandas(
        _summarise, f"conv_id {key}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                    "formatted_chars long")
