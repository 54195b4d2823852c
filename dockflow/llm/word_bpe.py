"""Token ids of whole texts by a lower-casing word tokenizer file.

The tokenizer first cuts a text into pieces: words, digits and runs of other
characters.  It never joins characters of two pieces, so the ids of a text are
those of its pieces in order.  Each worker process keeps the ids of the short
pieces that it has met, which saves most of the work.
"""

from __future__ import annotations

import functools
import itertools
import re
import struct

from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: Text that Python lower-cases and cuts like the tokenizer: ASCII, Latin-1 letters and common punctuation.
_PLAIN = re.compile(r"[\t-\r -~À-ÖØ-öø-ÿ«»°§’‘“”–—…€]*")
#: The pieces of lower-case plain text.
_PIECES = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|'(?:s|t|re|ve|m|ll|d)|[^\t-\r a-z0-9ß-öø-ÿ]+")
_WORDS = re.compile(r"[^\t-\r ]+")
_MOST_KNOWN = 400_000
_LONGEST_KNOWN = 64


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _PieceIds(dict):
    """Ids of pieces, computed when they are first asked for."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._model = tokenizer.model
        self._bytes = ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, piece: str) -> bytes:
        spelled = piece if piece.isascii() else self._bytes.pre_tokenize_str(piece)[0][0]
        ids = _packed([token.id for token in self._model.tokenize(spelled)])
        if len(piece) <= _LONGEST_KNOWN:
            if len(self) >= _MOST_KNOWN:
                self.clear()
            self[piece] = ids
        return ids


class WordEncoder:
    """Encodes texts to unsigned 32-bit little-endian ids, without special tokens."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._ids = _PieceIds(self._tokenizer)
        self.largest_id = max(self._tokenizer.get_vocab(with_added_tokens=True).values())

    def encode(self, text: str | None) -> bytes:
        text = text or ""
        if _PLAIN.fullmatch(text):
            return self._encode_plain(text)
        runs = itertools.groupby(_WORDS.findall(text), lambda word: _PLAIN.fullmatch(word) is not None)
        return b"".join(self._encode_plain(" ".join(words)) if plain else
                        _packed(self._tokenizer.encode(" ".join(words), add_special_tokens=False).ids)
                        for plain, words in runs)

    def _encode_plain(self, text: str) -> bytes:
        return b"".join(map(self._ids.__getitem__, _PIECES.findall(text.lower())))


@functools.cache
def encoder(path: str) -> WordEncoder:
    """The worker process's encoder for a tokenizer file, which every executor must be able to read."""
    return WordEncoder(path)
