"""Cuts an HTML page into its blocks of text and describes each by where it stands and by its words.

A block is the text between two block-level tags.  Its tag path holds the
names, classes, ids and roles of all elements around it, hashed to bits.
Scripts, styles and other elements without readable text are left out.
"""

from __future__ import annotations

import functools
import html
import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np

PATH_BITS, WORD_CELLS = 256, 128
FEATURES = PATH_BITS + WORD_CELLS + 3

_UNREAD = "script|style|title|template|noscript|textarea|select|svg|iframe|object"
#: Comments, elements that are not read, tags and declarations; each alternative ends at the end of a cut-off page.
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_UNREAD})(?=[\s/>])[^>]*>.*?(?:</\1[^>]*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|</?[a-z][^>]*>|<[!?/][^>]*>", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html label legend li main menu nav ol option p pre section summary "
    "table tbody td tfoot th thead tr ul".split())
#: Open elements that a start tag ends, as their end tags may be left out; ``p`` is ended by every block.
_ENDED = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"),
          "tr": ("td", "th", "tr")}


@dataclass
class Block:
    text: str
    path: int
    linked: int


@functools.lru_cache(1 << 16)
def _path_bits(name: str, attributes: str) -> int:
    """The bits of an element's name and of the words in its class, id and role."""
    words = {f"<{name}"}
    for found in _NAMES.findall(attributes):
        words.update(part.lower() for part in _NAME_PARTS.findall("".join(found)))
    bits = 0
    for word in words:
        bits |= 1 << crc32(word.encode()) % PATH_BITS | 1 << crc32(b"2" + word.encode()) % PATH_BITS
    return bits


class _Reader:
    def __init__(self):
        self.blocks: list[Block] = []
        self.open: list[tuple[str, int]] = []  # the name of each open element and the bits of its path
        self.counts: dict[str, int] = {}
        self._new_block()

    def _new_block(self) -> None:
        self.pieces, self.path, self.linked = [], None, 0

    def end_block(self) -> None:
        text = "".join(self.pieces)
        text = " ".join((html.unescape(text) if "&" in text else text).split())
        if text:
            self.blocks.append(Block(text, self.path or 0, self.linked))
        self._new_block()

    def add(self, text: str) -> None:
        if self.path is None and not text.isspace():
            self.path = self.open[-1][1] if self.open else 0
        if self.counts.get("a"):
            self.linked += len(text)
        self.pieces.append(text)

    def _close(self, names: tuple[str, ...], within_block: bool = False) -> None:
        """Close the innermost open element of these names with all in it, unless a list, table or block keeps it."""
        if not any(self.counts.get(name) for name in names):
            return
        for at in range(len(self.open) - 1, -1, -1):
            name = self.open[at][0]
            if name in names:
                for closed, _ in self.open[at:]:
                    self.counts[closed] -= 1
                del self.open[at:]
                return
            if within_block and name in _BLOCKS:
                return

    def start(self, name: str, attributes: str) -> None:
        if name in _BLOCKS:
            self.end_block()
            self._close(("p",), within_block=True)
            if name in _ENDED:
                self._close(_ENDED[name], within_block=True)
        if name == "br":
            self.pieces.append(" ")
        if name not in _EMPTY:
            around = self.open[-1][1] if self.open else 0
            self.open.append((name, around | _path_bits(name, attributes)))
            self.counts[name] = self.counts.get(name, 0) + 1

    def end(self, name: str) -> None:
        if name in _BLOCKS:
            self.end_block()
        self._close((name,), within_block=name not in _BLOCKS)


def blocks(page: str | None) -> list[Block]:
    """The blocks of a page that have text, in order."""
    page, reader, at = f"{page or ''}>", _Reader(), 0  # the mark ends a tag that was cut off
    for found in _MARKUP.finditer(page):
        if found.start() > at:
            reader.add(page[at:found.start()])
        at = found.end()
        if name := found[3]:
            if found[2]:
                reader.end(name.lower())
            else:
                reader.start(name.lower(), found[4])
    if at < len(page) - 1:
        reader.add(page[at:-1])
    reader.end_block()
    return reader.blocks


def features(found: list[Block]) -> np.ndarray:
    """One row per block: the bits of its path, its hashed words, its length, its share of links and of full stops."""
    rows = np.zeros((len(found), FEATURES), np.float32)
    paths = b"".join(block.path.to_bytes(PATH_BITS // 8, "little") for block in found)
    rows[:, :PATH_BITS] = np.unpackbits(np.frombuffer(paths, np.uint8).reshape(-1, PATH_BITS // 8), axis=1)
    for row, block in zip(rows, found):
        words = block.text.lower().encode(errors="replace").split()
        counts = np.bincount([crc32(word) % WORD_CELLS for word in words], minlength=WORD_CELLS)
        row[PATH_BITS:-3] = np.sqrt(counts / len(words))
        row[-3:] = (np.log1p(len(words)) / 4, min(1, block.linked / len(block.text)),
                    min(1, 10 * block.text.count(".") / len(words)))
    return rows
