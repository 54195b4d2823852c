"""Extracts the main text of web pages: the article, without what the site puts around it.

A bidirectional LSTM reads the blocks of a page in order, each by its tag path
and its hashed words, and labels every block with the whole page as context.
It is trained on pages laid out here from blocks of the pages themselves, so
that the role of each block is known: articles in many kinds of markup, with
menus, notices, adverts, forms, comments and the like around and within them.

Blocks hold decoded text with single spaces; those of the article are joined
by line feeds.  Defined results: a null or empty page has an empty text, like
one without an article; unclosed and cut-off markup is read as browsers do;
repeated rows get the same text; an empty table gives an empty result.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.html_blocks import FEATURES, blocks, features
from dockflow.llm.sequence_labels import SequenceLabeller

#: Elements that hold articles: name, then classes.
ARTICLES = ["article", "article", "article post", "main", "main content", "div article body", "div content", "div story",
            "div post body", "div entry content", "section article text", "td text", "div", "div main column"]
#: Elements that hold other parts of a page, by the kind of blocks in them.
AROUND = {
    "links": ["nav", "nav", "nav menu", "ul menu", "div navigation", "div breadcrumbs", "div tags", "div share social",
              "aside related", "div related posts", "ul pagination", "div topbar", "footer links", "header menu"],
    "lines": ["footer", "footer", "footer copyright", "div footer legal", "header", "header banner", "div masthead",
              "div ad", "div ad", "div ads", "div advert", "div advertisement", "ins sponsored", "div promo", "aside",
              "aside sidebar", "div sidebar widget", "div cookie notice", "div consent banner", "div alert",
              "section notice", "div disclaimer", "div popup modal", "div byline meta"],
    "forms": ["form", "form newsletter", "div newsletter signup", "form search", "div login", "form subscribe contact"],
    "comments": ["section comments", "div comments", "ol comment list", "div comment", "div discussion thread",
                 "div replies", "section responses", "ul reviews"],
}
_INLINE = ["b", "i", "em", "a", "strong", "span"]
#: Marks the texts of the article in a page that is laid out here.
_MARK = "\ue000"


class PageLayouts:
    """Draws pages filled with short and long texts; blocks of the article start with a mark."""

    def __init__(self, texts: list[str], seed: int = 0):
        self.draw, self.nameless = random.Random(seed), 0.0
        self.short = [t for t in texts if len(t) <= 80] or ["Home"]
        self.long = [t for t in texts if len(t) > 80] or self.short

    def _text(self, long: bool, most: int = 400) -> str:
        words = self.draw.choice(self.long if long else self.short).split()
        size = self.draw.randint(1, most if long else 8)
        begin = self.draw.randrange(max(1, len(words) - size))
        return " ".join(words[begin:begin + size]).replace("&", "&amp;").replace("<", "&lt;")

    def _within(self, element: str, inner: str) -> str:
        name, *classes = element.split()
        if self.draw.random() < self.nameless:
            name, classes = "div", []
        if not classes:
            return f"<{name}>{inner}</{name}>"
        names = self.draw.choice([" ", "-", "_"]).join(classes)
        return f'<{name} {self.draw.choice(["class", "class", "id"])}="{names}">{inner}</{name}>'

    def _blocks(self, kind: str) -> str:
        draw, n = self.draw, self.draw.randint(1, 8)
        if kind == "links":
            return "".join(draw.choice(["<li><a href='/'>{}</a></li>", "<a href='/'>{}</a> "]).format(self._text(False))
                           for _ in range(n))
        if kind == "forms":
            return "".join(f"<label>{self._text(False)}</label><input>" for _ in range(min(n, 4))) + "<button>Ok</button>"
        if kind == "comments":
            return "".join(f"<{tag}>{self._text(draw.random() < 0.8, 80)}</{tag}>"
                           for tag in draw.choices(["p", "li", "div", "h4", "blockquote"], k=n))
        return " ".join(draw.choice(["{}", "{}", "<p>{}</p>", "<div>{}</div>", "<h3>{}</h3>"]).format(
            self._text(draw.random() < 0.5, 40)) for _ in range(min(n, 3)))

    def _around(self) -> str:
        kind = self.draw.choices(list(AROUND), [3, 5, 1, 2])[0]
        return self._within(self.draw.choice(AROUND[kind]), self._blocks(kind))

    def _article(self) -> str:
        draw, parts = self.draw, []
        if draw.random() < 0.8:
            heading = draw.choice(["h1", "h1", "h2"])
            parts.append(f"<{heading}>{_MARK}{self._text(draw.random() < 0.5, 20)}</{heading}>")
        for _ in range(draw.choice([0, 1, 2, 4, 8, 16, 30])):
            tag, text = draw.choice(["p"] * 12 + ["li", "h2", "h3", "blockquote", "pre", "td"]), self._text(
                draw.random() < 0.8)
            if draw.random() < 0.2:
                inline = draw.choice(_INLINE)
                text = f"<{inline}>{text}" + draw.choice(["<br>", f"</{inline}>"])
            parts.append(f"<{tag}>{_MARK}{text}" + (f"</{tag}>" if draw.random() < 0.9 else ""))
            if draw.random() < 0.03:
                parts.append(self._around())
        if draw.random() < 0.2:
            parts.append(self._around())
        return self._within(draw.choice(ARTICLES), "".join(parts))

    def page(self) -> str:
        draw = self.draw
        self.nameless = draw.choice([0, 0, 0, 0.5, 1])  # so that context and words are learnt as well
        before, after = ("".join(self._around() for _ in range(draw.choice([0, 1, 2, 2, 3, 5]))) for _ in range(2))
        middle = self._article() if draw.random() < 0.97 else ""
        inner = before + middle + after
        if draw.random() < 0.4:
            inner = self._within(draw.choice(["div wrapper", "div page", "div container", "div", "table"]), inner)
        return f"<html><body>{inner}</body></html>"

    def labelled(self) -> tuple[np.ndarray, np.ndarray]:
        """The features of the blocks of a new page, and 1 for those of its article."""
        found = blocks(self.page())
        labels = np.array([_MARK in block.text for block in found], np.float32)
        for block in found:
            block.text = block.text.replace(_MARK, "") or "-"
        return features(found), labels


def train(pages: DataFrame, html: str = "html", most_pages: int = 300, most_chars: int = 100_000,
          layouts: int = 2000) -> SequenceLabeller:
    """A labeller trained on ``layouts`` pages filled with blocks of at most ``most_pages`` pages.

    These are chosen by a hash of their text among those of up to ``most_chars`` characters.
    """
    sample = (pages.where(F.length(html) <= most_chars).select(html).orderBy(F.xxhash64(html), html)
              .limit(most_pages).collect())
    drawn = PageLayouts([block.text for row in sample for block in blocks(row[0])])
    sequences, labels = zip(*(pair for pair in (drawn.labelled() for _ in range(layouts)) if len(pair[1])))
    model = SequenceLabeller(FEATURES)
    model.fit(list(sequences), list(labels))
    return model


def article(found: list, labels: np.ndarray) -> str:
    return "\n".join(block.text for block, label in zip(found, labels) if label > 0.5)


def main_texts(pages: list[str | None], model: SequenceLabeller) -> list[str]:
    """The main text of each page."""
    found, texts = [blocks(page) for page in pages], [""] * len(pages)
    for i, labels in model.label([features(page) for page in found]):
        texts[i] = article(found[i], labels)
    return texts


def extract(spark: SparkSession, pages: DataFrame, model: SequenceLabeller | None = None,
            html: str = "html", rows: int = 512) -> DataFrame:
    """The pages with column ``text`` in place of ``html``."""
    sent = spark.sparkContext.broadcast(model or train(pages, html))
    schema = pages.drop(html, "text").schema.add("text", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), rows):
                part = batch.slice(begin, rows)
                texts = main_texts(part.column(html).to_pylist(), sent.value)
                yield pa.RecordBatch.from_arrays([*(part.column(name) for name in schema.names[:-1]),
                                                  pa.array(texts, pa.string())], schema.names)

    return pages.select(*schema.names[:-1], html).mapInArrow(run, schema)
