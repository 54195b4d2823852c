"""Index searches against comparisons of all pairs, on random texts of small alphabets."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from dockflow.functions.similarity import ratio
from dockflow.operators import ngram_index


def _texts(draw: random.Random, letters: str, longest: int) -> tuple[list[str], list[str]]:
    """Names, and texts of which half are names with a few changes."""
    def text() -> str:
        return "".join(draw.choices(letters, k=draw.randint(0, longest)))

    names = sorted({text() for _ in range(120)})
    texts = {text() for _ in range(60)}
    for name in draw.sample(names, min(60, len(names))):
        for _ in range(draw.randint(0, 4)):
            at = draw.randint(0, len(name))
            name = name[:at] + draw.choice(["", *letters]) + name[at + draw.randint(0, 1):]
        texts.add(name)
    return names, sorted(texts)


@pytest.mark.parametrize("letters,longest", [("ab", 9), ("abcde ", 15), ("abcdefgh", 28), ("aé💡 .$", 18)])
def test_same_hits_as_all_pairs(spark, letters, longest):
    names, texts = _texts(random.Random(longest), letters, longest)
    t, n = spark.createDataFrame([(x,) for x in texts], "t string"), spark.createDataFrame([(x,) for x in names], "n string")
    best = {x: max((ratio(name, x), name) for name in names) for x in texts if x}
    index = ngram_index.index_names(n, "n")
    for cutoff in (0.6, 0.7):
        found = {(r.t, (r.ratio, r.n)) for r in ngram_index.most_similar(t, "t", index, "n", cutoff).collect()}
        assert found == {(x, hit) for x, hit in best.items() if hit[0] >= cutoff}
    found = {(r.t, r.n) for r in ngram_index.containing_pairs(t, "t", index, "n").collect()}
    assert found == {(x, name) for x in texts for name in names if x and x in name}


def test_similar_texts_share_the_grams_asked_for():
    draw = random.Random(8)
    for _ in range(3000):
        a = "".join(draw.choices("abcd", k=draw.randint(1, 30)))
        b = "".join(c for c in a if draw.random() < 0.9) + draw.choice(["", "ab", "cdcd"])
        cutoff = ratio(a, b)
        for size in ngram_index.SIZES:
            grams = [Counter(x[i:i + size] for i in range(len(x) - size + 1)) for x in (a, b)]
            assert (grams[0] & grams[1]).total() >= ngram_index.least_shared(len(a + b), cutoff, size) - 1e-9


def _made_up_names(n: int, seed: int) -> list[str]:
    draw = random.Random(seed)
    parts = [a + b for a in "bcdfglmnprstvz" for b in ("a", "e", "i", "o", "u", "an", "or", "el")]
    ends = ["sarl", "sa", "gmbh", "logistique", "transports", "distribution"]
    return ["".join(draw.choices(parts, k=draw.randint(2, 5))) + " " + draw.choice(ends) for _ in range(n)]


def test_candidates_grow_with_the_texts_and_not_with_all_pairs(spark):
    few = []
    for n in (300, 3000):
        names = _made_up_names(n, n)
        misread = [name.replace("a", "e", 1) for name in names[:n // 3]]
        t = spark.createDataFrame([(x,) for x in misread], "t string")
        index = ngram_index.index_names(spark.createDataFrame([(x,) for x in names], "n string"), "n")
        few.append(ngram_index.similar_candidates(t, "t", index, "n", 0.9).count() / len(set(misread)))
    assert few[0] < 10 and few[1] < 20  # of 300 and 3,000 names


def _plain(text: str, labels: list[str]) -> tuple[str | None, str]:
    def code(x: str) -> str:
        return "".join(c for c in x if c.isascii() and c.isalnum()).upper()

    names = [(label, code(label.split(":", 1)[0]) if ":" in label else "", label.split(":", 1)[-1].strip().lower())
             for label in sorted(labels)]
    head, found, name = text.partition(" / ")
    own, name = (code(head), name) if found else ("", text)
    name = name.strip().lower()
    if hits := [label for label, c, _ in names if own and c == own]:
        return hits[0], "code"
    if hits := [label for label, _, n in names if name and n == name]:
        return hits[-1], "nom"
    if hits := [label for label, _, n in names if len(name) >= 3 and (name in n or n in name)]:
        return hits[0], "nom"
    best = max(((ratio(n, name), n, label) for label, _, n in names), default=(0,)) if name else (0,)
    return (best[2], "nom") if best[0] >= 0.7 else (None, "aucun")
