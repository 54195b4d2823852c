"""Source divergence, vector clusters and page texts against plain versions, on small rows made up here."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockflow.llm import clustering, divergence, html_blocks, main_text
from dockflow.llm.sequence_labels import SequenceLabeller

WORDS = "the of größe éa 日本 zeta alpha Beta gamma delta".split()


def _plain_audit(rows, least):
    """(lang, source, part, item, value, rank) by plain loops over all terms and pairs."""
    counts, having = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        found = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(found)
        having[lang or ""].update(set(found))
    for lang, source in counts:
        kept = [t for t, n in having[lang].items() if n >= least]
        own = {s: c for (of, s), c in counts.items() if of == lang}
        own[None] = sum(own.values(), Counter())  # all sources of the language

        def shares(count):
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10 ** 9 * (count[t] + 2) // total for t in kept}

        p = {s: shares(c) for s, c in own.items()}
        gaps = {s: {t: (p[source][t] - p[s][t]) ** 2 // (p[source][t] + p[s][t]) for t in kept} for s in own}
        pairs = {s: sum(gap.values()) for s, gap in gaps.items() if s not in (None, source)}
        apart = {t: gaps[None][t] for t in kept if own[source][t] and p[source][t] > p[None][t]}
        for part, values, most in (("pair", pairs, None), ("term", apart, 10)):
            ranked = sorted(values.items(), key=lambda item: (-item[1], item[0].encode()))
            yield from ((lang, source, part, item, value, rank + 1)
                        for rank, (item, value) in enumerate(ranked[:most]))


def test_sources_are_compared_as_by_plain_loops(spark):
    draw = random.Random(5)
    rows = [(i, " ".join(draw.choices(WORDS, k=draw.randint(0, 9))), draw.choice(["en", "de"]), draw.choice("abc"))
            for i in range(120)]
    rows += [(1, "The THE of", "en", s) for s in "aabbbbc"] + [(None, None, None, None), (7, "rare", "en", "none")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    for least in (1, 10, 1000):
        found = [tuple(r) for r in divergence.audit(spark, docs, least_documents=least).collect()]
        assert sorted(found) == sorted(set(_plain_audit(rows, least)))
    assert divergence.audit(spark, docs.limit(0)).count() == 0


def test_many_copies_in_many_sources(spark):
    rows = [(i, "one two", "en", f"s{i % 40}") for i in range(400)] + [(i, f"w{i % 3}x", "en", "s1") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("n", F.lit(1))
    found = {tuple(r) for r in divergence.audit(spark, docs).collect()}
    assert found == set(_plain_audit(rows, 10))


def _plain_clusters(vectors, k, rounds):
    centroids = vectors[:k].copy()
    for r in range(rounds + 1):
        distances = np.square(vectors[:, None] - centroids).sum(2)
        cluster = distances.argmin(1)
        if r < rounds:
            for j in set(cluster.tolist()):
                centroids[j] = vectors[cluster == j].sum(0) // (cluster == j).sum()
    return cluster, distances.min(1), centroids


@pytest.mark.parametrize("spread,k", [(3, 4), (400, 9), (1 << 26, 5), (400, 1)])
def test_clusters_equal_those_of_full_comparisons(spark, spread, k):
    vectors = np.random.default_rng(k).integers(-spread, spread, (300, 5))
    vectors[100:200] = vectors[0]  # ties and repeated rows
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<int>")
    found = sorted(clustering.assign(spark, frame, k, 6, F.col("vec_id")).collect())
    cluster, distance, centroids = _plain_clusters(vectors, k, 6)
    assert [r.cluster for r in found] == cluster.tolist() and [r.distance for r in found] == distance.tolist()
    assert all(r.centroid == centroids[r.cluster].tolist() for r in found)


def test_bounds_spare_most_comparisons():
    draw = np.random.default_rng(1)
    old = draw.normal(0, 900, (6, 8)).astype(np.int64)
    vectors = old[draw.integers(0, 6, 500)] + draw.integers(-20, 20, (500, 8))
    distances = np.sqrt(clustering.squared_distances(vectors, old))
    nearest, second = np.sort(distances, axis=1)[:, :2].T
    # The centroids went far away and came back: the sum of their moves would prove nothing.
    still = clustering.Assignment([old, old + 5000, old + 1]).still_nearest(
        distances.argmin(1), nearest, second, np.zeros(500, int))
    assert still.mean() > 0.95


def test_odd_vectors(spark):
    rows = [(1, [0.5, -0.001]), (None, [1.0, 2.0]), (2, [1.0]), (3, None), (4, [float("nan"), 0.0]), (5, [None, 1.0]),
            (6, [float("-inf"), 0.0]), (7, [3e38, 0.0]), (1, [0.5, -0.001])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    whole = clustering.whole_components(frame, 2, 256)
    assert {(r.vec_id, *r.vector) for r in whole.collect()} == {(1, 128, -1), (None, 256, 512),
                                                               (7, clustering.LARGEST, 0)}
    assert clustering.assign(spark, whole, 40, 2, F.col("vec_id")).count() == 4
    assert clustering.assign(spark, whole.limit(0), 40, 2, F.col("vec_id")).count() == 0


def test_blocks_of_odd_markup():
    page = ("<!DOCTYPE html><title>No</title><ul><li>a &amp; b<li>c<a href='x>y'>d</a></ul><!-- <p>no --><p>e <b>f\n"
            "<br>g<p>h &lt;i&gt; 1 < 2<script>if (a > b) '</p>'</script><div/>k<table><tr><td>l<td>m</table>n<p cla")
    found = html_blocks.blocks(page)
    assert [b.text for b in found] == ["a & b", "cd", "e f g", "h <i> 1 < 2", "k", "l", "m", "n"]
    assert [b.linked for b in found][:3] == [0, 1, 0]
    for odd in (None, "", "<p", "<!--", "<script>x > y", " \n", "</p></p>", "<a " * 2000):
        assert html_blocks.blocks(odd) == []
    assert [b.text for b in html_blocks.blocks("<div>" * 20000 + "x")] == ["x"]


def test_gradients_match_small_steps():
    draw = np.random.default_rng(2)
    model = SequenceLabeller(5, width=3)
    model.weights = {name: w.astype(float) for name, w in model.weights.items()}
    items, back = draw.normal(size=(4, 2, 5)), np.array([[3, 1], [2, 0], [1, 2], [0, 3]])
    labels, counted = draw.integers(0, 2, (4, 2)).astype(float), np.array([[1, 1], [1, 1], [1, 0], [1, 0]], float)

    def loss():
        found, _ = model._forward(items, back)
        return -(counted * np.log(np.where(labels > 0, found, 1 - found))).sum() / counted.sum()

    for name, gradient in model._gradients(items, back, labels, counted).items():
        weight = model.weights[name].reshape(-1)
        for at in draw.integers(0, len(weight), 4):
            weight[at] += 1e-5
            up = loss()
            weight[at] -= 2e-5
            assert abs((up - loss()) / 2e-5 - gradient.reshape(-1)[at]) < 1e-3, name
            weight[at] += 1e-5


def test_articles_are_found_in_held_out_pages(spark):
    draw = random.Random(4)
    texts = [" ".join(draw.choices(WORDS, k=draw.choice([3, 60]))) + "." for _ in range(200)]
    pages = spark.createDataFrame([(i, f"<p>{t}</p>", "x") for i, t in enumerate(texts)],
                                  "page_id long, html string, text string")
    model = main_text.train(pages, layouts=1200)
    held_out = main_text.PageLayouts(texts, seed=77)
    tested = [held_out.labelled() for _ in range(200)]
    right = [(labels > 0.5) == (tested[i][1] > 0.5) for i, labels in model.label([t[0] for t in tested])]
    assert np.concatenate(right).mean() > 0.95

    page = (f"<nav><ul><li><a href=/>Home</a></ul></nav><div class=ad>{texts[0]}</div><article><h1>T&eacute;</h1>"
            f"<p>{texts[1]}<br>\n x</p><div class='comments'><p>{texts[2]}</p></div></article><footer>c 2020</footer>")
    odd = spark.createDataFrame([(1, page, "y"), (1, page, "y"), (2, None, None), (3, "", "z")], pages.schema)
    found = {(r.page_id, r.text) for r in main_text.extract(spark, odd, model).collect()}
    assert found == {(1, f"Té\n{texts[1]} x"), (2, ""), (3, "")}
    assert main_text.extract(spark, odd.limit(0)).count() == 0
