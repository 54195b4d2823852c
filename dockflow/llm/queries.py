"""Corpus jobs over a folder of tables: (spark, folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm import (byte_bpe, chunk_dedup, clustering, divergence, exact_dedup, main_text,
                          packing, quality, repeated_strings, secret_scan, url_filter)
from dockflow.llm.tables import Workspace, read

#: The longest of these that fits a page decides on it.
URL_RULES = [
    url_filter.Rule("allow", "org", "/"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
]


def tokenizer_file(name: str) -> str:
    """A file of the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _lengths(spans: str) -> Column:
    return F.aggregate(spans, F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document earlier documents have already, and where, in bytes."""
    found = chunk_dedup.repeated_passages(spark, read(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", _lengths("spans").alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"),
                        F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["start"], s["end"])), ",")
                        .alias("spans"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have equal texts, and which of each group stays."""
    return exact_dedup.group_copies(spark, read(spark, folder, "documents"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed.  The pages that a rule fits are the labelled table of the classifier."""
    pages = read(spark, folder, "pages")
    host, path = url_filter.url_parts(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    labelled = urls.select("host", "path", (url_filter.fitting_rule(URL_RULES)["verdict"] == "block").alias("blocked"))
    return url_filter.judge(urls, URL_RULES, url_filter.train(spark, labelled)).select(
        "page_id", "host", "path", "rule", "verdict")


def _of_kind(kind: str):
    return lambda span: span["kind"] == kind


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the credentials in each document."""
    found = secret_scan.find_secrets(read(spark, folder, "documents"))
    counts = {f"n_{kind}": F.size(F.filter("base", _of_kind(kind))).cast("long")
              for kind in secret_scan.BASE}
    return found.select("doc_id", *(c.alias(name) for name, c in counts.items()),
                        F.sha2(secret_scan.listed("base"), 256).alias("base_sha256"),
                        secret_scan.listed("spans").alias("spans"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    pieces = packing.pack(spark, read(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of each document and whether it passes its own and its host's rules."""
    return quality.judge(spark, read(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host",
        "host_rate")


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's byte-level token ids and of the bytes that they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    found = byte_bpe.read_back(byte_bpe.encode(read(spark, folder, "documents"), ranks), ranks)
    return found.select("doc_id", "n_tokens", F.sha2("numbers", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the strings of 50 bytes that earlier documents have."""
    found = repeated_strings.remove_repeats(spark, read(spark, folder, "documents"))
    removed = _lengths("spans")
    return found.select("doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How much the sources of each language differ from each other, and by which terms each stands out."""
    return divergence.audit(spark, read(spark, folder, "documents"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of each embedding, with the spread of the clusters: 40 centroids, moved five times."""
    vectors = clustering.whole_components(read(spark, folder, "embeddings"), size=64, scale=256)
    order = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    found = clustering.assign(spark, vectors, k=40, rounds=5, order=order)
    found = Workspace(spark, "vector_clusters").keep(
        found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid"), "found")
    spread = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = spread.agg(F.sum("cluster_inertia").alias("inertia"))
    return found.join(F.broadcast(spread), "cluster").join(F.broadcast(total)).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of each web page."""
    pages = read(spark, folder, "pages").select("page_id", "url", "html")
    return main_text.extract(spark, pages).withColumn("n_chars", F.length("text").cast("long"))
