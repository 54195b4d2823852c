"""Reading scanned notes with a model that the caller supplies.

The model is a function from a :class:`Request` to the text of its response.
It runs inside the tasks, one call per note and pass.  The first pass sends
the pages alone.  A note whose party isn't recognised is asked about again with
the list of parties, one whose number its party wasn't advised of with the
party's numbers, each once and in at most ``MAX_PASSES`` passes.  Every pass
calls for the notes that are still open only, and its responses are written
before they are read, so that no later step or retry of one calls again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions import columns as C
from dockflow.operators import matching as M
from dockflow.operators.extraction import FIELDS, against_master_data, directions_with_parties, parse_responses
from dockflow.session import materialize, new_run_dir

MAX_PASSES = 3
MAX_PAGES = 4
MAX_LINES = 400


@dataclass(frozen=True)
class Request:
    """What a call sends: the pages, and with ``context`` 'parties' or 'numbers' the known ones, line by line."""

    id_bl: str
    sens: str
    pages: list[bytes]
    context: str
    lines: list[str]

    def prompt(self) -> str:
        """An instruction for the model, to go with the pages."""
        kind = "customer" if self.sens == C.SALE else "supplier"
        asked = (f"These pages are one scanned delivery note. Answer with a JSON object of the texts {', '.join(FIELDS)}: "
                 f"the note's number, the {kind}'s code, name and address, the status OK or NOK, the date as YYYY-MM-DD "
                 "and handwritten remarks. Leave out of it what you can't read.")
        known = {"parties": f"The {kind} is one of these:", "numbers": "The number is probably one of these:"}
        return "\n".join([asked, *([known[self.context], *self.lines] if self.context in known else [])])


Model = Callable[[Request], str | None]


def call_model(requests: DataFrame, model: Model) -> DataFrame:
    """``response`` of each request (``id_bl, sens, pages, context, lines``), or ``failure`` if the call raised."""
    names = ["id_bl", "sens", "context", "response", "failure"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                response = failure = None
                try:
                    response = model(Request(**row))
                except Exception as error:  # one failed call leaves the other notes alone
                    failure = f"{type(error).__name__}: {error}"
                found = [row["id_bl"], row["sens"], row["context"], response, failure]
                yield pa.RecordBatch.from_arrays([pa.array([value], pa.string()) for value in found], names)

    # Calls take far longer than rows suggest, so they are spread over all cores.
    spread = requests.select("id_bl", "sens", "pages", "context", "lines").repartition(
        requests.sparkSession.sparkContext.defaultParallelism, "id_bl")
    return spread.mapInArrow(run, ", ".join(f"{name} string" for name in names))


def page_images(pages: DataFrame, most: int = MAX_PAGES) -> DataFrame:
    """The first non-empty pages of each note, in order."""
    order = Window.partitionBy("id_bl").orderBy(F.col("index_page").asc_nulls_last(), "id_photo")
    first = (pages.where(F.octet_length("contenu") > 0).withColumn("_place", F.row_number().over(order))
             .where(F.col("_place") <= most))
    return (first.groupBy("id_bl").agg(F.array_sort(F.collect_list(F.struct("_place", "contenu"))).alias("_pages"))
            .select("id_bl", F.transform("_pages", lambda page: page["contenu"]).alias("pages")))


def party_lines(parties: DataFrame, sites: DataFrame, most: int = MAX_LINES) -> DataFrame:
    """Per direction the first parties, each with its address if it has one."""
    sens = F.when(F.col("type_tiers") == "CLIENT", C.SALE).otherwise(C.PURCHASE)
    first = (parties.withColumn("sens", sens)
             .withColumn("_place", F.row_number().over(Window.partitionBy("sens").orderBy("name")))
             .where(F.col("_place") <= most))
    line = F.concat_ws(", ", "name", "adresse")
    return (first.join(M.primary_address(sites).withColumnRenamed("nom_fournisseur", "name"), "name", "left")
            .groupBy("sens").agg(F.array_sort(F.collect_list(line)).alias("lines")))


def number_lines(advices: DataFrame) -> DataFrame:
    """The recently advised numbers of each party and direction, newest first."""
    return (M.recent_advices_per_party(advices).groupBy(F.col("nom_fournisseur").alias("party"), "sens")
            .agg(F.array_sort(F.collect_list(F.struct("rank", "numero_bl"))).alias("_numbers"))
            .select("party", "sens", F.transform("_numbers", lambda n: n["numero_bl"]).alias("lines")))


def read_notes(notes: DataFrame, pages: DataFrame, parties: DataFrame, advices: DataFrame, sites: DataFrame,
               model: Model, passes: int = MAX_PASSES) -> DataFrame:
    """The fields of each note (``id_bl, type_operation``) that has pages, with its ``party`` and number of ``calls``.

    A note whose last call failed has the reason in ``error`` and empty fields.
    """
    folder = new_run_dir(notes.sparkSession, "read_notes")
    images = page_images(pages)
    no_lines = F.array().cast("array<string>")
    open_notes = notes.select("id_bl", C.direction_default_purchase().alias("sens"), F.lit("none").alias("context"),
                              no_lines.alias("lines"), no_lines.alias("asked"))
    done = None
    for number in range(1, passes + 1):
        responses = materialize(call_model(open_notes.join(images, "id_bl"), model), f"{folder}/responses_{number}")
        parsed = parse_responses(responses).withColumn("error", F.coalesce("failure", "error"))
        answers = against_master_data(parsed.select("id_bl", "sens", "context", "error", *FIELDS), parties, advices)
        wanted = F.when(F.col("party").isNull(), "parties").when(
            F.col("advised").isNull() & F.col("has_numbers"), "numbers")
        may_ask = F.col("error").isNull() & F.col("has_parties") & ~F.array_contains("asked", wanted) & (number < passes)
        answers = materialize(
            answers.join(directions_with_parties(parties), "sens", "left").join(open_notes.select("id_bl", "asked"), "id_bl")
            .withColumns({"next": F.when(may_ask, wanted), "calls": F.lit(number)}), f"{folder}/answers_{number}")
        ended = answers.where("next IS NULL")
        done = ended if done is None else done.unionByName(ended)
        left = answers.where("next IS NOT NULL").select(
            "id_bl", "sens", "party", F.col("next").alias("context"), F.array_append("asked", F.col("next")).alias("asked"))
        if left.isEmpty():
            break
        with_parties = left.where("context = 'parties'").drop("party").join(party_lines(parties, sites), "sens")
        with_numbers = left.where("context = 'numbers'").join(number_lines(advices), ["party", "sens"]).drop("party")
        open_notes = materialize(with_parties.unionByName(with_numbers), f"{folder}/open_{number}")
    return done.select("id_bl", F.coalesce("advised", "numero_bl").alias("numero_bl"), *FIELDS[1:], "party", "calls",
                       "error")
