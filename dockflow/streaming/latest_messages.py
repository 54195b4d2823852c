"""Structured Streaming jobs over arriving EDI messages.

``LatestMessageTable`` keeps the latest purchase message per reference as
messages land in a folder.  The latest version of every reference is the state
of a streaming aggregation, the same grouped ``max`` as in the batch job, kept
in RocksDB on the executors and in the stream's checkpoint.  A micro-batch
gives the references that it brought messages of, and only these are written:

* a late message never displaces a newer one, whatever the arrival order;
* there is no watermark: arbitrarily late messages still count;
* a stopped job restarts where it stopped, and a batch that is run again finds
  what it has written and writes nothing;
* ``availableNow`` processes everything that has landed, then stops.

``AdviceSync`` runs the rest of the daily synchronisation for the references of
each batch: new parties, their purchase advices, and the flags of their notes.
It writes the rows that change, and a job that stopped between two tables goes
on with the second.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow import schemas
from dockflow.operators import erp as E
from dockflow.operators import reconcile as R
from dockflow.session import ensure_utc, new_run_dir
from dockflow.sources.tables import Tables
from dockflow.streaming.changes import ChangedRows

_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
LATEST = T.StructType([
    T.StructField("numero_bl", T.StringType()), T.StructField("recid", T.LongType()),
    T.StructField("issuedatetime", T.TimestampType()), T.StructField("integrationdate", T.DateType()),
    T.StructField("statut_edi", T.StringType())])
#: The tables that follow the messages, with their keys.
_KEYS = {"base_tiers": ["name"], "base_desadv": ["numero_bl", "sens"], "suivi_bl": ["id_bl"]}


def message_stream(spark: SparkSession, source: str, base_path: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """EDI messages landing at ``source`` (a folder or a glob), read with their declared schema."""
    reader = spark.readStream.schema(schemas.EDI_MESSAGES)
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


class LatestMessageTable:
    """A latest-message-per-reference table at ``root``, fed by a stream."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.rows = ChangedRows(spark, root.rstrip("/"), LATEST, ["numero_bl"])

    def current(self) -> DataFrame:
        return self.rows.current()

    def run(self, source: str, checkpoint: str, base_path: str | None = None, max_files_per_trigger: int | None = None,
            on_changes: Callable[[DataFrame, int], None] | None = None) -> None:
        """Process everything that has landed at ``source``, then stop.

        ``on_changes`` gets the latest messages of each batch's references, and the batch's number.
        """
        def handle(latest: DataFrame, batch_id: int) -> None:
            if self.rows.has(batch_id):
                latest.write.format("noop").mode("overwrite").save()  # the state has to take in the batch all the same
            self.rows.add(latest, batch_id)
            if on_changes is not None:
                on_changes(self.rows.of_batch(batch_id), batch_id)

        self.spark.conf.set("spark.sql.streaming.stateStore.providerClass", _STATE_STORE)
        messages = message_stream(self.spark, source, base_path, max_files_per_trigger)
        (E.latest_edi_message(messages).writeStream.outputMode("update").foreachBatch(handle)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())


def stream_latest_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the latest-message stream over a folder's EDI messages, restart it once, return the table.

    The restart finds nothing new in the checkpoint and leaves the table as it was.
    """
    ensure_utc(spark)
    folder = new_run_dir(spark, "stream_latest_messages")
    table = LatestMessageTable(spark, f"{folder}/latest")
    source = f"{sf_dir.rstrip('/')}/siledimessage*.parquet"
    for _ in range(2):
        table.run(source, f"{folder}/checkpoint", base_path=sf_dir)
    return table.current()


class AdviceSync:
    """Keeps parties, advices and reconciliation flags current from the changes of a latest-message table.

    ``erp`` holds the item lines and orders and ``tables`` the parties,
    advices and notes to start from, by table name.
    """

    def __init__(self, spark: SparkSession, root: str, erp: dict[str, DataFrame], tables: dict[str, DataFrame],
                 run_time: datetime):
        self.erp, self.run_time = erp, run_time
        self.tables = {name: ChangedRows(spark, f"{root.rstrip('/')}/{name}", table.schema, _KEYS[name], table)
                       for name, table in tables.items()}

    def current(self, name: str) -> DataFrame:
        """Table ``name`` after the last batch."""
        return self.tables[name].current()

    def _advance(self, name: str, batch_id: int, changes: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """The rows of table ``name`` that a batch changes, computed and written unless they are already."""
        table = self.tables[name]
        if not table.has(batch_id):
            table.add(changes(table.current()), batch_id)
        return table.of_batch(batch_id)

    def on_changes(self, latest: DataFrame, batch_id: int) -> None:
        """Follow the latest messages of some references."""
        lines = self.erp["siledi_item_line"].join(latest.select(F.col("recid").alias("documentref")), "documentref",
                                                  "left_semi")
        advices = E.advices_from_latest(latest, lines, self.erp["purch_table"])

        def changed_advices(known: DataFrame) -> DataFrame:
            known = known.join(advices.select("numero_bl"), "numero_bl", "left_semi")
            return R.merge_advices(known, advices).drop("action").exceptAll(known)

        def flagged(notes: DataFrame, having: DataFrame) -> DataFrame:
            return R.mark_reconciled(notes, having, self.run_time).where("newly_flagged")

        self._advance("base_tiers", batch_id, lambda parties: R.merge_parties(
            parties, E.erp_suppliers(self.erp["purch_table"]), E.erp_customers(self.erp["sales_table"])).where("inserted"))
        # Advices that were there before the first message flag notes as well.
        self._advance("suivi_bl", -1, lambda notes: flagged(notes, self.tables["base_desadv"].base))
        changed = self._advance("base_desadv", batch_id, changed_advices)
        self._advance("suivi_bl", batch_id, lambda notes: flagged(notes, changed))


def stream_advice_sync(spark: SparkSession, sf_dir: str, run_time: datetime = datetime(2026, 7, 15, 5, 30)
                       ) -> DataFrame:
    """Stream a folder's EDI messages into the latest-message table, parties, advices and flags; return the advices."""
    ensure_utc(spark)
    t = Tables(spark, sf_dir)
    folder = new_run_dir(spark, "stream_advice_sync")
    sync = AdviceSync(spark, f"{folder}/state", {name: getattr(t, name) for name in (
        "siledi_item_line", "purch_table", "sales_table")}, {name: getattr(t, name) for name in (
            "base_tiers", "base_desadv", "suivi_bl")}, run_time)
    table = LatestMessageTable(spark, f"{folder}/latest")
    table.run(f"{sf_dir.rstrip('/')}/siledimessage*.parquet", f"{folder}/checkpoint", base_path=sf_dir,
              on_changes=sync.on_changes)
    return sync.current("base_desadv")
