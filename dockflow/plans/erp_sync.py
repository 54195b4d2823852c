"""ERP jobs: typed loading, advice preparation, staging snapshots and the daily sync.

The daily synchronisation is

    typed read -> suppliers, customers, purchase advices -> staging snapshots
    -> merge parties -> merge advices -> flag reconciled notes -> report

Each prepared table is written once to staging and read back, so the later
merges read files instead of re-running the ERP joins, and a task retried
after an executor loss does not recompute upstream stages.  Outputs go to a
fresh run folder under the shared work folder; inputs are never overwritten.
Re-running on the outputs of a run changes nothing.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow import schemas
from dockflow.operators import analytics as A
from dockflow.operators import erp as E
from dockflow.operators import filters as flt
from dockflow.operators import reconcile as R
from dockflow.plans.reports import REPORT_DAY
from dockflow.session import ensure_utc, materialize, new_run_dir
from dockflow.sources.monthly import MonthlyTable
from dockflow.sources.tables import Tables, read_table

# Time of the standard daily run (05:30 in the site's morning, stated in UTC).
SYNC_RUN_TIME = datetime(2026, 7, 15, 5, 30, 0)
STAGING_DATABASE = "erp_staging"

_INTEGER_TEXT = r"^[0-9]+$"


# --- loading ------------------------------------------------------------------

def read_erp(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The four ERP extracts with their declared types, projected on the columns the jobs use."""
    ensure_utc(spark)
    return {name: read_table(spark, tables_dir, name).select(*cols) for name, cols in schemas.ERP_COLUMNS.items()}


def quarantine(erp: dict[str, DataFrame]) -> DataFrame:
    """Rows whose typed values cannot be read: message states that are not decimal integers."""
    m = erp["siledimessage"]
    bad = m.where(F.col("messagestate").isNotNull() & ~F.col("messagestate").rlike(_INTEGER_TEXT))
    return bad.select(F.lit("siledimessage").alias("table_name"), F.lit("messagestate_not_integer").alias("reason"),
                      F.to_json(F.struct(*m.columns)).alias("row"))


def erp_input_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ERP table: rows read, kept and quarantined; quarantined rows are written with their reason."""
    erp = read_erp(spark, tables_dir)
    q = materialize(quarantine(erp), f"{new_run_dir(spark, 'erp_input_load')}/quarantine")
    qcounts = q.groupBy("table_name").agg(F.count(F.lit(1)).alias("rows_quarantined"))
    read = None
    for name, df in erp.items():
        part = df.agg(F.count(F.lit(1)).alias("rows_read")).select(F.lit(name).alias("table_name"), "rows_read")
        read = part if read is None else read.unionByName(part)
    out = read.join(qcounts, "table_name", "left").withColumn(
        "rows_quarantined", F.coalesce("rows_quarantined", F.lit(0)).cast("bigint"))
    return out.select("table_name", "rows_read", (F.col("rows_read") - F.col("rows_quarantined")).alias("rows_kept"),
                      "rows_quarantined")


# --- preparation ----------------------------------------------------------------

def edi_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase dispatch-advice messages with decoded status and date."""
    return E.edi_decode(read_erp(spark, tables_dir)["siledimessage"])


def latest_edi_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest purchase message per reference."""
    return E.latest_edi_message(read_erp(spark, tables_dir)["siledimessage"])


def purchase_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable purchase orders with their supplier label."""
    return E.purchase_orders(read_erp(spark, tables_dir)["purch_table"])


def erp_suppliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct supplier labels of the usable purchase orders."""
    return E.erp_suppliers(read_erp(spark, tables_dir)["purch_table"])


def erp_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One customer label per account."""
    return E.erp_customers(read_erp(spark, tables_dir)["sales_table"])


def _advices(erp: dict[str, DataFrame]) -> DataFrame:
    return E.erp_advices(erp["siledimessage"], erp["siledi_item_line"], erp["purch_table"])


def erp_advices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One purchase advice per number from the latest message."""
    return _advices(read_erp(spark, tables_dir))


def ambiguous_advices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbers whose latest message points at orders of several suppliers."""
    erp = read_erp(spark, tables_dir)
    return E.ambiguous_advices(erp["siledimessage"], erp["siledi_item_line"], erp["purch_table"])


def worst_suppliers_from_erp(spark: SparkSession, tables_dir: str, as_of: date = REPORT_DAY) -> DataFrame:
    """Worst ten suppliers of the month, advices taken straight from the ERP extracts."""
    erp = read_erp(spark, tables_dir)
    scope = flt.DashboardFilter(period=flt.month_to_date(as_of))
    advices = _advices(erp).where(scope.period.contains("integrationdate"))
    notes = Tables(spark, tables_dir).suivi_bl
    return A.worst_suppliers(A.supplier_nok_rates(notes, None, scope, scoped_advices=advices))


# --- staging ------------------------------------------------------------------

def prepared_tables(erp: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The three staging snapshots of a sync run, by staging table name."""
    return {
        "fournisseurs_erp": E.erp_suppliers(erp["purch_table"]),
        "clients_erp": E.erp_customers(erp["sales_table"]).select("name"),
        "desadv_achat_erp": _advices(erp),
    }


def write_staging(spark: SparkSession, prepared: dict[str, DataFrame], root: str,
                  database: str = STAGING_DATABASE) -> dict[str, DataFrame]:
    """Write each prepared table as the current snapshot of ``database.<name>`` and read it back.

    The schema is created if absent; each snapshot replaces the previous
    table entirely (the table is re-pointed at this run's files).
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")

    def write(item: tuple[str, DataFrame]) -> tuple[str, DataFrame]:
        name, df = item
        path = f"{root}/{name}"
        df.write.mode("overwrite").option("path", path).saveAsTable(f"{database}.{name}")
        return name, spark.read.schema(df.schema).parquet(path)

    # The three snapshots are independent jobs; submitting them together keeps the cluster busy.
    with ThreadPoolExecutor(max_workers=len(prepared)) as pool:
        return dict(pool.map(write, prepared.items()))


def staging_counts(staged: dict[str, DataFrame]) -> DataFrame:
    """Rows of each staging snapshot."""
    return reduce(DataFrame.unionByName, [df.agg(F.count(F.lit(1)).alias("row_count"))
                                          .select(F.lit(name).alias("table_name"), "row_count")
                                          for name, df in staged.items()])


def staging_snapshot(spark: SparkSession, tables_dir: str, database: str = STAGING_DATABASE) -> DataFrame:
    """Write the three staging snapshots and report their row counts."""
    return staging_counts(write_staging(spark, prepared_tables(read_erp(spark, tables_dir)),
                                        new_run_dir(spark, "staging_snapshot"), database))


# --- merges -------------------------------------------------------------------

# By table: the column in which its merge marks what happened to a row, and what a run reports of it.
MARKS = {"base_tiers": "inserted", "base_desadv": "action", "suivi_bl": "newly_flagged"}
COUNTS = {
    "base_tiers": {"new_suppliers": "inserted and type_tiers = 'FOURNISSEUR'",
                   "new_customers": "inserted and type_tiers = 'CLIENT'"},
    "base_desadv": {"advices_inserted": "action = 'inserted'", "advices_updated": "action = 'updated'"},
    "suivi_bl": {"notes_flagged": "newly_flagged"},
}


#: By table: its key, and the day whose month a row is stored with.
LAYOUT = {"base_tiers": (["name"], None), "base_desadv": (["numero_bl", "sens"], "integrationdate"),
          "suivi_bl": (["id_bl"], "date_reception")}


def write_merged(spark: SparkSession, table: DataFrame, merged: DataFrame, folder: str,
                 name: str) -> tuple[DataFrame, DataFrame]:
    """Bring a merge into table ``name`` under ``folder`` by writing the months with rows that differ.

    The rows that the merge marks are written beside it.  Returns the new table and these rows.
    """
    marked = materialize(merged.where(f"coalesce(cast({MARKS[name]} as string), '') not in ('false', 'unchanged')"),
                         f"{folder}/marked/{name}")
    keys, day = LAYOUT[name]
    store = MonthlyTable(spark, f"{folder}/{name}", table, keys, day)
    rows = marked.select(*table.columns)
    if name == "base_desadv":  # the marks don't tell whether a known advice has a new status
        rows = rows.join(table.select(*keys, F.struct("statut_edi").alias("_old")), keys, "left").where(
            ~F.struct("statut_edi").eqNullSafe(F.col("_old"))).select(*table.columns)
    return store.replace(rows), marked


def write_report(marked: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write and return one row with what the merges of a run changed."""
    counts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                    [df.agg(*[F.count_if(F.expr(condition)).alias(count) for count, condition in COUNTS[name].items()])
                     for name, df in marked.items()])
    return materialize(counts.agg(*[F.max(c).alias(c) for c in counts.columns]).coalesce(1), f"{folder}/report")


def _merge_job(spark: SparkSession, job: str, name: str, table: DataFrame, merged: DataFrame) -> DataFrame:
    folder = new_run_dir(spark, job)
    _, marked = write_merged(spark, table, merged, folder, name)
    write_report({name: marked}, folder)
    return merged


def merge_parties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New party table with the missing ERP labels, marked as ``inserted``; table and counts are written."""
    erp, parties = read_erp(spark, tables_dir), Tables(spark, tables_dir).base_tiers
    return _merge_job(spark, "merge_parties", "base_tiers", parties, R.merge_parties(
        parties, E.erp_suppliers(erp["purch_table"]), E.erp_customers(erp["sales_table"])))


def merge_advices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advice table with the ERP advices merged in and the action of each row; table and counts are written."""
    advices = Tables(spark, tables_dir).base_desadv
    return _merge_job(spark, "merge_advices", "base_desadv", advices,
                      R.merge_advices(advices, erp_advices(spark, tables_dir)))


def mark_reconciled(spark: SparkSession, tables_dir: str, run_time: datetime = SYNC_RUN_TIME) -> DataFrame:
    """Flag notes that have an advice; the updated note table and the number of new flags are written."""
    t = Tables(spark, tables_dir)
    ensure_utc(spark)
    flagged = _merge_job(spark, "mark_reconciled", "suivi_bl", t.suivi_bl,
                         R.mark_reconciled(t.suivi_bl, t.base_desadv, run_time))
    return flagged.select("id_bl", "desadv_rapproche", "desadv_rapproche_le", "newly_flagged")


# --- the daily sync -------------------------------------------------------------

@dataclass(frozen=True)
class SyncResult:
    """Tables written by one sync run and its report, read back from its folder."""

    parties: DataFrame
    advices: DataFrame
    notes: DataFrame
    report: DataFrame
    folder: str


def run_sync(spark: SparkSession, erp: dict[str, DataFrame], parties: DataFrame, advices: DataFrame,
             notes: DataFrame, run_time: datetime, folder: str, database: str = STAGING_DATABASE) -> SyncResult:
    """One synchronisation over already loaded tables; every output is written under ``folder``.

    ``report`` counts inserted parties, merged advices and flagged notes,
    ``staging_report`` the rows of the staging snapshots.
    """
    staged = write_staging(spark, prepared_tables(erp), f"{folder}/staging", database)
    with ThreadPoolExecutor(max_workers=2) as pool:
        side_jobs = [pool.submit(write_merged, spark, parties, R.merge_parties(
                         parties, staged["fournisseurs_erp"], staged["clients_erp"]), folder, "base_tiers"),
                     pool.submit(materialize, staging_counts(staged), f"{folder}/staging_report")]
        new_advices, merged = write_merged(spark, advices, R.merge_advices(advices, staged["desadv_achat_erp"]), folder,
                                           "base_desadv")
        new_notes, flagged = write_merged(spark, notes, R.mark_reconciled(notes, new_advices, run_time), folder,
                                          "suivi_bl")
        new_parties, added = [job.result() for job in side_jobs][0]
    report = write_report({"base_tiers": added, "base_desadv": merged, "suivi_bl": flagged}, folder)
    return SyncResult(new_parties, new_advices, new_notes, report, folder)


def sync_tables(spark: SparkSession, tables_dir: str, run_time: datetime = SYNC_RUN_TIME) -> SyncResult:
    """Run the daily synchronisation over a table folder."""
    erp = read_erp(spark, tables_dir)
    t = Tables(spark, tables_dir)
    return run_sync(spark, erp, t.base_tiers, t.base_desadv, t.suivi_bl, run_time, new_run_dir(spark, "erp_sync"))


def erp_sync(spark: SparkSession, tables_dir: str, run_time: datetime = SYNC_RUN_TIME) -> DataFrame:
    """The advice table after a daily synchronisation run."""
    return sync_tables(spark, tables_dir, run_time).advices


def sync_report(spark: SparkSession, tables_dir: str, run_time: datetime = SYNC_RUN_TIME) -> DataFrame:
    """Counts reported by one daily synchronisation run."""
    return sync_tables(spark, tables_dir, run_time).report
