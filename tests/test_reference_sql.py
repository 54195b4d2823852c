"""Every job that has reference SQL returns what the SQL states, at sf0.01.

The SQL runs in DuckDB over the same Parquet tables registered as views
under their names.
"""

from __future__ import annotations

import duckdb
import pytest

from dockflow.plans import erp_sync, reports, resolution
from dockflow.plans.sql import ORACLES
from tests.helpers import assert_same_rows

TABLES = ["suivi_bl", "pieces_jointes_bl", "base_tiers", "base_desadv", "portefeuilles", "roles_utilisateurs",
          "notifications", "qualite_extraction", "pla", "sites_logistiques", "siledimessage", "siledi_item_line", "purch_table", "sales_table"]


def job(name: str):
    for module in (reports, erp_sync, resolution):
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    folder = f"{data_dir}/sf0.01"
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_reference_sql(spark, data_dir, duck, name):
    actual = job(name)(spark, f"{data_dir}/sf0.01")
    expected_rel = duck.sql(ORACLES[name])
    assert [c.lower() for c in actual.columns] == [c.lower() for c in expected_rel.columns], name
    assert_same_rows(actual.collect(), expected_rel.fetchall(), name)
