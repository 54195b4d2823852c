"""Scanned notes: pages, the course of extraction calls, prefill and screening.  All rows are made up for the tests."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest

from dockflow import schemas

PARTIES = [("F1 : ACME", "FOURNISSEUR"), ("F2 : BOLT", "FOURNISSEUR"), ("C1 : SHOP", "CLIENT")]
NOW = datetime(2026, 7, 15, 8)


def answer(number: str, party: str, **more: str) -> str:
    return json.dumps(json.dumps({"numero_bl": number, "tiers": party} | more))


def table(spark, schema, rows):
    return spark.createDataFrame([tuple(row.get(name) for name in schema.names) for row in rows], schema)


def drafts(spark, *rows):
    defaults = {"type_operation": "RECEPTION", "utilisateur": "u", "commence_le": NOW}
    return table(spark, schemas.DRAFTS, [defaults | row for row in rows])


@pytest.fixture(scope="module")
def parties(spark):
    return spark.createDataFrame(PARTIES, schemas.PARTIES)


@pytest.fixture(scope="module")
def advices(spark):
    return table(spark, schemas.ADVICES, [
        {"numero_bl": "AB-100", "nom_fournisseur": "F1 : ACME", "sens": "ACHAT", "integrationdate": date(2026, 7, 1)}])


def test_a_repeated_intake_run_adds_nothing(spark, data_dir, tmp_path):
    from dockflow.plans import scans

    counts = []
    for _ in range(2):
        outcomes = scans.scan_intake(spark, f"{data_dir}/sf0.001", store=str(tmp_path))
        counts.append([spark.read.parquet(f"{tmp_path}/{name}").count()
                       for name in ("suivi_bl", "pieces_jointes_bl", "audit_bl")])
    created = outcomes.where("outcome = 'created'").count()
    assert counts[0] == counts[1] and counts[0][0] == counts[0][2] == created > 0
