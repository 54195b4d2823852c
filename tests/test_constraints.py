"""The rules of the operational tables on rows made up to break them, and edits of master tables."""

from __future__ import annotations

import pytest

from dockflow import schemas
from dockflow.operators import changes as CH
from dockflow.operators import constraints
from dockflow.plans.changes import BrokenRules, edit_table
from tests.helpers import assert_same_rows


def _table(spark, name: str, *rows: dict):
    schema = schemas.TABLES[name]
    return spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows], schema)


def test_every_rule_names_the_rows_that_break_it(spark):
    tables = {
        "suivi_bl": _table(spark, "suivi_bl", {"id_bl": "a", "numero_bl": "n1"}, {"id_bl": "a", "numero_bl": "N1"},
                           {"id_bl": None, "numero_bl": "N2"}, {"id_bl": "b"}),
        "pieces_jointes_bl": _table(spark, "pieces_jointes_bl", {"id_photo": "p1", "id_bl": "zz", "contenu": b""},
                                    {"id_photo": "p2", "id_bl": "zz", "contenu": b""},
                                    {"id_photo": "p2", "id_bl": "a", "contenu": b""}),
        "base_tiers": _table(spark, "base_tiers", {"name": "F1", "type_tiers": "OTHER"}, {"name": "F2"}),
        "base_desadv": _table(spark, "base_desadv", {"numero_bl": "x", "sens": "ACHAT", "nom_fournisseur": "F1"},
                              {"numero_bl": "x", "sens": "ACHAT"}, {"numero_bl": "y", "sens": "?", "nom_fournisseur": "F1"}),
        "portefeuilles": _table(spark, "portefeuilles", {"code_gestionnaire": "m", "nom_fournisseur": "F9"},
                                {"code_gestionnaire": "m", "nom_fournisseur": "F1"}),
        "roles_utilisateurs": _table(spark, "roles_utilisateurs", {"utilisateur": "u", "role": "KING"}),
    }
    assert_same_rows(constraints.violations(tables).collect(), [
        ("suivi_bl", "primary_key", "a"), ("suivi_bl", "unique", "N1"), ("suivi_bl", "not_null", None),
        ("suivi_bl", "not_null", "b"), ("pieces_jointes_bl", "foreign_key", "zz"), ("pieces_jointes_bl", "primary_key", "p2"),
        ("base_tiers", "enum", "F1"), ("base_tiers", "enum", "F2"), ("base_desadv", "primary_key", "x|ACHAT"),
        ("base_desadv", "not_null", "x|ACHAT"), ("base_desadv", "enum", "y|?"), ("portefeuilles", "foreign_key", "F9"),
        ("roles_utilisateurs", "enum", "u|KING")])


@pytest.fixture(scope="module")
def masters(spark):
    return {"base_tiers": spark.createDataFrame([("F1", "FOURNISSEUR"), ("F2", "FOURNISSEUR"), ("F3", "FOURNISSEUR")],
                                                schemas.PARTIES),
            "portefeuilles": spark.createDataFrame([("m1", "F1")], schemas.PORTFOLIOS),
            "quais": spark.createDataFrame([("Q1",), ("Q2",)], "code_quai string"),
            "pla": spark.createDataFrame([("F2", "Q1", None, None)], schemas.PROTOCOLS)}


@pytest.mark.parametrize("name,diff,refused", [
    ("base_tiers", [("delete", "F1", "FOURNISSEUR")], ("portefeuilles", "foreign_key", "F1")),
    ("base_tiers", [("delete", "F2", "FOURNISSEUR")], ("pla", "foreign_key", "F2")),
    ("base_tiers", [("delete", "F3", "FOURNISSEUR")], None),
    ("base_tiers", [("delete", "F1", "FOURNISSEUR"), ("insert", "F1", "CLIENT")], None),
    ("base_tiers", [("insert", "F4", "")], ("base_tiers", "enum", "F4")),
    ("base_tiers", [("insert", "F1", "CLIENT")], ("base_tiers", "primary_key", "F1")),
    ("quais", [("delete", "Q1")], ("pla", "foreign_key", "Q1")),
    ("quais", [("delete", "Q2")], None),
    ("portefeuilles", [("insert", "m1", "F7")], ("portefeuilles", "foreign_key", "F7")),
    ("portefeuilles", [("insert", "m1", "F2"), ("delete", "m1", "F1")], None),
])
def test_edits_that_break_a_rule_are_refused_and_reported(spark, masters, name, diff, refused):
    changes = spark.createDataFrame(diff, ", ".join(f"{c} string" for c in ["change", *masters[name].columns]))
    if refused:
        with pytest.raises(BrokenRules) as error:
            edit_table(spark, masters, name, changes)
        assert error.value.examples == [refused]
    else:
        rows = edit_table(spark, masters, name, changes).collect()
        inserts = sum(change == "insert" for change, *_ in diff)
        assert len(rows) == masters[name].count() + 2 * inserts - len(diff)
        assert {(r.deletes, r.inserts) for r in rows} == {(len(diff) - inserts, inserts)}


def test_an_edited_snapshot_of_protocols_is_applied(spark, masters):
    new = spark.createDataFrame([("F2", "Q2", " lundi ", None)], schemas.PROTOCOLS)
    diff = CH.snapshot_diff(masters["pla"], new, ["nom_fournisseur"], ["code_quai", "jours_livraison",
                                                                      "frequence_livraison"])
    rows = edit_table(spark, masters, "pla", diff).drop("deletes", "inserts").collect()
    assert [tuple(r) for r in rows] == [("F2", "Q2", "lundi", None)]
