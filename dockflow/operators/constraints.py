"""The rules that the operational tables keep, and the rows that break them.

A database enforces these rules one statement at a time.  Here they are data:
each is checked for a whole table at once, by a grouped count or an anti join.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rules:
    """The rules of one table.

    ``references`` names, by column, the table and column that must hold its
    values; ``same_in_any_case`` a column that no two rows share ignoring case.
    """

    key: tuple[str, ...]
    not_null: tuple[str, ...] = ()
    one_of: dict[str, tuple[str, ...]] = field(default_factory=dict)
    references: dict[str, tuple[str, str]] = field(default_factory=dict)
    same_in_any_case: str | None = None


_PARTY = ("base_tiers", "name")

RULES = {
    "suivi_bl": Rules(("id_bl",), ("id_bl", "numero_bl"), same_in_any_case="numero_bl"),
    "pieces_jointes_bl": Rules(("id_photo",), ("id_photo", "id_bl", "contenu"),
                               references={"id_bl": ("suivi_bl", "id_bl")}),
    "base_tiers": Rules(("name",), ("name",), one_of={"type_tiers": ("FOURNISSEUR", "CLIENT")}),
    "base_desadv": Rules(("numero_bl", "sens"), ("numero_bl", "nom_fournisseur"), one_of={"sens": ("ACHAT", "VENTE")}),
    "gestionnaires": Rules(("code_gestionnaire",), ("code_gestionnaire",)),
    "portefeuilles": Rules(("code_gestionnaire", "nom_fournisseur"), ("code_gestionnaire", "nom_fournisseur"),
                           references={"code_gestionnaire": ("gestionnaires", "code_gestionnaire"),
                                       "nom_fournisseur": _PARTY}),
    "quais": Rules(("code_quai",), ("code_quai",)),
    "adresses": Rules(("adresse",), ("adresse",)),
    "sites_logistiques": Rules(("entite", "adresse"), ("entite", "adresse"),
                               references={"entite": _PARTY, "adresse": ("adresses", "adresse")}),
    "pla": Rules(("nom_fournisseur",), ("nom_fournisseur", "code_quai"),
                 references={"nom_fournisseur": _PARTY, "code_quai": ("quais", "code_quai")}),
    "roles_utilisateurs": Rules(("utilisateur", "role"), ("utilisateur",),
                                one_of={"role": ("LOG", "APPROS", "ADV", "FINANCE", "ADMIN_METIER")}),
}


def _key(columns: tuple[str, ...]) -> Column:
    """A row's key as text; the parts of a composite one are joined by bars."""
    if len(columns) == 1:
        return F.col(columns[0]).cast("string")
    return F.concat_ws("|", *(F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns))


def _repeated(rows: DataFrame, value: Column) -> DataFrame:
    found = rows.select(value.alias("row_key")).where("row_key IS NOT NULL")
    return found.groupBy("row_key").agg(F.count("*").alias("n")).where("n > 1").select("row_key")


def _unmatched(tables: dict[str, DataFrame], name: str, column: str) -> DataFrame:
    """Values of a referring column that the table it refers to doesn't have."""
    other, its_column = RULES[name].references[column]
    known = tables[other].select(F.col(its_column).alias("row_key"))
    return tables[name].select(F.col(column).alias("row_key")).where("row_key IS NOT NULL").join(
        known, "row_key", "left_anti")


def violations(tables: dict[str, DataFrame], checked: list[str] | None = None) -> DataFrame:
    """One row (table_name, rule, row_key) for each rule that rows of the ``checked`` tables (default: all) break.

    ``row_key`` is the repeated value for 'primary_key' and 'unique' (there in
    upper case), the value without a match for 'foreign_key', and the row's key
    for 'not_null' and 'enum'.  References to tables that are not given are not
    checked.
    """
    found = []
    for name in checked or list(tables):
        rows, rules = tables[name], RULES[name]
        empty = reduce(Column.__or__, (F.col(c).isNull() for c in rules.not_null))
        parts = [("primary_key", _repeated(rows, _key(rules.key))),
                 ("not_null", rows.where(empty).select(_key(rules.key).alias("row_key")))]
        if rules.same_in_any_case:
            parts.append(("unique", _repeated(rows, F.upper(rules.same_in_any_case))))
        for column, allowed in rules.one_of.items():
            known = F.coalesce(F.col(column).isin(*allowed), F.lit(False))
            parts.append(("enum", rows.where(~known).select(_key(rules.key).alias("row_key"))))
        parts += [("foreign_key", _unmatched(tables, name, column)) for column, (other, _) in rules.references.items()
                  if other in tables]
        found += [part.select(F.lit(name).alias("table_name"), F.lit(rule).alias("rule"), "row_key")
                  for rule, part in parts]
    return reduce(DataFrame.unionByName, found).distinct()


def referring_tables(name: str) -> list[str]:
    """The tables with a reference to table ``name``."""
    return [other for other, rules in RULES.items() if any(target == name for target, _ in rules.references.values())]
