"""Explicit schemas of the operational tables, the ERP extracts and the journals.

Table and column names are those of the application database export, so an
export loads unchanged.  The ERP declares no types; the ERP schemas below are
the columns and types the jobs rely on.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, TS, B, I, L = T.StringType(), T.DateType(), T.TimestampType(), T.BooleanType(), T.IntegerType(), T.LongType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


NOTES = _struct(
    ("id_bl", S), ("numero_bl", S), ("date_reception", D), ("plage_horaire", S), ("nom_fournisseur", S),
    ("quai_reception", S), ("statut_bl", S), ("comment_bl", S), ("saisie_par", S), ("saisie_le", TS),
    ("modifie_par", S), ("modifie_le", TS), ("type_operation", S), ("est_supprime", B), ("supprime_par", S),
    ("supprime_le", TS), ("desadv_rapproche", B), ("desadv_rapproche_le", TS),
)

PAGES = _struct(("id_photo", S), ("id_bl", S), ("contenu", T.BinaryType()), ("index_page", I))

PARTIES = _struct(("name", S), ("type_tiers", S))

ADVICES = _struct(
    ("numero_bl", S), ("nom_fournisseur", S), ("sens", S), ("issuedatetime", TS), ("integrationdate", D),
    ("statut_edi", S),
)

PORTFOLIOS = _struct(("code_gestionnaire", S), ("nom_fournisseur", S))

USER_ROLES = _struct(("utilisateur", S), ("role", S))

NOTIFICATIONS = _struct(
    ("id", L), ("type_notif", S), ("numero_bl", S), ("message", S), ("cree_le", TS), ("cree_par", S),
    ("envoyee", B),
)

EXTRACTION_QUALITY = _struct(
    ("id", L), ("cree_le", TS), ("utilisateur", S), ("numero_bl", S), ("champ", S), ("valeur_ia", S),
    ("valeur_validee", S), ("identique", B),
)

AUDIT = _struct(
    ("event_key", S), ("id_bl", S), ("evenement", S), ("champ", S), ("valeur_avant", S), ("valeur_apres", S),
    ("modifie_par", S), ("modifie_le", TS),
)

EDI_MESSAGES = _struct(
    ("recid", L), ("messagetype", S), ("documentreference1", S), ("messagestate", S), ("issuedatetime", TS),
    ("integrationdate", TS),
)

EDI_ITEM_LINES = _struct(
    ("recid", L), ("documentref", L), ("linenum", I), ("purchordernum", S), ("itemid", S), ("qty", T.DoubleType()),
)

PURCHASE_ORDERS = _struct(("purchid", S), ("orderaccount", S), ("purchname", S), ("createddatetime", TS))

SALES_ORDERS = _struct(("salesid", S), ("custaccount", S), ("salesname", S), ("createddatetime", TS))

PROTOCOLS = _struct(("nom_fournisseur", S), ("code_quai", S), ("jours_livraison", S), ("frequence_livraison", S))

SITES = _struct(("entite", S), ("adresse", S))

DRAFTS = _struct(
    ("id_bl", S), ("type_operation", S), ("utilisateur", S), ("commence_le", TS), ("numero_bl", S),
    ("date_reception", D), ("plage_horaire", S), ("nom_fournisseur", S), ("quai_reception", S), ("statut_bl", S),
    ("comment_bl", S), ("reponse_aucun", S), ("reponse_liste_tiers", S), ("reponse_tiers_et_bls", S),
)

PAGE_FILES = _struct(("chemin", S), ("modifie_le", TS), ("contenu", T.BinaryType()))

TABLES: dict[str, T.StructType] = {
    "suivi_bl": NOTES,
    "pieces_jointes_bl": PAGES,
    "base_tiers": PARTIES,
    "base_desadv": ADVICES,
    "portefeuilles": PORTFOLIOS,
    "roles_utilisateurs": USER_ROLES,
    "notifications": NOTIFICATIONS,
    "qualite_extraction": EXTRACTION_QUALITY,
    "pla": PROTOCOLS,
    "sites_logistiques": SITES,
    "brouillons_bl": DRAFTS,
    "fichiers_pages": PAGE_FILES,
    "siledimessage": EDI_MESSAGES,
    "siledi_item_line": EDI_ITEM_LINES,
    "purch_table": PURCHASE_ORDERS,
    "sales_table": SALES_ORDERS,
}

# The columns of the ERP extracts that the synchronisation reads.
ERP_COLUMNS: dict[str, list[str]] = {
    "siledimessage": ["recid", "messagetype", "documentreference1", "messagestate", "issuedatetime",
                      "integrationdate"],
    "siledi_item_line": ["documentref", "purchordernum"],
    "purch_table": ["purchid", "orderaccount", "purchname"],
    "sales_table": ["salesid", "custaccount", "salesname"],
}
