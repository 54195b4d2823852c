"""Entitlements: access level per user and administration view, creatable operation types.

Users are compared ignoring case and pool the roles of all their spellings.
The role matrices are fixed tables of a few dozen rows, so they are
broadcast; the per-user view list is an ``explode`` of a fixed array, not a
join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions import columns as C

NONE, READ, WRITE = "aucun", "lecture", "modification"
LEVEL_RANK = {NONE: 0, READ: 1, WRITE: 2}

LOG, APPROS, ADV, FINANCE, ADMIN = "LOG", "APPROS", "ADV", "FINANCE", "ADMIN_METIER"

# The eighteen administration views, in menu order.
VIEWS = ["Tableau de bord", "BL réception", "DESADV achat", "Rapprochement achat", "BL expédition", "DESADV vente",
         "Rapprochement vente", "Fournisseurs", "Clients", "Notifications", "Gestionnaires", "Portefeuilles", "Quais",
         "Adresses", "Sites logistiques", "PLA", "Rôles", "Qualité IA"]

# Access level of each role on each view; unlisted pairs have no access.
VIEW_MATRIX = {
    "Tableau de bord": {APPROS: READ, ADV: READ, FINANCE: READ, ADMIN: WRITE},
    "BL réception": {APPROS: WRITE, FINANCE: READ, ADMIN: WRITE},
    "DESADV achat": {APPROS: READ, ADMIN: WRITE},
    "Rapprochement achat": {APPROS: READ, FINANCE: READ, ADMIN: WRITE},
    "BL expédition": {ADV: WRITE, FINANCE: READ, ADMIN: WRITE},
    "DESADV vente": {ADV: READ, ADMIN: WRITE},
    "Rapprochement vente": {ADV: READ, FINANCE: READ, ADMIN: WRITE},
    "Fournisseurs": {ADMIN: WRITE},
    "Clients": {ADMIN: WRITE},
    "Notifications": {APPROS: READ, ADV: READ, ADMIN: READ},
    "Gestionnaires": {ADMIN: WRITE},
    "Portefeuilles": {ADMIN: WRITE},
    "Quais": {ADMIN: WRITE},
    "Adresses": {ADMIN: WRITE},
    "Sites logistiques": {ADMIN: WRITE},
    "PLA": {ADMIN: WRITE},
    "Rôles": {ADMIN: WRITE},
    "Qualité IA": {ADMIN: WRITE},
}

# Roles that may create each operation type.
OPERATION_ROLES = {
    C.RECEPTION: [LOG, ADMIN],
    C.EXPEDITION: [LOG, ADMIN],
    C.ARCHIVE_RECEPTION: [APPROS, ADMIN],
    C.ARCHIVE_EXPEDITION: [ADV, ADMIN],
}


def user_roles(roles: DataFrame) -> DataFrame:
    """Distinct (lower-cased user, role)."""
    return roles.select(F.lower("utilisateur").alias("utilisateur"), "role").distinct()


def view_matrix(spark: SparkSession) -> DataFrame:
    rows = [(role, view, LEVEL_RANK[level]) for view, levels in VIEW_MATRIX.items() for role, level in levels.items()]
    return spark.createDataFrame(rows, "role string, vue string, rank int")


def operation_matrix(spark: SparkSession) -> DataFrame:
    rows = [(role, op) for op, rs in OPERATION_ROLES.items() for role in rs]
    return spark.createDataFrame(rows, "role string, type_operation string")


def view_permissions(roles: DataFrame) -> DataFrame:
    """Every user x view with the highest level over the user's roles (aucun < lecture < modification)."""
    spark = roles.sparkSession
    ur = user_roles(roles)
    granted = (ur.join(F.broadcast(view_matrix(spark)), "role").groupBy("utilisateur", "vue")
               .agg(F.max("rank").alias("rank")))
    grid = ur.select("utilisateur").distinct().select(
        "utilisateur", F.explode(F.array(*[F.lit(v) for v in VIEWS])).alias("vue"))
    names = F.create_map(*[x for level, r in LEVEL_RANK.items() for x in (F.lit(r), F.lit(level))])
    return grid.join(granted, ["utilisateur", "vue"], "left").select(
        "utilisateur", "vue", names[F.coalesce(F.col("rank"), F.lit(0))].alias("level"))


def allowed_operations(roles: DataFrame) -> DataFrame:
    """Operation types each (lower-cased) user may create; a user with none has no row."""
    spark = roles.sparkSession
    return (user_roles(roles).join(F.broadcast(operation_matrix(spark)), "role")
            .select("utilisateur", "type_operation").distinct())
