WITH ur AS (SELECT DISTINCT lower(utilisateur) AS utilisateur, role FROM roles_utilisateurs),
m AS (SELECT * FROM (VALUES ('LOG', 'RECEPTION'), ('ADMIN_METIER', 'RECEPTION'), ('LOG', 'EXPEDITION'),
                            ('ADMIN_METIER', 'EXPEDITION'), ('APPROS', 'ARCHIVAGE_RECEPTION'),
                            ('ADMIN_METIER', 'ARCHIVAGE_RECEPTION'), ('ADV', 'ARCHIVAGE_EXPEDITION'),
                            ('ADMIN_METIER', 'ARCHIVAGE_EXPEDITION')) t(role, type_operation))
SELECT DISTINCT ur.utilisateur, m.type_operation FROM ur JOIN m USING (role)
