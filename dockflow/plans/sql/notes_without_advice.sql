WITH n AS (
  SELECT CASE WHEN type_operation IN ('RECEPTION', 'ARCHIVAGE_RECEPTION') THEN 'ACHAT'
              WHEN type_operation IN ('EXPEDITION', 'ARCHIVAGE_EXPEDITION') THEN 'VENTE' END AS sens, *
  FROM suivi_bl WHERE NOT coalesce(est_supprime, false)
)
SELECT sens, id_bl, numero_bl, date_reception, nom_fournisseur, saisie_par, saisie_le
FROM n
WHERE sens IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM base_desadv a WHERE a.sens = n.sens AND upper(a.numero_bl) = upper(n.numero_bl))
