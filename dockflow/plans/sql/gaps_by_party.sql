WITH n AS (
  SELECT CASE WHEN type_operation IN ('RECEPTION', 'ARCHIVAGE_RECEPTION') THEN 'ACHAT'
              WHEN type_operation IN ('EXPEDITION', 'ARCHIVAGE_EXPEDITION') THEN 'VENTE' END AS sens,
         numero_bl, nom_fournisseur
  FROM suivi_bl WHERE NOT coalesce(est_supprime, false)
), g AS (
  SELECT sens, coalesce(nom_fournisseur, '—') AS party, 1 AS nn, 0 AS aa FROM n
  WHERE sens IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM base_desadv a WHERE a.sens = n.sens AND upper(a.numero_bl) = upper(n.numero_bl))
  UNION ALL
  SELECT sens, coalesce(nom_fournisseur, '—'), 0, 1 FROM base_desadv a
  WHERE sens IN ('ACHAT', 'VENTE')
    AND NOT EXISTS (SELECT 1 FROM n WHERE n.sens = a.sens AND upper(n.numero_bl) = upper(a.numero_bl))
)
SELECT sens, party, sum(nn)::BIGINT AS notes_without_advice, sum(aa)::BIGINT AS advices_without_note
FROM g GROUP BY sens, party
