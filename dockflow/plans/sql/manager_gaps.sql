WITH n AS (
  SELECT CASE WHEN type_operation IN ('RECEPTION', 'ARCHIVAGE_RECEPTION') THEN 'ACHAT'
              WHEN type_operation IN ('EXPEDITION', 'ARCHIVAGE_EXPEDITION') THEN 'VENTE' END AS sens, *
  FROM suivi_bl WHERE NOT coalesce(est_supprime, false)
), gaps AS (
  SELECT 'note' AS kind, sens, numero_bl, id_bl, nom_fournisseur, date_reception AS day FROM n
  WHERE sens IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM base_desadv a WHERE a.sens = n.sens AND upper(a.numero_bl) = upper(n.numero_bl))
  UNION ALL
  SELECT 'advice', sens, numero_bl, NULL, nom_fournisseur, integrationdate FROM base_desadv a
  WHERE sens IN ('ACHAT', 'VENTE')
    AND NOT EXISTS (SELECT 1 FROM n WHERE n.sens = a.sens AND upper(n.numero_bl) = upper(a.numero_bl))
)
SELECT p.code_gestionnaire, kind, sens, numero_bl, id_bl, nom_fournisseur, day
FROM gaps JOIN portefeuilles p USING (nom_fournisseur)
WHERE day BETWEEN DATE '2026-07-01' AND DATE '2026-07-15'
