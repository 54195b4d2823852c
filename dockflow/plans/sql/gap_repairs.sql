WITH n AS (
  SELECT CASE WHEN type_operation IN ('RECEPTION', 'ARCHIVAGE_RECEPTION') THEN 'ACHAT'
              WHEN type_operation IN ('EXPEDITION', 'ARCHIVAGE_EXPEDITION') THEN 'VENTE' END AS sens, *,
         upper(regexp_replace(numero_bl, '[^A-Za-z0-9]', '', 'g')) AS bare
  FROM suivi_bl WHERE NOT coalesce(est_supprime, false)
), a AS (SELECT *, upper(regexp_replace(numero_bl, '[^A-Za-z0-9]', '', 'g')) AS bare FROM base_desadv)
SELECT n.sens, n.id_bl, n.numero_bl AS numero_note, a.numero_bl AS numero_advice,
       coalesce(n.nom_fournisseur = a.nom_fournisseur, false) AS same_party
FROM n JOIN a ON a.sens = n.sens AND a.bare = n.bare AND n.bare != ''
WHERE NOT EXISTS (SELECT 1 FROM base_desadv x WHERE x.sens = n.sens AND upper(x.numero_bl) = upper(n.numero_bl))
  AND NOT EXISTS (SELECT 1 FROM n x WHERE x.sens = a.sens AND upper(x.numero_bl) = upper(a.numero_bl))
