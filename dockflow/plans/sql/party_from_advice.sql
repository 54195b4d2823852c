WITH n AS (
  SELECT id_bl, upper(numero_bl) AS k,
         CASE WHEN type_operation IN ('RECEPTION', 'ARCHIVAGE_RECEPTION') THEN 'ACHAT'
              WHEN type_operation IN ('EXPEDITION', 'ARCHIVAGE_EXPEDITION') THEN 'VENTE' END AS sens
  FROM suivi_bl
), a AS (SELECT upper(numero_bl) AS k, sens, min(nom_fournisseur COLLATE "C") AS p FROM base_desadv GROUP BY 1, 2)
SELECT n.id_bl, n.sens, a.p AS advice_party FROM n LEFT JOIN a ON a.k = n.k AND a.sens = n.sens
WHERE n.sens IS NOT NULL
