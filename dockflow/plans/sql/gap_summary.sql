WITH n AS (
  SELECT CASE WHEN type_operation IN ('RECEPTION', 'ARCHIVAGE_RECEPTION') THEN 'ACHAT'
              WHEN type_operation IN ('EXPEDITION', 'ARCHIVAGE_EXPEDITION') THEN 'VENTE' END AS sens, numero_bl
  FROM suivi_bl WHERE NOT coalesce(est_supprime, false)
), nwa AS (
  SELECT sens, count(*) AS c FROM n
  WHERE sens IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM base_desadv a WHERE a.sens = n.sens AND upper(a.numero_bl) = upper(n.numero_bl))
  GROUP BY sens
), awn AS (
  SELECT sens, count(*) AS c FROM base_desadv a
  WHERE sens IN ('ACHAT', 'VENTE')
    AND NOT EXISTS (SELECT 1 FROM n WHERE n.sens = a.sens AND upper(n.numero_bl) = upper(a.numero_bl))
  GROUP BY sens
)
SELECT d.sens, coalesce(nwa.c, 0)::BIGINT AS notes_without_advice, coalesce(awn.c, 0)::BIGINT AS advices_without_note
FROM (VALUES ('ACHAT'), ('VENTE')) d(sens) LEFT JOIN nwa USING (sens) LEFT JOIN awn USING (sens)
