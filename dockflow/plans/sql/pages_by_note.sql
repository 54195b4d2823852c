WITH c AS (
  SELECT id_bl FROM suivi_bl
  WHERE NOT coalesce(est_supprime, false) AND type_operation = 'RECEPTION'
    AND date_reception BETWEEN DATE '2026-06-01' AND DATE '2026-06-30'
)
SELECT p.id_bl, list(p.id_photo ORDER BY p.index_page NULLS LAST, p.id_photo COLLATE "C") AS page_ids,
       count(*)::INTEGER AS page_count
FROM pieces_jointes_bl p WHERE p.id_bl IN (SELECT id_bl FROM c) GROUP BY p.id_bl
