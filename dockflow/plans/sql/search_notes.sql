WITH m AS (
  SELECT id_bl, numero_bl, saisie_le, nom_fournisseur,
         row_number() OVER (ORDER BY saisie_le DESC NULLS FIRST, id_bl COLLATE "C") AS rn,
         count(*) OVER () AS total
  FROM suivi_bl
  WHERE NOT coalesce(est_supprime, false) AND type_operation = 'RECEPTION' AND statut_bl = '0'
)
SELECT (rn - 50)::INTEGER AS position, id_bl, numero_bl, saisie_le, nom_fournisseur, total::BIGINT AS total,
       greatest(1, ceil(total / 50.0))::INTEGER AS page_count
FROM m WHERE rn BETWEEN 51 AND 100
