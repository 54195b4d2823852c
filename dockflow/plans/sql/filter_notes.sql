SELECT id_bl, numero_bl, date_reception, nom_fournisseur, type_operation, statut_bl
FROM suivi_bl
WHERE NOT coalesce(est_supprime, false) AND lower(numero_bl) LIKE '%bl_2026%'
  AND date_reception BETWEEN DATE '2026-06-01' AND DATE '2026-06-30'
