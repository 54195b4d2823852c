SELECT 'note' AS kind, id_bl AS ref, date_reception AS day, nom_fournisseur AS party, statut_bl AS status,
       type_operation AS type
FROM suivi_bl
WHERE NOT coalesce(est_supprime, false) AND date_reception BETWEEN DATE '2026-07-01' AND DATE '2026-07-15'
UNION ALL
SELECT 'advice', numero_bl, integrationdate, nom_fournisseur, statut_edi, NULL
FROM base_desadv WHERE sens = 'ACHAT' AND integrationdate BETWEEN DATE '2026-07-01' AND DATE '2026-07-15'
