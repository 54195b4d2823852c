SELECT 'RECEPTIONS NOK' AS series, date_reception AS day, 100.0 * count_if(statut_bl = '0') / count(*) AS rate
FROM suivi_bl
WHERE NOT coalesce(est_supprime, false) AND type_operation = 'RECEPTION'
  AND date_reception BETWEEN DATE '2026-07-01' AND DATE '2026-07-15'
GROUP BY date_reception
UNION ALL
SELECT 'DESADV NOK', integrationdate, 100.0 * count_if(statut_edi = 'EDI NOK') / count(*)
FROM base_desadv
WHERE sens = 'ACHAT' AND integrationdate BETWEEN DATE '2026-07-01' AND DATE '2026-07-15'
GROUP BY integrationdate
