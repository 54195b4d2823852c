WITH pooled AS (
  SELECT coalesce(nom_fournisseur, '—') AS party, coalesce(statut_bl = '0', false) AS nok
  FROM suivi_bl
  WHERE NOT coalesce(est_supprime, false) AND type_operation = 'RECEPTION'
    AND date_reception BETWEEN DATE '2026-07-01' AND DATE '2026-07-15'
  UNION ALL
  SELECT nom_fournisseur, coalesce(statut_edi = 'EDI NOK', false)
  FROM base_desadv
  WHERE sens = 'ACHAT' AND integrationdate BETWEEN DATE '2026-07-01' AND DATE '2026-07-15'
)
SELECT party, count(*)::BIGINT AS total, count_if(nok)::BIGINT AS nok,
       round_even(100.0 * count_if(nok) / count(*), 0)::INTEGER AS rate
FROM pooled GROUP BY party
