WITH n AS (
  SELECT date_reception BETWEEN DATE '2026-07-01' AND DATE '2026-07-15' AS cur,
         date_reception BETWEEN DATE '2026-06-16' AND DATE '2026-06-30' AS prev,
         type_operation, statut_bl
  FROM suivi_bl WHERE NOT coalesce(est_supprime, false)
), k AS (
  SELECT count_if(cur) AS notes, count_if(prev) AS p_notes,
         count_if(cur AND type_operation = 'RECEPTION') AS rec, count_if(prev AND type_operation = 'RECEPTION') AS p_rec,
         count_if(cur AND type_operation = 'EXPEDITION') AS shp, count_if(prev AND type_operation = 'EXPEDITION') AS p_shp,
         count_if(cur AND type_operation = 'RECEPTION' AND statut_bl = '0') AS nok,
         count_if(prev AND type_operation = 'RECEPTION' AND statut_bl = '0') AS p_nok
  FROM n
), a AS (
  SELECT count_if(statut_edi = 'EDI NOK') AS nok_adv FROM base_desadv
  WHERE sens = 'ACHAT' AND integrationdate BETWEEN DATE '2026-07-01' AND DATE '2026-07-15'
)
SELECT notes::BIGINT AS notes, (notes - p_notes)::BIGINT AS notes_delta, rec::BIGINT AS receptions,
       (rec - p_rec)::BIGINT AS receptions_delta, shp::BIGINT AS shipments, (shp - p_shp)::BIGINT AS shipments_delta,
       nok::BIGINT AS nok_receptions, (nok - p_nok)::BIGINT AS nok_receptions_delta,
       CASE WHEN rec > 0 THEN round_even(100.0 * nok / rec, 0)::INTEGER END AS nok_rate, nok_adv::BIGINT AS nok_advices
FROM k, a
