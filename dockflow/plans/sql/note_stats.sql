WITH s AS (
  SELECT id_bl, statut_bl FROM suivi_bl
  WHERE NOT coalesce(est_supprime, false) AND lower(numero_bl) LIKE '%bl_2026%'
    AND date_reception BETWEEN DATE '2026-06-01' AND DATE '2026-06-30'
), p AS (SELECT id_bl, count(*) AS n FROM pieces_jointes_bl GROUP BY id_bl)
SELECT count(*)::BIGINT AS total, count_if(statut_bl = '1')::BIGINT AS ok, count_if(statut_bl = '0')::BIGINT AS nok,
       CASE WHEN count(*) > 0 THEN round_even(100.0 * count_if(statut_bl = '0') / count(*), 0)::INTEGER END AS nok_rate,
       coalesce(sum(p.n), 0)::BIGINT AS pages
FROM s LEFT JOIN p USING (id_bl)
