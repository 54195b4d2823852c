WITH pairs AS (SELECT DISTINCT code_gestionnaire, nom_fournisseur FROM portefeuilles),
n AS (
  SELECT p.code_gestionnaire, count(*) AS notes, count_if(type_operation = 'RECEPTION') AS rec,
         count_if(type_operation = 'RECEPTION' AND statut_bl = '0') AS nok
  FROM suivi_bl s JOIN pairs p ON p.nom_fournisseur = s.nom_fournisseur
  WHERE NOT coalesce(est_supprime, false) AND date_reception BETWEEN DATE '2026-07-01' AND DATE '2026-07-15'
  GROUP BY 1
), a AS (
  SELECT p.code_gestionnaire, count(*) AS adv, count_if(statut_edi = 'EDI NOK') AS nok_adv
  FROM base_desadv d JOIN pairs p ON p.nom_fournisseur = d.nom_fournisseur
  WHERE sens = 'ACHAT' AND integrationdate BETWEEN DATE '2026-07-01' AND DATE '2026-07-15'
  GROUP BY 1
)
SELECT m.code_gestionnaire, coalesce(n.notes, 0)::BIGINT AS notes, coalesce(n.rec, 0)::BIGINT AS receptions,
       coalesce(n.nok, 0)::BIGINT AS nok_receptions,
       CASE WHEN coalesce(n.rec, 0) > 0 THEN round_even(100.0 * n.nok / n.rec, 0)::INTEGER END AS nok_rate,
       coalesce(a.adv, 0)::BIGINT AS advices, coalesce(a.nok_adv, 0)::BIGINT AS nok_advices
FROM (SELECT DISTINCT code_gestionnaire FROM portefeuilles) m LEFT JOIN n USING (code_gestionnaire)
LEFT JOIN a USING (code_gestionnaire)
