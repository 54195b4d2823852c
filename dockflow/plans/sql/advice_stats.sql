SELECT count(*)::BIGINT AS advices, count_if(statut_edi = 'OK')::BIGINT AS ok,
       count_if(statut_edi = 'EDI NOK')::BIGINT AS nok,
       CASE WHEN count(*) > 0 THEN round_even(100.0 * count_if(statut_edi = 'EDI NOK') / count(*), 0)::INTEGER END
         AS nok_rate
FROM base_desadv WHERE sens = 'ACHAT' AND integrationdate BETWEEN DATE '2026-06-01' AND DATE '2026-06-30'
