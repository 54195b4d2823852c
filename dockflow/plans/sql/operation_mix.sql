SELECT type_operation, count(*)::BIGINT AS notes, count_if(statut_bl = '0')::BIGINT AS nok,
       count_if(coalesce(est_supprime, false))::BIGINT AS deleted
FROM suivi_bl GROUP BY type_operation
