SELECT sens, max(integrationdate) AS last_integration, max(issuedatetime) AS last_issue, count(*)::BIGINT AS advices
FROM base_desadv GROUP BY sens
