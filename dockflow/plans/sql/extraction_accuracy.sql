SELECT champ, count(*)::BIGINT AS measures, count_if(identique)::BIGINT AS exact,
       CAST(round(CAST(count_if(identique) AS DECIMAL(20, 0)) * 100 / count(*), 1) AS DOUBLE) AS precision_pct
FROM qualite_extraction GROUP BY champ
