SELECT name,
       CASE WHEN strpos(name, ':') > 0
            THEN upper(regexp_replace(substr(name, 1, strpos(name, ':') - 1), '[^A-Za-z0-9]', '', 'g')) ELSE '' END
         AS code,
       trim(CASE WHEN strpos(name, ':') > 0 THEN substr(name, strpos(name, ':') + 1) ELSE name END) AS party_name
FROM base_tiers
