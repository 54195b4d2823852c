SELECT id_bl, date_reception,
       CASE WHEN date_reception BETWEEN DATE '2026-07-13' AND DATE '2026-07-15' THEN 'current' ELSE 'previous' END AS period
FROM suivi_bl WHERE date_reception BETWEEN DATE '2026-07-10' AND DATE '2026-07-15'
