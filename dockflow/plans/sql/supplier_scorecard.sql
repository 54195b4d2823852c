WITH a AS (
  SELECT upper(numero_bl) AS number, min(issuedatetime) AS issued FROM base_desadv WHERE sens = 'ACHAT' GROUP BY 1
), n AS (
  SELECT s.*, a.number IS NULL AS unannounced, date_diff('day', (a.issued AT TIME ZONE 'UTC')::DATE, date_reception) AS delay,
         p.code_quai, list_transform(string_split(p.jours_livraison, ','), lambda d: lower(trim(d))) AS days,
         (['lundi', 'mardi', 'mercredi', 'jeudi', 'vendredi', 'samedi', 'dimanche'])[isodow(date_reception)] AS weekday
  FROM suivi_bl s LEFT JOIN a ON a.number = upper(s.numero_bl) LEFT JOIN pla p USING (nom_fournisseur)
  WHERE NOT coalesce(est_supprime, false) AND type_operation = 'RECEPTION' AND date_reception IS NOT NULL
    AND nom_fournisseur IS NOT NULL
)
SELECT nom_fournisseur, date_trunc('month', date_reception)::DATE AS month, count(*) AS receptions,
       count(*) FILTER (statut_bl = '0') AS nok, count(*) FILTER (unannounced) AS unannounced,
       count(*) FILTER (NOT list_contains(days, weekday)) AS off_day,
       count(*) FILTER (quai_reception != code_quai) AS off_dock, median(delay)::DOUBLE AS median_delay
FROM n GROUP BY 1, 2
