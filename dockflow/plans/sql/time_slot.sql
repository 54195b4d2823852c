WITH h AS (SELECT id_bl, hour(timezone('Europe/Paris', saisie_le))::INTEGER AS local_hour FROM suivi_bl
           WHERE saisie_le IS NOT NULL)
SELECT id_bl, local_hour,
       CASE WHEN local_hour < 6 THEN '00h-06h' WHEN local_hour >= 20 THEN '20h-00h'
            ELSE lpad(CAST(local_hour - local_hour % 2 AS VARCHAR), 2, '0') || 'h-' ||
                 lpad(CAST(local_hour - local_hour % 2 + 2 AS VARCHAR), 2, '0') || 'h' END AS slot
FROM h
