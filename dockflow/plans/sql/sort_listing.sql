SELECT row_number() OVER (ORDER BY date_reception DESC NULLS LAST, saisie_le DESC NULLS FIRST, id_bl COLLATE "C")
         AS position, id_bl, date_reception, saisie_le
FROM suivi_bl
