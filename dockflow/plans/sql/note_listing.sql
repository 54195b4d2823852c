WITH p AS (SELECT id_bl, count(*) AS n FROM pieces_jointes_bl GROUP BY id_bl)
SELECT id_bl, numero_bl, CASE WHEN statut_bl = '1' THEN 'OK' ELSE 'EDI NOK' END AS status_label,
       CASE type_operation WHEN 'RECEPTION' THEN 'Nouvelle réception' WHEN 'EXPEDITION' THEN 'Nouvelle expédition'
            WHEN 'ARCHIVAGE_RECEPTION' THEN 'Archivage d''un ancien BL réception'
            WHEN 'ARCHIVAGE_EXPEDITION' THEN 'Archivage d''un ancien BL expédition' ELSE type_operation END
         AS operation_label,
       coalesce(desadv_rapproche, false) AS reconciled, coalesce(est_supprime, false) AS deleted,
       coalesce(p.n, 0)::BIGINT AS pages
FROM suivi_bl LEFT JOIN p USING (id_bl)
