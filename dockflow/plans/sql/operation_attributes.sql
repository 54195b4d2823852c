SELECT id_bl,
       CASE WHEN type_operation IN ('EXPEDITION', 'ARCHIVAGE_EXPEDITION') THEN 'VENTE' ELSE 'ACHAT' END AS sens,
       CASE WHEN type_operation IN ('EXPEDITION', 'ARCHIVAGE_EXPEDITION') THEN 'Client' ELSE 'Fournisseur' END
         AS party_kind,
       coalesce(type_operation IN ('RECEPTION', 'EXPEDITION'), false) AS has_slot_dock,
       coalesce(type_operation = 'RECEPTION', false) AS has_status
FROM suivi_bl
