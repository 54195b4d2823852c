SELECT sens, numero_bl, nom_fournisseur, integrationdate, statut_edi
FROM base_desadv a
WHERE sens IN ('ACHAT', 'VENTE')
  AND NOT EXISTS (
    SELECT 1 FROM suivi_bl n
    WHERE NOT coalesce(n.est_supprime, false) AND upper(n.numero_bl) = upper(a.numero_bl)
      AND ((a.sens = 'ACHAT' AND n.type_operation IN ('RECEPTION', 'ARCHIVAGE_RECEPTION'))
        OR (a.sens = 'VENTE' AND n.type_operation IN ('EXPEDITION', 'ARCHIVAGE_EXPEDITION'))))
