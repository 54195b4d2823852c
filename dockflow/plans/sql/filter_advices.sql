SELECT numero_bl, nom_fournisseur, sens, issuedatetime, integrationdate, statut_edi FROM base_desadv
WHERE sens = 'ACHAT' AND integrationdate BETWEEN DATE '2026-05-01' AND DATE '2026-05-31' AND statut_edi = 'EDI NOK'
  AND nom_fournisseur IN (SELECT nom_fournisseur FROM portefeuilles WHERE code_gestionnaire = 'acheteur 01')
