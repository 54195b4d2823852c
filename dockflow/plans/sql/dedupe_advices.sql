SELECT numero_bl, sens, nom_fournisseur, issuedatetime, integrationdate, statut_edi FROM (
  SELECT *, row_number() OVER (PARTITION BY numero_bl, sens ORDER BY issuedatetime DESC NULLS LAST,
         nom_fournisseur COLLATE "C", integrationdate DESC NULLS LAST, statut_edi COLLATE "C" DESC NULLS LAST) AS rn
  FROM base_desadv) WHERE rn = 1
