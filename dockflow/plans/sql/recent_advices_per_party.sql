SELECT nom_fournisseur, sens, rank::INTEGER AS rank, numero_bl FROM (
  SELECT nom_fournisseur, sens, numero_bl,
         row_number() OVER (PARTITION BY nom_fournisseur, sens ORDER BY integrationdate DESC NULLS LAST,
                            numero_bl COLLATE "C") AS rank
  FROM base_desadv) WHERE rank <= 200
