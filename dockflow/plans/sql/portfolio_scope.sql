SELECT id_bl, numero_bl, nom_fournisseur FROM suivi_bl
WHERE nom_fournisseur IN (SELECT nom_fournisseur FROM portefeuilles WHERE code_gestionnaire = 'acheteur 01')
