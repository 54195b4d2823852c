SELECT name AS nom_fournisseur, min(adresse) AS adresse
FROM base_tiers LEFT JOIN sites_logistiques ON entite = name
GROUP BY name
