SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY cree_le, id))::INTEGER AS rank, id, type_notif, numero_bl, cree_le, cree_par
  FROM notifications WHERE NOT envoyee)
WHERE rank <= 100
