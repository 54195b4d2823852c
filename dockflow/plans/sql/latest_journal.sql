SELECT * FROM (
  SELECT 'notifications' AS journal, (row_number() OVER (ORDER BY cree_le DESC, id DESC))::INTEGER AS rank, id, cree_le
  FROM notifications)
WHERE rank <= 200
UNION ALL
SELECT * FROM (
  SELECT 'qualite_extraction', (row_number() OVER (ORDER BY cree_le DESC, id DESC))::INTEGER AS rank, id, cree_le
  FROM qualite_extraction)
WHERE rank <= 500
