WITH s AS (
  SELECT custaccount, salesid, custaccount || ' : ' || salesname AS label FROM sales_table
  WHERE custaccount IS NOT NULL AND salesname IS NOT NULL
), r AS (
  SELECT custaccount, label,
         row_number() OVER (PARTITION BY custaccount ORDER BY salesid COLLATE "C" DESC, label COLLATE "C") AS rn
  FROM s
)
SELECT custaccount, label AS name FROM r WHERE rn = 1
