WITH m AS (
  SELECT recid, documentreference1 AS numero_bl,
         row_number() OVER (PARTITION BY documentreference1 ORDER BY issuedatetime DESC NULLS LAST, recid DESC) AS rn
  FROM siledimessage
  WHERE messagetype = 'DespatchAdvice-Purchase' AND documentreference1 IS NOT NULL AND documentreference1 <> ''
), o AS (
  SELECT purchid, orderaccount || ' : ' || purchname AS supplier FROM purch_table
  WHERE starts_with(purchid, 'CO') AND orderaccount IS NOT NULL AND purchname IS NOT NULL
), s AS (
  SELECT m.numero_bl, list_sort(list(DISTINCT o.supplier)) AS suppliers
  FROM m JOIN siledi_item_line l ON l.documentref = m.recid JOIN o ON o.purchid = l.purchordernum
  WHERE m.rn = 1 GROUP BY m.numero_bl
)
SELECT numero_bl, suppliers, suppliers[1] AS chosen FROM s WHERE len(suppliers) >= 2
