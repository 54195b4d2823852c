WITH m AS (
  SELECT recid, documentreference1 AS numero_bl, issuedatetime, CAST(integrationdate AS DATE) AS integrationdate,
         CASE TRY_CAST(messagestate AS INTEGER) WHEN 2 THEN 'OK' WHEN 3 THEN 'EDI NOK' END AS statut_edi,
         row_number() OVER (PARTITION BY documentreference1 ORDER BY issuedatetime DESC NULLS LAST, recid DESC) AS rn
  FROM siledimessage
  WHERE messagetype = 'DespatchAdvice-Purchase' AND documentreference1 IS NOT NULL AND documentreference1 <> ''
), o AS (
  SELECT purchid, orderaccount || ' : ' || purchname AS supplier FROM purch_table
  WHERE starts_with(purchid, 'CO') AND orderaccount IS NOT NULL AND purchname IS NOT NULL
)
SELECT m.numero_bl, min(o.supplier COLLATE "C") AS nom_fournisseur, m.issuedatetime, m.integrationdate, m.statut_edi
FROM m JOIN siledi_item_line l ON l.documentref = m.recid JOIN o ON o.purchid = l.purchordernum
WHERE m.rn = 1
GROUP BY m.numero_bl, m.issuedatetime, m.integrationdate, m.statut_edi
