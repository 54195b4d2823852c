WITH m AS (
  SELECT recid, documentreference1 AS numero_bl, issuedatetime, CAST(integrationdate AS DATE) AS integrationdate,
         CASE TRY_CAST(messagestate AS INTEGER) WHEN 2 THEN 'OK' WHEN 3 THEN 'EDI NOK' END AS statut_edi,
         row_number() OVER (PARTITION BY documentreference1 ORDER BY issuedatetime DESC NULLS LAST, recid DESC) AS rn
  FROM siledimessage
  WHERE messagetype = 'DespatchAdvice-Purchase' AND documentreference1 IS NOT NULL AND documentreference1 <> ''
)
SELECT numero_bl, recid, issuedatetime, integrationdate, statut_edi FROM m WHERE rn = 1
