SELECT recid, documentreference1 AS numero_bl, issuedatetime, CAST(integrationdate AS DATE) AS integrationdate,
       CASE TRY_CAST(messagestate AS INTEGER) WHEN 2 THEN 'OK' WHEN 3 THEN 'EDI NOK' END AS statut_edi
FROM siledimessage
WHERE messagetype = 'DespatchAdvice-Purchase' AND documentreference1 IS NOT NULL AND documentreference1 <> ''
