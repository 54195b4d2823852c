SELECT purchid, orderaccount, purchname, orderaccount || ' : ' || purchname AS supplier
FROM purch_table
WHERE starts_with(purchid, 'CO') AND orderaccount IS NOT NULL AND purchname IS NOT NULL
