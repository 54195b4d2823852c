SELECT DISTINCT orderaccount || ' : ' || purchname AS name
FROM purch_table
WHERE starts_with(purchid, 'CO') AND orderaccount IS NOT NULL AND purchname IS NOT NULL
