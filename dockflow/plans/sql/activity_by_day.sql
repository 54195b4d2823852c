WITH cal AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-01-01', DATE '2027-01-01', INTERVAL 1 DAY) t(d)),
c AS (
  SELECT date_reception AS day, count(*) AS n FROM suivi_bl
  WHERE NOT coalesce(est_supprime, false) AND type_operation IN ('RECEPTION', 'EXPEDITION')
    AND date_reception BETWEEN DATE '2026-01-01' AND DATE '2026-12-31'
  GROUP BY 1
)
SELECT cal.day, coalesce(c.n, 0)::BIGINT AS notes, cal.day - CAST(isodow(cal.day) - 1 AS INTEGER) AS week_start,
       (isodow(cal.day) - 1)::INTEGER AS weekday
FROM cal LEFT JOIN c USING (day)
