WITH cal AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-07-01', DATE '2026-07-16', INTERVAL 1 DAY) t(d)),
slots AS (SELECT unnest(['00h-06h','06h-08h','08h-10h','10h-12h','12h-14h','14h-16h','16h-18h','18h-20h','20h-00h']) AS slot),
c AS (
  SELECT date_reception AS day, plage_horaire AS slot, count(*) AS n FROM suivi_bl
  WHERE NOT coalesce(est_supprime, false) AND type_operation IN ('RECEPTION', 'EXPEDITION')
  GROUP BY 1, 2
)
SELECT cal.day, slots.slot, coalesce(c.n, 0)::BIGINT AS notes
FROM cal CROSS JOIN slots LEFT JOIN c ON c.day = cal.day AND c.slot = slots.slot
