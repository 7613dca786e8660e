-- uses: panel_base
-- Runs of consecutive distress rows per ticker.
, flagged AS (
  SELECT ticker, date, distress, fwd_ret_30d,
         CASE WHEN distress = 1 AND coalesce(lag(distress) OVER (PARTITION BY ticker ORDER BY date), 0) <> 1
              THEN 1 ELSE 0 END AS run_start
  FROM labeled2),
marked AS (
  SELECT *, sum(run_start) OVER (PARTITION BY ticker ORDER BY date
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM flagged)
SELECT ticker, min(date) AS start_date, max(date) AS end_date, count(*) AS rows, min(fwd_ret_30d) AS worst_fwd_ret
FROM marked WHERE distress = 1 GROUP BY ticker, run
