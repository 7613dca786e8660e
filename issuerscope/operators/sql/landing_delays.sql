-- Rows landed per ticker, rows landed more than a day late, worst delay.
SELECT ticker, count(*) AS rows,
       count(*) FILTER (WHERE CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) - trade_date > 1) AS late_rows,
       CAST(max(CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) - trade_date) AS INTEGER) AS max_lag_days
FROM quotes GROUP BY ticker
