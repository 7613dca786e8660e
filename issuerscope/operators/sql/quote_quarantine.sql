-- Quarantined quote rows with the first reason that applies.
WITH g AS (
  SELECT ticker, trade_date, adj_close, close, volume, loaded_at, count(*) AS n
  FROM quotes GROUP BY ALL),
tagged AS (
  SELECT *, CASE WHEN adj_close IS NULL OR isnan(adj_close) THEN 'missing_price'
                 WHEN adj_close <= 0 THEN 'non_positive_price' END AS reason FROM g),
expanded AS (
  SELECT ticker, trade_date, adj_close, close, volume, loaded_at, reason, n FROM tagged WHERE reason IS NOT NULL
  UNION ALL
  SELECT ticker, trade_date, adj_close, close, volume, loaded_at, 'duplicate', n - 1 FROM tagged
  WHERE reason IS NULL AND n > 1)
SELECT ticker, trade_date, adj_close, close, volume, loaded_at, reason
FROM expanded, range(n) AS r(i)
