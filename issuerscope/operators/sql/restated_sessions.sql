-- Sessions landed in two or more versions, with the first and current price.
WITH v AS (
  SELECT DISTINCT ticker, trade_date, loaded_at,
         CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS price FROM quotes)
SELECT ticker, trade_date, count(*) AS versions, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       arg_min_null(price, loaded_at) AS first_price, arg_max_null(price, loaded_at) AS last_price
FROM v GROUP BY ticker, trade_date HAVING count(*) >= 2
