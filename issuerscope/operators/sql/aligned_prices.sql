-- Every ticker on every date of the combined calendar from its first non-null
-- price on, with the last non-null price carried forward.
WITH prices AS (
  SELECT trade_date AS date, ticker,
         CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS price
  FROM quotes WHERE trade_date >= DATE '2018-01-01'
  QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY loaded_at DESC) = 1),
cal AS (SELECT DISTINCT date FROM prices),
firsts AS (SELECT ticker, min(date) AS first_date FROM prices WHERE price IS NOT NULL GROUP BY ticker),
grid AS (SELECT f.ticker, c.date FROM firsts f JOIN cal c ON c.date >= f.first_date)
SELECT g.date, g.ticker,
       last_value(p.price IGNORE NULLS) OVER (PARTITION BY g.ticker ORDER BY g.date
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price
FROM grid g LEFT JOIN prices p ON p.ticker = g.ticker AND p.date = g.date
