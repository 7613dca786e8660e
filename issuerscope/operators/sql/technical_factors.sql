-- Technical factors on the aligned calendar; rows missing any factor dropped.
WITH prices AS (
  SELECT trade_date AS date, ticker,
         CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS price
  FROM quotes WHERE trade_date >= DATE '2018-01-01'
  QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY loaded_at DESC) = 1),
cal AS (SELECT DISTINCT date FROM prices),
firsts AS (SELECT ticker, min(date) AS first_date FROM prices WHERE price IS NOT NULL GROUP BY ticker),
grid AS (SELECT f.ticker, c.date FROM firsts f JOIN cal c ON c.date >= f.first_date),
aligned AS (
  SELECT g.date, g.ticker,
         last_value(p.price IGNORE NULLS) OVER (PARTITION BY g.ticker ORDER BY g.date
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price
  FROM grid g LEFT JOIN prices p ON p.ticker = g.ticker AND p.date = g.date),
step1 AS (
  SELECT date, ticker, price,
         price / NULLIF(lag(price, 7) OVER w, 0) - 1 AS ret_7d,
         price / NULLIF(lag(price, 30) OVER w, 0) - 1 AS ret_30d,
         price / NULLIF(max(price) OVER (w ROWS BETWEEN 89 PRECEDING AND CURRENT ROW), 0) - 1 AS mdd_90d
  FROM aligned WINDOW w AS (PARTITION BY ticker ORDER BY date)),
step2 AS (
  SELECT date, ticker, price, ret_7d, ret_30d,
         CASE WHEN count(ret_7d) OVER w30 >= 5 THEN stddev_samp(ret_7d) OVER w30 END AS vol_30d,
         ret_30d AS mom_30d, mdd_90d
  FROM step1 WINDOW w30 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW))
SELECT * FROM step2
WHERE ret_7d IS NOT NULL AND ret_30d IS NOT NULL AND vol_30d IS NOT NULL
  AND mom_30d IS NOT NULL AND mdd_90d IS NOT NULL
