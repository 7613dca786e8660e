-- Priced sessions and headline counts per listed issuer.
WITH prices AS (
  SELECT trade_date AS date, ticker,
         CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS price
  FROM quotes WHERE trade_date >= DATE '2018-01-01'
  QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY loaded_at DESC) = 1),
p AS (SELECT ticker, min(date) AS first_date, max(date) AS last_date, count(*) AS sessions
      FROM prices WHERE price IS NOT NULL GROUP BY ticker),
h AS (SELECT ticker, count(DISTINCT item_id) AS headlines,
             count(DISTINCT item_id) FILTER (WHERE published_utc IS NOT NULL) AS dated_headlines
      FROM headlines GROUP BY ticker)
SELECT i.ticker, p.first_date, p.last_date, coalesce(p.sessions, 0) AS sessions,
       coalesce(h.headlines, 0) AS headlines, coalesce(h.dated_headlines, 0) AS dated_headlines
FROM issuers i LEFT JOIN p ON p.ticker = i.ticker LEFT JOIN h ON h.ticker = i.ticker
