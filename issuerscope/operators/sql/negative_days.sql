-- The 100 issuer-days with the highest negative share among days with 10+ items.
WITH items AS (
  SELECT ticker, CAST(published_utc AT TIME ZONE 'UTC' AS DATE) AS date,
         CASE WHEN isnan(sentiment) THEN NULL ELSE sentiment END AS s
  FROM headlines WHERE published_utc IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY fetched_at) = 1),
daily AS (
  SELECT ticker, date, count(*) AS items, avg(s) AS news_sent_mean,
         sum(CASE WHEN s < -0.2 THEN 1.0 ELSE 0.0 END) / count(*) AS news_sent_neg_rate
  FROM items GROUP BY ticker, date HAVING count(*) >= 10)
SELECT CAST(row_number() OVER (ORDER BY news_sent_neg_rate DESC, items DESC, ticker, date) AS INTEGER) AS rank,
       ticker, date, items, news_sent_neg_rate, news_sent_mean
FROM daily ORDER BY rank LIMIT 100
