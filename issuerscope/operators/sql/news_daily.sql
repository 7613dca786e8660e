-- Daily sentiment aggregates per ticker and UTC day over dated, de-duplicated items.
WITH items AS (
  SELECT ticker, CAST(published_utc AT TIME ZONE 'UTC' AS DATE) AS date,
         CASE WHEN isnan(sentiment) THEN NULL ELSE sentiment END AS s
  FROM headlines WHERE published_utc IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY fetched_at) = 1)
SELECT ticker, date, count(*) AS items, avg(s) AS news_sent_mean, count(s) AS news_sent_count,
       sum(CASE WHEN s < -0.2 THEN 1.0 ELSE 0.0 END) / count(*) AS news_sent_neg_rate
FROM items GROUP BY ticker, date
