-- Items published on or after 00:00 UTC 90 days before 2025-12-31.
SELECT item_id, ticker, published_utc, title,
       CASE WHEN isnan(sentiment) THEN NULL ELSE sentiment END AS sentiment, link
FROM headlines WHERE published_utc >= TIMESTAMPTZ '2025-10-02 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY fetched_at) = 1
