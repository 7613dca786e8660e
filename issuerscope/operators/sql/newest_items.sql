-- Each ticker's 50 newest dated items.
WITH items AS (
  SELECT * FROM headlines WHERE published_utc IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY fetched_at) = 1),
ranked AS (
  SELECT ticker, CAST(row_number() OVER (PARTITION BY ticker ORDER BY published_utc DESC, link ASC NULLS LAST,
                                          title COLLATE "C" ASC, item_id ASC) AS INTEGER) AS rank,
         item_id, published_utc, title, CASE WHEN isnan(sentiment) THEN NULL ELSE sentiment END AS sentiment, link
  FROM items)
SELECT * FROM ranked WHERE rank <= 50
