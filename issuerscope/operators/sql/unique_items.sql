-- One row per delivered item id.
SELECT item_id, ticker, query, title, link, published_utc, updated_utc, sentiment, lang, fetched_at
FROM headlines QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY fetched_at) = 1
