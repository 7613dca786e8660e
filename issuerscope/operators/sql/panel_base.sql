-- Shared steps: current prices, calendar alignment, technical factors,
-- one country's daily macro series and daily news aggregates.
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
  FROM step1 WINDOW w30 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)),
tech AS (
  SELECT * FROM step2
  WHERE ret_7d IS NOT NULL AND ret_30d IS NOT NULL AND vol_30d IS NOT NULL
    AND mom_30d IS NOT NULL AND mdd_90d IS NOT NULL),
shaped AS (
  SELECT DISTINCT country, indicator, fetched_at, payload -> '$[1]' AS rows_json FROM macro_payloads
  WHERE indicator IN ('NY.GDP.MKTP.KD.ZG', 'FP.CPI.TOTL.ZG') AND payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'ARRAY'
    AND json_array_length(payload) >= 2 AND json_type(payload, '$[1]') = 'ARRAY'),
elements AS (SELECT country, indicator, fetched_at, unnest(from_json(rows_json, '["JSON"]')) AS e FROM shaped),
entries AS (
  SELECT country, indicator, CAST(json_extract_string(e, '$.date') AS INTEGER) AS year,
         CAST(json_extract(e, '$.value') AS DOUBLE) AS value
  FROM elements
  WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.date') = 'VARCHAR'
    AND regexp_full_match(json_extract_string(e, '$.date'), '[0-9]{4}')
    AND json_type(e, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
  QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY country, indicator)),
macro_pivot AS (
  SELECT country, year,
         avg(CASE WHEN indicator = 'NY.GDP.MKTP.KD.ZG' THEN value END) AS gdp_growth,
         avg(CASE WHEN indicator = 'FP.CPI.TOTL.ZG' THEN value END) AS inflation
  FROM entries GROUP BY country, year),
macro AS (SELECT make_date(year, 1, 1) AS date, gdp_growth, inflation FROM macro_pivot WHERE country = 'IN'),
macro_spans AS (
  SELECT date, gdp_growth, inflation, coalesce(lead(date) OVER (ORDER BY date) - 1, date) AS stop FROM macro),
macro_daily AS (
  SELECT CAST(d AS DATE) AS date, gdp_growth, inflation
  FROM macro_spans, generate_series(date, stop, INTERVAL 1 DAY) AS t(d)),
items AS (
  SELECT ticker, CAST(published_utc AT TIME ZONE 'UTC' AS DATE) AS date,
         CASE WHEN isnan(sentiment) THEN NULL ELSE sentiment END AS s
  FROM headlines WHERE published_utc IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY fetched_at) = 1),
news_daily AS (
  SELECT ticker, date, count(*) AS items, avg(s) AS news_sent_mean, count(s) AS news_sent_count,
         sum(CASE WHEN s < -0.2 THEN 1.0 ELSE 0.0 END) / count(*) AS news_sent_neg_rate
  FROM items GROUP BY ticker, date),
features AS (
  SELECT t.*, m.gdp_growth, m.inflation, n.news_sent_mean, n.news_sent_count, n.news_sent_neg_rate
  FROM tech t LEFT JOIN macro_daily m ON m.date = t.date
  LEFT JOIN news_daily n ON n.ticker = t.ticker AND n.date = t.date),
labeled AS (
  SELECT *, lead(price, 30) OVER (PARTITION BY ticker ORDER BY date) / NULLIF(price, 0) - 1 AS fwd_ret_30d
  FROM features),
labeled2 AS (
  SELECT *, CASE WHEN fwd_ret_30d <= -0.10 THEN 1 ELSE 0 END AS distress FROM labeled),
complete AS (
  SELECT * FROM labeled2
  WHERE ret_7d IS NOT NULL AND ret_30d IS NOT NULL AND vol_30d IS NOT NULL AND mom_30d IS NOT NULL
    AND mdd_90d IS NOT NULL AND gdp_growth IS NOT NULL AND inflation IS NOT NULL
    AND news_sent_mean IS NOT NULL AND news_sent_count IS NOT NULL AND news_sent_neg_rate IS NOT NULL),
split AS (
  SELECT *, CASE WHEN row_number() OVER (ORDER BY date, ticker) <= floor(0.8 * count(*) OVER ())
                 THEN 'train' ELSE 'test' END AS split
  FROM complete)
