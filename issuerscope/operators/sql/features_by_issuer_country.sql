-- uses: panel_base
-- Feature rows with macro values from each issuer's own country.
, country_annual AS (SELECT country, make_date(year, 1, 1) AS date, gdp_growth, inflation FROM macro_pivot),
country_spans AS (
  SELECT country, date, gdp_growth, inflation,
         coalesce(lead(date) OVER (PARTITION BY country ORDER BY date) - 1, date) AS stop
  FROM country_annual),
country_daily AS (
  SELECT country, CAST(d AS DATE) AS date, gdp_growth, inflation
  FROM country_spans, generate_series(date, stop, INTERVAL 1 DAY) AS t(d)),
ref AS (SELECT DISTINCT ON (ticker) ticker, country FROM issuers)
SELECT t.*, m.gdp_growth, m.inflation, n.news_sent_mean, n.news_sent_count, n.news_sent_neg_rate
FROM tech t
LEFT JOIN ref r ON r.ticker = t.ticker
LEFT JOIN country_daily m ON m.country = r.country AND m.date = t.date
LEFT JOIN news_daily n ON n.ticker = t.ticker AND n.date = t.date
