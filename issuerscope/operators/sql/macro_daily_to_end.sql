-- uses: panel_base
-- Country IN's daily step series from its first 1 January to 2025-12-31.
, spans AS (
  SELECT date, gdp_growth, inflation,
         least(coalesce(lead(date) OVER (ORDER BY date) - 1, DATE '2025-12-31'), DATE '2025-12-31') AS stop
  FROM macro)
SELECT CAST(d AS DATE) AS date, gdp_growth, inflation
FROM spans, generate_series(date, stop, INTERVAL 1 DAY) AS t(d)
WHERE date <= stop
