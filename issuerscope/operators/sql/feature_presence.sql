-- uses: panel_base
-- Rows with a value, share, first and last date per model feature.
, n AS (SELECT count(*) AS total FROM labeled2)
SELECT f.feature, CAST(f.position AS INTEGER) AS position, f.rows_present,
       f.rows_present / n.total AS share_present, f.first_date, f.last_date
FROM (
  SELECT 'ret_7d' AS feature, 1 AS position, count(ret_7d) AS rows_present, min(date) FILTER (WHERE ret_7d IS NOT NULL) AS first_date, max(date) FILTER (WHERE ret_7d IS NOT NULL) AS last_date FROM labeled2
  UNION ALL SELECT 'ret_30d', 2, count(ret_30d), min(date) FILTER (WHERE ret_30d IS NOT NULL), max(date) FILTER (WHERE ret_30d IS NOT NULL) FROM labeled2
  UNION ALL SELECT 'vol_30d', 3, count(vol_30d), min(date) FILTER (WHERE vol_30d IS NOT NULL), max(date) FILTER (WHERE vol_30d IS NOT NULL) FROM labeled2
  UNION ALL SELECT 'mom_30d', 4, count(mom_30d), min(date) FILTER (WHERE mom_30d IS NOT NULL), max(date) FILTER (WHERE mom_30d IS NOT NULL) FROM labeled2
  UNION ALL SELECT 'mdd_90d', 5, count(mdd_90d), min(date) FILTER (WHERE mdd_90d IS NOT NULL), max(date) FILTER (WHERE mdd_90d IS NOT NULL) FROM labeled2
  UNION ALL SELECT 'gdp_growth', 6, count(gdp_growth), min(date) FILTER (WHERE gdp_growth IS NOT NULL), max(date) FILTER (WHERE gdp_growth IS NOT NULL) FROM labeled2
  UNION ALL SELECT 'inflation', 7, count(inflation), min(date) FILTER (WHERE inflation IS NOT NULL), max(date) FILTER (WHERE inflation IS NOT NULL) FROM labeled2
  UNION ALL SELECT 'news_sent_mean', 8, count(news_sent_mean), min(date) FILTER (WHERE news_sent_mean IS NOT NULL), max(date) FILTER (WHERE news_sent_mean IS NOT NULL) FROM labeled2
  UNION ALL SELECT 'news_sent_count', 9, count(news_sent_count), min(date) FILTER (WHERE news_sent_count IS NOT NULL), max(date) FILTER (WHERE news_sent_count IS NOT NULL) FROM labeled2
  UNION ALL SELECT 'news_sent_neg_rate', 10, count(news_sent_neg_rate), min(date) FILTER (WHERE news_sent_neg_rate IS NOT NULL), max(date) FILTER (WHERE news_sent_neg_rate IS NOT NULL) FROM labeled2
) f, n
