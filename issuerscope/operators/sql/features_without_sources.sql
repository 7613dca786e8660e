-- uses: panel_base
-- The feature rows with neither macro nor news input.
SELECT t.*, CAST(NULL AS DOUBLE) AS gdp_growth, CAST(NULL AS DOUBLE) AS inflation,
       CAST(NULL AS DOUBLE) AS news_sent_mean, CAST(0 AS BIGINT) AS news_sent_count,
       CAST(NULL AS DOUBLE) AS news_sent_neg_rate
FROM tech t
