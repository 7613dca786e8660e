-- uses: panel_base
-- Per sector and date: issuers, issuers over 20% below their 90-row peak, share.
, ref AS (SELECT DISTINCT ON (ticker) ticker, sector FROM issuers)
SELECT r.sector, t.date, count(*) AS issuers, count(*) FILTER (WHERE t.mdd_90d < -0.2) AS in_drawdown,
       count(*) FILTER (WHERE t.mdd_90d < -0.2) / count(*) AS share
FROM tech t LEFT JOIN ref r ON r.ticker = t.ticker GROUP BY r.sector, t.date
