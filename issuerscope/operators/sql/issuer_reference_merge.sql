-- uses: panel_base
-- Issuers left-joined to their latest technical factors on ticker.
, latest AS (SELECT * FROM tech QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC) = 1)
SELECT coalesce(i.ticker, l.ticker) AS ticker, i.issuer_name, i.country, i.sector, l.date, l.price, l.mdd_90d
FROM issuers i LEFT JOIN latest l ON i.ticker IS NOT DISTINCT FROM l.ticker
ORDER BY 1
