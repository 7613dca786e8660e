-- uses: panel_base
-- The 20 issuers furthest below their 90-row peak on their latest date.
, latest AS (SELECT * FROM tech QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC) = 1)
SELECT CAST(row_number() OVER (ORDER BY mdd_90d, ticker) AS INTEGER) AS rank, ticker, date, price, mdd_90d,
       ret_30d, vol_30d
FROM latest ORDER BY mdd_90d, ticker LIMIT 20
