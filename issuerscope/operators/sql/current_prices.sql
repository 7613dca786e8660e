-- Current version of every quote session from 2018-01-01: the adjusted close
-- of the row with the latest loaded_at, NaN shown as NULL.
SELECT trade_date AS date, ticker,
       CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS price
FROM quotes
WHERE trade_date >= DATE '2018-01-01'
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY loaded_at DESC) = 1
