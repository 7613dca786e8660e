-- Each issuer's news search term: the ticker before its first dot.
SELECT ticker, split_part(ticker, '.', 1) AS query FROM issuers
