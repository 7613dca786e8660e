-- uses: panel_base
-- Technical factors with the country's daily macro values by date.
SELECT t.*, m.gdp_growth, m.inflation FROM tech t LEFT JOIN macro_daily m ON m.date = t.date
