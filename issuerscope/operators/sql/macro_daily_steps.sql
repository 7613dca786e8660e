-- uses: panel_base
-- Country IN's daily step series from its first to its last 1 January.
SELECT date, gdp_growth, inflation FROM macro_daily
