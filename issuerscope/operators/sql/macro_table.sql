-- uses: panel_base
-- The macro table of country IN, dated 1 January.
SELECT date, gdp_growth, inflation FROM macro
