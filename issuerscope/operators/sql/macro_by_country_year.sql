-- uses: panel_base
-- Latest-payload indicator means per country and year.
SELECT country, year, gdp_growth, inflation FROM macro_pivot
