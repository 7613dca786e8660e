-- uses: panel_base
-- The issuer-day feature table.
SELECT * FROM features
