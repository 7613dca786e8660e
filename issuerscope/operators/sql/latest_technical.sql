-- uses: panel_base
-- Each ticker's latest technical factor row.
SELECT * FROM tech QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC) = 1
