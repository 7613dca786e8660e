-- uses: panel_base
-- Each ticker's latest feature row on or before 2025-06-30.
SELECT * FROM features WHERE date <= DATE '2025-06-30'
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC) = 1
