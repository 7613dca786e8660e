-- uses: panel_base
-- Feature rows with the 30-row forward return and the distress label.
SELECT * FROM labeled2
