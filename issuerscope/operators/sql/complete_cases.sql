-- uses: panel_base
-- Labeled rows with all ten features and the label present.
SELECT * FROM complete
