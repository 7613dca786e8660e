-- uses: panel_base
-- First 80% of the complete cases by (date, ticker) train, the rest test.
SELECT date, ticker, split, distress FROM split
