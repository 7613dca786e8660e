-- uses: panel_base
-- Labeled rows whose forward return is known.
SELECT * FROM labeled2 WHERE fwd_ret_30d IS NOT NULL
