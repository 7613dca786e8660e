-- Every usable (year, value) entry of every macro payload.
WITH shaped AS (
  SELECT country, indicator, fetched_at, payload -> '$[1]' AS rows_json FROM macro_payloads
  WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'ARRAY'
    AND json_array_length(payload) >= 2 AND json_type(payload, '$[1]') = 'ARRAY'),
elements AS (SELECT country, indicator, fetched_at, unnest(from_json(rows_json, '["JSON"]')) AS e FROM shaped)
SELECT country, indicator, fetched_at, CAST(json_extract_string(e, '$.date') AS INTEGER) AS year,
       CAST(json_extract(e, '$.value') AS DOUBLE) AS value
FROM elements
WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.date') = 'VARCHAR'
  AND regexp_full_match(json_extract_string(e, '$.date'), '[0-9]{4}')
  AND json_type(e, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
