-- Total poster faces per color over positional text records: _c15 counts
-- when it is an optional sign and digits, padded or not; otherwise skipped.
SELECT _c0 AS color,
       CAST(SUM(TRY_CAST(regexp_extract(_c15, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT)) AS BIGINT) AS total_faces
FROM movie_fields
GROUP BY _c0
