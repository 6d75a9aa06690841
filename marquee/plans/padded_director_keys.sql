-- Raw director names whose trimmed key (U+0000..U+0020 stripped from both
-- ends) is shared with another raw name, with their row counts.
WITH per_name AS (
  SELECT director_name,
         regexp_replace(director_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS director_key,
         COUNT(*) AS movies
  FROM movie_metadata
  WHERE director_name IS NOT NULL
  GROUP BY director_name
)
SELECT director_key, director_name, CAST(movies AS BIGINT) AS movies
FROM per_name
WHERE director_key IN (SELECT director_key FROM per_name GROUP BY director_key HAVING COUNT(*) >= 2)
