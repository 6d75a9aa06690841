-- Printed 'Key is: <color> value is: <total>' lines of faces per color key.
WITH src AS (
  SELECT file_name, line_no, value FROM movie_bare_lines
),
pieces AS (
  SELECT file_name, line_no, i, piece,
         length(piece) - length(replace(piece, '"', '')) AS quotes
  FROM (
    SELECT file_name, line_no,
           unnest(string_split(value, ',')) AS piece,
           unnest(generate_series(1, len(string_split(value, ',')))) AS i
    FROM src
  )
),
marked AS (
  -- the comma after piece i separates fields when an even number of quotes follows it
  SELECT *, COALESCE(SUM(quotes) OVER (PARTITION BY file_name, line_no ORDER BY i
                                       ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0) % 2 = 0 AS ends_field
  FROM pieces
),
numbered AS (
  SELECT *, COALESCE(SUM(CASE WHEN ends_field THEN 1 ELSE 0 END) OVER (PARTITION BY file_name, line_no ORDER BY i
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS field_no
  FROM marked
),
field_text AS (
  SELECT file_name, line_no, field_no, string_agg(piece, ',' ORDER BY i) AS f
  FROM numbered GROUP BY file_name, line_no, field_no
),
lines AS (
  SELECT file_name, line_no, list(f ORDER BY field_no) AS fields
  FROM field_text GROUP BY file_name, line_no
),
totals AS (
SELECT COALESCE(fields[1], '') AS color, CAST(SUM(CASE WHEN trim(COALESCE(fields[16], '')) = '' THEN 0 ELSE CAST(COALESCE(fields[16], '') AS BIGINT) END) AS BIGINT) AS total_faces
FROM lines
GROUP BY 1
)
SELECT 'Key is: ' || color || ' value is: ' || CAST(total_faces AS VARCHAR) AS line
FROM totals
