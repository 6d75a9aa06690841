-- Missing, distinct and most frequent values of every column.
WITH texts AS (SELECT COLUMNS(*)::VARCHAR FROM movie_metadata),
cells AS (FROM texts UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))),
counts AS (SELECT column_name, value, COUNT(*) AS n FROM cells GROUP BY ALL)
SELECT
    column_name,
    COALESCE(SUM(n) FILTER (value IS NULL), 0)::BIGINT AS missing,
    COUNT(value) AS distinct_values,
    COALESCE(MAX(n) FILTER (value IS NOT NULL), 0)::BIGINT AS most_common_rows
FROM counts
GROUP BY column_name
