-- Mean rating per raw field-19 text over eligible lines, blank ratings as 0.
WITH src AS (
  SELECT file_name, line_no, value FROM movie_lines
  WHERE value <> 'color,director_name,num_critic_for_reviews,duration,director_facebook_likes,actor_3_facebook_likes,actor_2_name,actor_1_facebook_likes,gross,genres,actor_1_name,movie_title,num_voted_users,cast_total_facebook_likes,actor_3_name,num_faces,plot_keywords,movie_link,num_user_for_reviews,language,country,content_rating,budget,title_year,actor_2_facebook_likes,imdb_score,aspect_ratio,movie_facebook_likes'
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
)
SELECT COALESCE(fields[20], '') AS language, AVG(CASE WHEN trim(COALESCE(fields[26], '')) = '' THEN 0.0 ELSE CAST(COALESCE(fields[26], '') AS DOUBLE) END) AS avg_rating
FROM lines
WHERE COALESCE(fields[1], '') = 'Color' AND CASE WHEN trim(COALESCE(fields[3], '')) = '' THEN 0 ELSE CAST(COALESCE(fields[3], '') AS BIGINT) END > 100
GROUP BY 1
