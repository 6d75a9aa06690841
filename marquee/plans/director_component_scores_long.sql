-- Each director's five scaled components from raw lines, one row per component.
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
),
eligible AS (
  SELECT regexp_replace(COALESCE(fields[2], ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS director_name,
         CASE WHEN trim(COALESCE(fields[26], '')) = '' THEN 0.0 ELSE CAST(COALESCE(fields[26], '') AS DOUBLE) END AS imdb_score,
         CASE WHEN trim(COALESCE(fields[3], '')) = '' THEN 0.0 ELSE CAST(COALESCE(fields[3], '') AS DOUBLE) END + CASE WHEN trim(COALESCE(fields[13], '')) = '' THEN 0.0 ELSE CAST(COALESCE(fields[13], '') AS DOUBLE) END + CASE WHEN trim(COALESCE(fields[19], '')) = '' THEN 0.0 ELSE CAST(COALESCE(fields[19], '') AS DOUBLE) END AS w,
         CASE WHEN CASE WHEN trim(COALESCE(fields[23], '')) = '' THEN 0.0 ELSE CAST(COALESCE(fields[23], '') AS DOUBLE) END = 0 THEN 0.0 ELSE (CASE WHEN trim(COALESCE(fields[9], '')) = '' THEN 0.0 ELSE CAST(COALESCE(fields[9], '') AS DOUBLE) END - CASE WHEN trim(COALESCE(fields[23], '')) = '' THEN 0.0 ELSE CAST(COALESCE(fields[23], '') AS DOUBLE) END) / CASE WHEN trim(COALESCE(fields[23], '')) = '' THEN 0.0 ELSE CAST(COALESCE(fields[23], '') AS DOUBLE) END END AS profit,
         CASE WHEN trim(COALESCE(fields[5], '')) = '' THEN 0.0 ELSE CAST(COALESCE(fields[5], '') AS DOUBLE) END AS dl, CASE WHEN trim(COALESCE(fields[14], '')) = '' THEN 0.0 ELSE CAST(COALESCE(fields[14], '') AS DOUBLE) END AS cl, CASE WHEN trim(COALESCE(fields[28], '')) = '' THEN 0.0 ELSE CAST(COALESCE(fields[28], '') AS DOUBLE) END AS ml
  FROM lines
  WHERE COALESCE(fields[1], '') = 'Color' AND CASE WHEN trim(COALESCE(fields[3], '')) = '' THEN 0 ELSE CAST(COALESCE(fields[3], '') AS BIGINT) END > 100
),
per_key AS (
  SELECT director_name,
         CASE WHEN SUM(w) = 0 THEN 0.0 ELSE SUM(imdb_score * w) / SUM(w) END AS rating,
         AVG(profit) AS profit, AVG(dl) AS dl, AVG(cl) AS cl, AVG(ml) AS ml
  FROM eligible GROUP BY director_name
),
maxima AS (
  SELECT MAX(imdb_score) AS m_rating, MAX(profit) AS m_profit, MAX(dl) AS m_dl, MAX(cl) AS m_cl, MAX(ml) AS m_ml
  FROM eligible
),
scored AS (
  SELECT director_name,
         CASE WHEN m_rating = 0 THEN NULL ELSE rating / m_rating * 100 END AS rating_score,
         CASE WHEN m_profit = 0 THEN 0.0 ELSE profit / m_profit * 100 END AS profit_score,
         CASE WHEN m_dl = 0 THEN 0.0 ELSE dl / m_dl * 100 END AS director_likes_score,
         CASE WHEN m_cl = 0 THEN 0.0 ELSE cl / m_cl * 100 END AS cast_likes_score,
         CASE WHEN m_ml = 0 THEN 0.0 ELSE ml / m_ml * 100 END AS movie_likes_score
  FROM per_key CROSS JOIN maxima
)
SELECT director_name, component, score
FROM scored
UNPIVOT INCLUDE NULLS (score FOR component IN (
  rating_score AS 'rating', profit_score AS 'profit', director_likes_score AS 'director_likes',
  cast_likes_score AS 'cast_likes', movie_likes_score AS 'movie_likes'))
