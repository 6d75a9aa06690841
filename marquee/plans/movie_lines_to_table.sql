-- Raw lines with headers parsed into typed movie records: quoted fields
-- unquoted, empty fields NULL; lines with more than 28 fields or an
-- unparseable number are left out (they are set aside).
WITH src AS (
  SELECT file_name, line_no, value FROM movie_lines
  WHERE value <> '' AND value <> 'color,director_name,num_critic_for_reviews,duration,director_facebook_likes,actor_3_facebook_likes,actor_2_name,actor_1_facebook_likes,gross,genres,actor_1_name,movie_title,num_voted_users,cast_total_facebook_likes,actor_3_name,num_faces,plot_keywords,movie_link,num_user_for_reviews,language,country,content_rating,budget,title_year,actor_2_facebook_likes,imdb_score,aspect_ratio,movie_facebook_likes'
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
typed AS (
  SELECT file_name, line_no,
    NULLIF(CASE WHEN length(fields[1]) >= 2 AND starts_with(fields[1], '"') AND ends_with(fields[1], '"') THEN replace(fields[1][2:-2], '""', '"') ELSE fields[1] END, '') AS color,
    NULLIF(CASE WHEN length(fields[2]) >= 2 AND starts_with(fields[2], '"') AND ends_with(fields[2], '"') THEN replace(fields[2][2:-2], '""', '"') ELSE fields[2] END, '') AS director_name,
    CASE WHEN regexp_full_match(NULLIF(CASE WHEN length(fields[3]) >= 2 AND starts_with(fields[3], '"') AND ends_with(fields[3], '"') THEN replace(fields[3][2:-2], '""', '"') ELSE fields[3] END, ''), '-?[0-9]+') THEN TRY_CAST(NULLIF(CASE WHEN length(fields[3]) >= 2 AND starts_with(fields[3], '"') AND ends_with(fields[3], '"') THEN replace(fields[3][2:-2], '""', '"') ELSE fields[3] END, '') AS BIGINT) END AS num_critic_for_reviews,
    CASE WHEN regexp_full_match(NULLIF(CASE WHEN length(fields[4]) >= 2 AND starts_with(fields[4], '"') AND ends_with(fields[4], '"') THEN replace(fields[4][2:-2], '""', '"') ELSE fields[4] END, ''), '-?[0-9]+') THEN TRY_CAST(NULLIF(CASE WHEN length(fields[4]) >= 2 AND starts_with(fields[4], '"') AND ends_with(fields[4], '"') THEN replace(fields[4][2:-2], '""', '"') ELSE fields[4] END, '') AS BIGINT) END AS duration,
    CASE WHEN regexp_full_match(NULLIF(CASE WHEN length(fields[5]) >= 2 AND starts_with(fields[5], '"') AND ends_with(fields[5], '"') THEN replace(fields[5][2:-2], '""', '"') ELSE fields[5] END, ''), '-?[0-9]+') THEN TRY_CAST(NULLIF(CASE WHEN length(fields[5]) >= 2 AND starts_with(fields[5], '"') AND ends_with(fields[5], '"') THEN replace(fields[5][2:-2], '""', '"') ELSE fields[5] END, '') AS BIGINT) END AS director_facebook_likes,
    CASE WHEN regexp_full_match(NULLIF(CASE WHEN length(fields[6]) >= 2 AND starts_with(fields[6], '"') AND ends_with(fields[6], '"') THEN replace(fields[6][2:-2], '""', '"') ELSE fields[6] END, ''), '-?[0-9]+') THEN TRY_CAST(NULLIF(CASE WHEN length(fields[6]) >= 2 AND starts_with(fields[6], '"') AND ends_with(fields[6], '"') THEN replace(fields[6][2:-2], '""', '"') ELSE fields[6] END, '') AS BIGINT) END AS actor_3_facebook_likes,
    NULLIF(CASE WHEN length(fields[7]) >= 2 AND starts_with(fields[7], '"') AND ends_with(fields[7], '"') THEN replace(fields[7][2:-2], '""', '"') ELSE fields[7] END, '') AS actor_2_name,
    CASE WHEN regexp_full_match(NULLIF(CASE WHEN length(fields[8]) >= 2 AND starts_with(fields[8], '"') AND ends_with(fields[8], '"') THEN replace(fields[8][2:-2], '""', '"') ELSE fields[8] END, ''), '-?[0-9]+') THEN TRY_CAST(NULLIF(CASE WHEN length(fields[8]) >= 2 AND starts_with(fields[8], '"') AND ends_with(fields[8], '"') THEN replace(fields[8][2:-2], '""', '"') ELSE fields[8] END, '') AS BIGINT) END AS actor_1_facebook_likes,
    CASE WHEN regexp_full_match(NULLIF(CASE WHEN length(fields[9]) >= 2 AND starts_with(fields[9], '"') AND ends_with(fields[9], '"') THEN replace(fields[9][2:-2], '""', '"') ELSE fields[9] END, ''), '-?[0-9]+') THEN TRY_CAST(NULLIF(CASE WHEN length(fields[9]) >= 2 AND starts_with(fields[9], '"') AND ends_with(fields[9], '"') THEN replace(fields[9][2:-2], '""', '"') ELSE fields[9] END, '') AS BIGINT) END AS gross,
    NULLIF(CASE WHEN length(fields[10]) >= 2 AND starts_with(fields[10], '"') AND ends_with(fields[10], '"') THEN replace(fields[10][2:-2], '""', '"') ELSE fields[10] END, '') AS genres,
    NULLIF(CASE WHEN length(fields[11]) >= 2 AND starts_with(fields[11], '"') AND ends_with(fields[11], '"') THEN replace(fields[11][2:-2], '""', '"') ELSE fields[11] END, '') AS actor_1_name,
    NULLIF(CASE WHEN length(fields[12]) >= 2 AND starts_with(fields[12], '"') AND ends_with(fields[12], '"') THEN replace(fields[12][2:-2], '""', '"') ELSE fields[12] END, '') AS movie_title,
    CASE WHEN regexp_full_match(NULLIF(CASE WHEN length(fields[13]) >= 2 AND starts_with(fields[13], '"') AND ends_with(fields[13], '"') THEN replace(fields[13][2:-2], '""', '"') ELSE fields[13] END, ''), '-?[0-9]+') THEN TRY_CAST(NULLIF(CASE WHEN length(fields[13]) >= 2 AND starts_with(fields[13], '"') AND ends_with(fields[13], '"') THEN replace(fields[13][2:-2], '""', '"') ELSE fields[13] END, '') AS BIGINT) END AS num_voted_users,
    CASE WHEN regexp_full_match(NULLIF(CASE WHEN length(fields[14]) >= 2 AND starts_with(fields[14], '"') AND ends_with(fields[14], '"') THEN replace(fields[14][2:-2], '""', '"') ELSE fields[14] END, ''), '-?[0-9]+') THEN TRY_CAST(NULLIF(CASE WHEN length(fields[14]) >= 2 AND starts_with(fields[14], '"') AND ends_with(fields[14], '"') THEN replace(fields[14][2:-2], '""', '"') ELSE fields[14] END, '') AS BIGINT) END AS cast_total_facebook_likes,
    NULLIF(CASE WHEN length(fields[15]) >= 2 AND starts_with(fields[15], '"') AND ends_with(fields[15], '"') THEN replace(fields[15][2:-2], '""', '"') ELSE fields[15] END, '') AS actor_3_name,
    CASE WHEN regexp_full_match(NULLIF(CASE WHEN length(fields[16]) >= 2 AND starts_with(fields[16], '"') AND ends_with(fields[16], '"') THEN replace(fields[16][2:-2], '""', '"') ELSE fields[16] END, ''), '-?[0-9]+') THEN TRY_CAST(NULLIF(CASE WHEN length(fields[16]) >= 2 AND starts_with(fields[16], '"') AND ends_with(fields[16], '"') THEN replace(fields[16][2:-2], '""', '"') ELSE fields[16] END, '') AS BIGINT) END AS num_faces,
    NULLIF(CASE WHEN length(fields[17]) >= 2 AND starts_with(fields[17], '"') AND ends_with(fields[17], '"') THEN replace(fields[17][2:-2], '""', '"') ELSE fields[17] END, '') AS plot_keywords,
    NULLIF(CASE WHEN length(fields[18]) >= 2 AND starts_with(fields[18], '"') AND ends_with(fields[18], '"') THEN replace(fields[18][2:-2], '""', '"') ELSE fields[18] END, '') AS movie_link,
    CASE WHEN regexp_full_match(NULLIF(CASE WHEN length(fields[19]) >= 2 AND starts_with(fields[19], '"') AND ends_with(fields[19], '"') THEN replace(fields[19][2:-2], '""', '"') ELSE fields[19] END, ''), '-?[0-9]+') THEN TRY_CAST(NULLIF(CASE WHEN length(fields[19]) >= 2 AND starts_with(fields[19], '"') AND ends_with(fields[19], '"') THEN replace(fields[19][2:-2], '""', '"') ELSE fields[19] END, '') AS BIGINT) END AS num_user_for_reviews,
    NULLIF(CASE WHEN length(fields[20]) >= 2 AND starts_with(fields[20], '"') AND ends_with(fields[20], '"') THEN replace(fields[20][2:-2], '""', '"') ELSE fields[20] END, '') AS language,
    NULLIF(CASE WHEN length(fields[21]) >= 2 AND starts_with(fields[21], '"') AND ends_with(fields[21], '"') THEN replace(fields[21][2:-2], '""', '"') ELSE fields[21] END, '') AS country,
    NULLIF(CASE WHEN length(fields[22]) >= 2 AND starts_with(fields[22], '"') AND ends_with(fields[22], '"') THEN replace(fields[22][2:-2], '""', '"') ELSE fields[22] END, '') AS content_rating,
    CASE WHEN regexp_full_match(NULLIF(CASE WHEN length(fields[23]) >= 2 AND starts_with(fields[23], '"') AND ends_with(fields[23], '"') THEN replace(fields[23][2:-2], '""', '"') ELSE fields[23] END, ''), '-?[0-9]+') THEN TRY_CAST(NULLIF(CASE WHEN length(fields[23]) >= 2 AND starts_with(fields[23], '"') AND ends_with(fields[23], '"') THEN replace(fields[23][2:-2], '""', '"') ELSE fields[23] END, '') AS BIGINT) END AS budget,
    CASE WHEN regexp_full_match(NULLIF(CASE WHEN length(fields[24]) >= 2 AND starts_with(fields[24], '"') AND ends_with(fields[24], '"') THEN replace(fields[24][2:-2], '""', '"') ELSE fields[24] END, ''), '-?[0-9]+') THEN TRY_CAST(NULLIF(CASE WHEN length(fields[24]) >= 2 AND starts_with(fields[24], '"') AND ends_with(fields[24], '"') THEN replace(fields[24][2:-2], '""', '"') ELSE fields[24] END, '') AS BIGINT) END AS title_year,
    CASE WHEN regexp_full_match(NULLIF(CASE WHEN length(fields[25]) >= 2 AND starts_with(fields[25], '"') AND ends_with(fields[25], '"') THEN replace(fields[25][2:-2], '""', '"') ELSE fields[25] END, ''), '-?[0-9]+') THEN TRY_CAST(NULLIF(CASE WHEN length(fields[25]) >= 2 AND starts_with(fields[25], '"') AND ends_with(fields[25], '"') THEN replace(fields[25][2:-2], '""', '"') ELSE fields[25] END, '') AS BIGINT) END AS actor_2_facebook_likes,
    CASE WHEN regexp_full_match(NULLIF(CASE WHEN length(fields[26]) >= 2 AND starts_with(fields[26], '"') AND ends_with(fields[26], '"') THEN replace(fields[26][2:-2], '""', '"') ELSE fields[26] END, ''), '-?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(NULLIF(CASE WHEN length(fields[26]) >= 2 AND starts_with(fields[26], '"') AND ends_with(fields[26], '"') THEN replace(fields[26][2:-2], '""', '"') ELSE fields[26] END, '') AS DOUBLE) END AS imdb_score,
    CASE WHEN regexp_full_match(NULLIF(CASE WHEN length(fields[27]) >= 2 AND starts_with(fields[27], '"') AND ends_with(fields[27], '"') THEN replace(fields[27][2:-2], '""', '"') ELSE fields[27] END, ''), '-?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(NULLIF(CASE WHEN length(fields[27]) >= 2 AND starts_with(fields[27], '"') AND ends_with(fields[27], '"') THEN replace(fields[27][2:-2], '""', '"') ELSE fields[27] END, '') AS DOUBLE) END AS aspect_ratio,
    CASE WHEN regexp_full_match(NULLIF(CASE WHEN length(fields[28]) >= 2 AND starts_with(fields[28], '"') AND ends_with(fields[28], '"') THEN replace(fields[28][2:-2], '""', '"') ELSE fields[28] END, ''), '-?[0-9]+') THEN TRY_CAST(NULLIF(CASE WHEN length(fields[28]) >= 2 AND starts_with(fields[28], '"') AND ends_with(fields[28], '"') THEN replace(fields[28][2:-2], '""', '"') ELSE fields[28] END, '') AS BIGINT) END AS movie_facebook_likes,
    len(fields) > 28
      OR (NULLIF(CASE WHEN length(fields[3]) >= 2 AND starts_with(fields[3], '"') AND ends_with(fields[3], '"') THEN replace(fields[3][2:-2], '""', '"') ELSE fields[3] END, '') IS NOT NULL AND (CASE WHEN regexp_full_match(NULLIF(CASE WHEN length(fields[3]) >= 2 AND starts_with(fields[3], '"') AND ends_with(fields[3], '"') THEN replace(fields[3][2:-2], '""', '"') ELSE fields[3] END, ''), '-?[0-9]+') THEN TRY_CAST(NULLIF(CASE WHEN length(fields[3]) >= 2 AND starts_with(fields[3], '"') AND ends_with(fields[3], '"') THEN replace(fields[3][2:-2], '""', '"') ELSE fields[3] END, '') AS BIGINT) END) IS NULL)
      OR (NULLIF(CASE WHEN length(fields[4]) >= 2 AND starts_with(fields[4], '"') AND ends_with(fields[4], '"') THEN replace(fields[4][2:-2], '""', '"') ELSE fields[4] END, '') IS NOT NULL AND (CASE WHEN regexp_full_match(NULLIF(CASE WHEN length(fields[4]) >= 2 AND starts_with(fields[4], '"') AND ends_with(fields[4], '"') THEN replace(fields[4][2:-2], '""', '"') ELSE fields[4] END, ''), '-?[0-9]+') THEN TRY_CAST(NULLIF(CASE WHEN length(fields[4]) >= 2 AND starts_with(fields[4], '"') AND ends_with(fields[4], '"') THEN replace(fields[4][2:-2], '""', '"') ELSE fields[4] END, '') AS BIGINT) END) IS NULL)
      OR (NULLIF(CASE WHEN length(fields[5]) >= 2 AND starts_with(fields[5], '"') AND ends_with(fields[5], '"') THEN replace(fields[5][2:-2], '""', '"') ELSE fields[5] END, '') IS NOT NULL AND (CASE WHEN regexp_full_match(NULLIF(CASE WHEN length(fields[5]) >= 2 AND starts_with(fields[5], '"') AND ends_with(fields[5], '"') THEN replace(fields[5][2:-2], '""', '"') ELSE fields[5] END, ''), '-?[0-9]+') THEN TRY_CAST(NULLIF(CASE WHEN length(fields[5]) >= 2 AND starts_with(fields[5], '"') AND ends_with(fields[5], '"') THEN replace(fields[5][2:-2], '""', '"') ELSE fields[5] END, '') AS BIGINT) END) IS NULL)
      OR (NULLIF(CASE WHEN length(fields[6]) >= 2 AND starts_with(fields[6], '"') AND ends_with(fields[6], '"') THEN replace(fields[6][2:-2], '""', '"') ELSE fields[6] END, '') IS NOT NULL AND (CASE WHEN regexp_full_match(NULLIF(CASE WHEN length(fields[6]) >= 2 AND starts_with(fields[6], '"') AND ends_with(fields[6], '"') THEN replace(fields[6][2:-2], '""', '"') ELSE fields[6] END, ''), '-?[0-9]+') THEN TRY_CAST(NULLIF(CASE WHEN length(fields[6]) >= 2 AND starts_with(fields[6], '"') AND ends_with(fields[6], '"') THEN replace(fields[6][2:-2], '""', '"') ELSE fields[6] END, '') AS BIGINT) END) IS NULL)
      OR (NULLIF(CASE WHEN length(fields[8]) >= 2 AND starts_with(fields[8], '"') AND ends_with(fields[8], '"') THEN replace(fields[8][2:-2], '""', '"') ELSE fields[8] END, '') IS NOT NULL AND (CASE WHEN regexp_full_match(NULLIF(CASE WHEN length(fields[8]) >= 2 AND starts_with(fields[8], '"') AND ends_with(fields[8], '"') THEN replace(fields[8][2:-2], '""', '"') ELSE fields[8] END, ''), '-?[0-9]+') THEN TRY_CAST(NULLIF(CASE WHEN length(fields[8]) >= 2 AND starts_with(fields[8], '"') AND ends_with(fields[8], '"') THEN replace(fields[8][2:-2], '""', '"') ELSE fields[8] END, '') AS BIGINT) END) IS NULL)
      OR (NULLIF(CASE WHEN length(fields[9]) >= 2 AND starts_with(fields[9], '"') AND ends_with(fields[9], '"') THEN replace(fields[9][2:-2], '""', '"') ELSE fields[9] END, '') IS NOT NULL AND (CASE WHEN regexp_full_match(NULLIF(CASE WHEN length(fields[9]) >= 2 AND starts_with(fields[9], '"') AND ends_with(fields[9], '"') THEN replace(fields[9][2:-2], '""', '"') ELSE fields[9] END, ''), '-?[0-9]+') THEN TRY_CAST(NULLIF(CASE WHEN length(fields[9]) >= 2 AND starts_with(fields[9], '"') AND ends_with(fields[9], '"') THEN replace(fields[9][2:-2], '""', '"') ELSE fields[9] END, '') AS BIGINT) END) IS NULL)
      OR (NULLIF(CASE WHEN length(fields[13]) >= 2 AND starts_with(fields[13], '"') AND ends_with(fields[13], '"') THEN replace(fields[13][2:-2], '""', '"') ELSE fields[13] END, '') IS NOT NULL AND (CASE WHEN regexp_full_match(NULLIF(CASE WHEN length(fields[13]) >= 2 AND starts_with(fields[13], '"') AND ends_with(fields[13], '"') THEN replace(fields[13][2:-2], '""', '"') ELSE fields[13] END, ''), '-?[0-9]+') THEN TRY_CAST(NULLIF(CASE WHEN length(fields[13]) >= 2 AND starts_with(fields[13], '"') AND ends_with(fields[13], '"') THEN replace(fields[13][2:-2], '""', '"') ELSE fields[13] END, '') AS BIGINT) END) IS NULL)
      OR (NULLIF(CASE WHEN length(fields[14]) >= 2 AND starts_with(fields[14], '"') AND ends_with(fields[14], '"') THEN replace(fields[14][2:-2], '""', '"') ELSE fields[14] END, '') IS NOT NULL AND (CASE WHEN regexp_full_match(NULLIF(CASE WHEN length(fields[14]) >= 2 AND starts_with(fields[14], '"') AND ends_with(fields[14], '"') THEN replace(fields[14][2:-2], '""', '"') ELSE fields[14] END, ''), '-?[0-9]+') THEN TRY_CAST(NULLIF(CASE WHEN length(fields[14]) >= 2 AND starts_with(fields[14], '"') AND ends_with(fields[14], '"') THEN replace(fields[14][2:-2], '""', '"') ELSE fields[14] END, '') AS BIGINT) END) IS NULL)
      OR (NULLIF(CASE WHEN length(fields[16]) >= 2 AND starts_with(fields[16], '"') AND ends_with(fields[16], '"') THEN replace(fields[16][2:-2], '""', '"') ELSE fields[16] END, '') IS NOT NULL AND (CASE WHEN regexp_full_match(NULLIF(CASE WHEN length(fields[16]) >= 2 AND starts_with(fields[16], '"') AND ends_with(fields[16], '"') THEN replace(fields[16][2:-2], '""', '"') ELSE fields[16] END, ''), '-?[0-9]+') THEN TRY_CAST(NULLIF(CASE WHEN length(fields[16]) >= 2 AND starts_with(fields[16], '"') AND ends_with(fields[16], '"') THEN replace(fields[16][2:-2], '""', '"') ELSE fields[16] END, '') AS BIGINT) END) IS NULL)
      OR (NULLIF(CASE WHEN length(fields[19]) >= 2 AND starts_with(fields[19], '"') AND ends_with(fields[19], '"') THEN replace(fields[19][2:-2], '""', '"') ELSE fields[19] END, '') IS NOT NULL AND (CASE WHEN regexp_full_match(NULLIF(CASE WHEN length(fields[19]) >= 2 AND starts_with(fields[19], '"') AND ends_with(fields[19], '"') THEN replace(fields[19][2:-2], '""', '"') ELSE fields[19] END, ''), '-?[0-9]+') THEN TRY_CAST(NULLIF(CASE WHEN length(fields[19]) >= 2 AND starts_with(fields[19], '"') AND ends_with(fields[19], '"') THEN replace(fields[19][2:-2], '""', '"') ELSE fields[19] END, '') AS BIGINT) END) IS NULL)
      OR (NULLIF(CASE WHEN length(fields[23]) >= 2 AND starts_with(fields[23], '"') AND ends_with(fields[23], '"') THEN replace(fields[23][2:-2], '""', '"') ELSE fields[23] END, '') IS NOT NULL AND (CASE WHEN regexp_full_match(NULLIF(CASE WHEN length(fields[23]) >= 2 AND starts_with(fields[23], '"') AND ends_with(fields[23], '"') THEN replace(fields[23][2:-2], '""', '"') ELSE fields[23] END, ''), '-?[0-9]+') THEN TRY_CAST(NULLIF(CASE WHEN length(fields[23]) >= 2 AND starts_with(fields[23], '"') AND ends_with(fields[23], '"') THEN replace(fields[23][2:-2], '""', '"') ELSE fields[23] END, '') AS BIGINT) END) IS NULL)
      OR (NULLIF(CASE WHEN length(fields[24]) >= 2 AND starts_with(fields[24], '"') AND ends_with(fields[24], '"') THEN replace(fields[24][2:-2], '""', '"') ELSE fields[24] END, '') IS NOT NULL AND (CASE WHEN regexp_full_match(NULLIF(CASE WHEN length(fields[24]) >= 2 AND starts_with(fields[24], '"') AND ends_with(fields[24], '"') THEN replace(fields[24][2:-2], '""', '"') ELSE fields[24] END, ''), '-?[0-9]+') THEN TRY_CAST(NULLIF(CASE WHEN length(fields[24]) >= 2 AND starts_with(fields[24], '"') AND ends_with(fields[24], '"') THEN replace(fields[24][2:-2], '""', '"') ELSE fields[24] END, '') AS BIGINT) END) IS NULL)
      OR (NULLIF(CASE WHEN length(fields[25]) >= 2 AND starts_with(fields[25], '"') AND ends_with(fields[25], '"') THEN replace(fields[25][2:-2], '""', '"') ELSE fields[25] END, '') IS NOT NULL AND (CASE WHEN regexp_full_match(NULLIF(CASE WHEN length(fields[25]) >= 2 AND starts_with(fields[25], '"') AND ends_with(fields[25], '"') THEN replace(fields[25][2:-2], '""', '"') ELSE fields[25] END, ''), '-?[0-9]+') THEN TRY_CAST(NULLIF(CASE WHEN length(fields[25]) >= 2 AND starts_with(fields[25], '"') AND ends_with(fields[25], '"') THEN replace(fields[25][2:-2], '""', '"') ELSE fields[25] END, '') AS BIGINT) END) IS NULL)
      OR (NULLIF(CASE WHEN length(fields[26]) >= 2 AND starts_with(fields[26], '"') AND ends_with(fields[26], '"') THEN replace(fields[26][2:-2], '""', '"') ELSE fields[26] END, '') IS NOT NULL AND (CASE WHEN regexp_full_match(NULLIF(CASE WHEN length(fields[26]) >= 2 AND starts_with(fields[26], '"') AND ends_with(fields[26], '"') THEN replace(fields[26][2:-2], '""', '"') ELSE fields[26] END, ''), '-?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(NULLIF(CASE WHEN length(fields[26]) >= 2 AND starts_with(fields[26], '"') AND ends_with(fields[26], '"') THEN replace(fields[26][2:-2], '""', '"') ELSE fields[26] END, '') AS DOUBLE) END) IS NULL)
      OR (NULLIF(CASE WHEN length(fields[27]) >= 2 AND starts_with(fields[27], '"') AND ends_with(fields[27], '"') THEN replace(fields[27][2:-2], '""', '"') ELSE fields[27] END, '') IS NOT NULL AND (CASE WHEN regexp_full_match(NULLIF(CASE WHEN length(fields[27]) >= 2 AND starts_with(fields[27], '"') AND ends_with(fields[27], '"') THEN replace(fields[27][2:-2], '""', '"') ELSE fields[27] END, ''), '-?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(NULLIF(CASE WHEN length(fields[27]) >= 2 AND starts_with(fields[27], '"') AND ends_with(fields[27], '"') THEN replace(fields[27][2:-2], '""', '"') ELSE fields[27] END, '') AS DOUBLE) END) IS NULL)
      OR (NULLIF(CASE WHEN length(fields[28]) >= 2 AND starts_with(fields[28], '"') AND ends_with(fields[28], '"') THEN replace(fields[28][2:-2], '""', '"') ELSE fields[28] END, '') IS NOT NULL AND (CASE WHEN regexp_full_match(NULLIF(CASE WHEN length(fields[28]) >= 2 AND starts_with(fields[28], '"') AND ends_with(fields[28], '"') THEN replace(fields[28][2:-2], '""', '"') ELSE fields[28] END, ''), '-?[0-9]+') THEN TRY_CAST(NULLIF(CASE WHEN length(fields[28]) >= 2 AND starts_with(fields[28], '"') AND ends_with(fields[28], '"') THEN replace(fields[28][2:-2], '""', '"') ELSE fields[28] END, '') AS BIGINT) END) IS NULL) AS unparsed
  FROM lines
)
SELECT file_name, line_no, color, director_name, num_critic_for_reviews, duration, director_facebook_likes, actor_3_facebook_likes, actor_2_name, actor_1_facebook_likes, gross, genres, actor_1_name, movie_title, num_voted_users, cast_total_facebook_likes, actor_3_name, num_faces, plot_keywords, movie_link, num_user_for_reviews, language, country, content_rating, budget, title_year, actor_2_facebook_likes, imdb_score, aspect_ratio, movie_facebook_likes
FROM typed
WHERE NOT unparsed
