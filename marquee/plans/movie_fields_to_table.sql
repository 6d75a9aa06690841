-- Positional text records as a typed, named movie table; unreadable
-- numbers become NULL and no row is dropped.
SELECT
  _c0 AS color,
  _c1 AS director_name,
  TRY_CAST(NULLIF(regexp_extract(_c2, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS num_critic_for_reviews,
  TRY_CAST(NULLIF(regexp_extract(_c3, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS duration,
  TRY_CAST(NULLIF(regexp_extract(_c4, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS director_facebook_likes,
  TRY_CAST(NULLIF(regexp_extract(_c5, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS actor_3_facebook_likes,
  _c6 AS actor_2_name,
  TRY_CAST(NULLIF(regexp_extract(_c7, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS actor_1_facebook_likes,
  TRY_CAST(NULLIF(regexp_extract(_c8, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS gross,
  _c9 AS genres,
  _c10 AS actor_1_name,
  _c11 AS movie_title,
  TRY_CAST(NULLIF(regexp_extract(_c12, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS num_voted_users,
  TRY_CAST(NULLIF(regexp_extract(_c13, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS cast_total_facebook_likes,
  _c14 AS actor_3_name,
  TRY_CAST(NULLIF(regexp_extract(_c15, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS num_faces,
  _c16 AS plot_keywords,
  _c17 AS movie_link,
  TRY_CAST(NULLIF(regexp_extract(_c18, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS num_user_for_reviews,
  _c19 AS language,
  _c20 AS country,
  _c21 AS content_rating,
  TRY_CAST(NULLIF(regexp_extract(_c22, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS budget,
  TRY_CAST(NULLIF(regexp_extract(_c23, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS title_year,
  TRY_CAST(NULLIF(regexp_extract(_c24, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS actor_2_facebook_likes,
  TRY_CAST(NULLIF(regexp_extract(_c25, '^\s*([+-]?([0-9]+([.][0-9]*)?|[.][0-9]+))\s*$', 1), '') AS DOUBLE) AS imdb_score,
  TRY_CAST(NULLIF(regexp_extract(_c26, '^\s*([+-]?([0-9]+([.][0-9]*)?|[.][0-9]+))\s*$', 1), '') AS DOUBLE) AS aspect_ratio,
  TRY_CAST(NULLIF(regexp_extract(_c27, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS movie_facebook_likes
FROM movie_fields
