-- Every director's rank, next to the rank once names that differ only by
-- padding are merged.
WITH eligible AS (
  SELECT director_name,
         COALESCE(imdb_score, 0.0) AS imdb_score,
         COALESCE(num_critic_for_reviews, 0) + COALESCE(num_voted_users, 0) + COALESCE(num_user_for_reviews, 0) AS w,
         CASE WHEN COALESCE(budget, 0) = 0 THEN 0.0
              ELSE CAST(COALESCE(gross, 0) - COALESCE(budget, 0) AS DOUBLE) / COALESCE(budget, 0) END AS profit,
         COALESCE(director_facebook_likes, 0) AS dl,
         COALESCE(cast_total_facebook_likes, 0) AS cl,
         COALESCE(movie_facebook_likes, 0) AS ml
  FROM movie_metadata
  WHERE color = 'Color' AND COALESCE(num_critic_for_reviews, 0) > 100
),
keyed AS (
  SELECT 'exact' AS names, * FROM eligible
  UNION ALL
  SELECT 'merged', * REPLACE (regexp_replace(director_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS director_name) FROM eligible
),
per_key AS (
  SELECT names, director_name,
         CASE WHEN SUM(w) = 0 THEN 0.0 ELSE SUM(imdb_score * w) / SUM(w) END AS rating,
         AVG(profit) AS profit, AVG(dl) AS dl, AVG(cl) AS cl, AVG(ml) AS ml
  FROM keyed GROUP BY names, director_name
),
maxima AS (
  SELECT MAX(imdb_score) AS m_rating, MAX(profit) AS m_profit, MAX(dl) AS m_dl, MAX(cl) AS m_cl, MAX(ml) AS m_ml
  FROM eligible
),
scored AS (
  SELECT names, director_name,
         CASE WHEN m_rating = 0 THEN NULL ELSE rating / m_rating * 100 END AS rating_score,
         CASE WHEN m_profit = 0 THEN 0.0 ELSE profit / m_profit * 100 END AS profit_score,
         CASE WHEN m_dl = 0 THEN 0.0 ELSE dl / m_dl * 100 END AS director_likes_score,
         CASE WHEN m_cl = 0 THEN 0.0 ELSE cl / m_cl * 100 END AS cast_likes_score,
         CASE WHEN m_ml = 0 THEN 0.0 ELSE ml / m_ml * 100 END AS movie_likes_score
  FROM per_key CROSS JOIN maxima
),
totals AS (
  SELECT names, director_name,
         rating_score + profit_score + director_likes_score + cast_likes_score + movie_likes_score AS total_score
  FROM scored
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY names ORDER BY total_score DESC NULLS LAST, director_name NULLS LAST) AS rank
  FROM totals
)
SELECT a.director_name, a.rank, a.total_score,
       b.director_name AS merged_name, b.rank AS merged_rank, b.total_score AS merged_score
FROM ranked a JOIN ranked b
  ON b.director_name IS NOT DISTINCT FROM regexp_replace(a.director_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
WHERE a.names = 'exact' AND b.names = 'merged'
