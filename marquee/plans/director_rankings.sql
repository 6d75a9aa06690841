-- Every director with an eligible movie ranked 1..n by composite score.
WITH eligible AS (
  SELECT director_name AS k,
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
per_key AS (
  SELECT k,
         CASE WHEN SUM(w) = 0 THEN 0.0 ELSE SUM(imdb_score * w) / SUM(w) END AS rating,
         AVG(profit) AS profit, AVG(dl) AS dl, AVG(cl) AS cl, AVG(ml) AS ml
  FROM eligible GROUP BY k
),
maxima AS (
  SELECT MAX(imdb_score) AS m_rating, MAX(profit) AS m_profit, MAX(dl) AS m_dl, MAX(cl) AS m_cl, MAX(ml) AS m_ml
  FROM eligible
),
scored AS (
  SELECT k,
         CASE WHEN m_rating = 0 THEN NULL ELSE rating / m_rating * 100 END
       + CASE WHEN m_profit = 0 THEN 0.0 ELSE profit / m_profit * 100 END
       + CASE WHEN m_dl = 0 THEN 0.0 ELSE dl / m_dl * 100 END
       + CASE WHEN m_cl = 0 THEN 0.0 ELSE cl / m_cl * 100 END
       + CASE WHEN m_ml = 0 THEN 0.0 ELSE ml / m_ml * 100 END AS total_score
  FROM per_key CROSS JOIN maxima
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_score DESC NULLS LAST, k ASC NULLS LAST) AS BIGINT) AS rank,
       k AS director_name, total_score
FROM scored
ORDER BY rank
