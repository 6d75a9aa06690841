-- Directors whose profit score exceeds their four other scores together.
WITH movies AS (
  SELECT * FROM movie_metadata UNION ALL BY NAME SELECT * FROM movie_small_releases
),
eligible AS (
  SELECT director_name, budget,
         COALESCE(imdb_score, 0.0) AS imdb_score,
         COALESCE(num_critic_for_reviews, 0) + COALESCE(num_voted_users, 0) + COALESCE(num_user_for_reviews, 0) AS w,
         CASE WHEN COALESCE(budget, 0) = 0 THEN 0.0
              ELSE CAST(COALESCE(gross, 0) - COALESCE(budget, 0) AS DOUBLE) / COALESCE(budget, 0) END AS profit,
         COALESCE(director_facebook_likes, 0) AS dl,
         COALESCE(cast_total_facebook_likes, 0) AS cl,
         COALESCE(movie_facebook_likes, 0) AS ml
  FROM movies
  WHERE color = 'Color' AND COALESCE(num_critic_for_reviews, 0) > 100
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
),
profits AS (
  SELECT director_name, AVG(profit) AS avg_percent_profit, MAX(profit) AS best_percent_profit
  FROM eligible GROUP BY director_name
)
SELECT s.director_name, profit_score,
       rating_score + profit_score + director_likes_score + cast_likes_score + movie_likes_score AS total_score,
       avg_percent_profit, best_percent_profit,
       (SELECT MIN(budget) FROM eligible e
        WHERE e.director_name IS NOT DISTINCT FROM p.director_name AND e.profit = p.best_percent_profit) AS best_budget
FROM scored s JOIN profits p ON s.director_name IS NOT DISTINCT FROM p.director_name
WHERE profit_score > rating_score + director_likes_score + cast_likes_score + movie_likes_score
