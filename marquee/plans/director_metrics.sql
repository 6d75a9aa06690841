-- Per-director weighted score and review totals, mean profit ratio and likes.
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
)
SELECT director_name,
       SUM(imdb_score * w) AS total_weighted_score,
       CAST(SUM(w) AS BIGINT) AS total_reviews,
       AVG(profit) AS avg_percent_profit,
       AVG(dl) AS avg_director_likes,
       AVG(cl) AS avg_cast_likes,
       AVG(ml) AS avg_movie_likes
FROM eligible
GROUP BY director_name
