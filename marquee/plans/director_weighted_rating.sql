-- Review-weighted mean rating per director over eligible movies.
WITH eligible AS (
  SELECT director_name,
         COALESCE(imdb_score, 0.0) AS imdb_score,
         COALESCE(num_critic_for_reviews, 0) + COALESCE(num_voted_users, 0) + COALESCE(num_user_for_reviews, 0) AS w
  FROM movie_metadata
  WHERE color = 'Color' AND COALESCE(num_critic_for_reviews, 0) > 100
)
SELECT director_name,
       CASE WHEN SUM(w) = 0 THEN 0.0 ELSE SUM(imdb_score * w) / SUM(w) END AS weighted_rating
FROM eligible
GROUP BY director_name
