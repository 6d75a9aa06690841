-- Review-weighted mean rating and total review weight per language.
WITH eligible AS (
  SELECT language,
         COALESCE(imdb_score, 0.0) AS imdb_score,
         COALESCE(num_critic_for_reviews, 0) + COALESCE(num_voted_users, 0) + COALESCE(num_user_for_reviews, 0) AS w
  FROM movie_metadata
  WHERE color = 'Color' AND COALESCE(num_critic_for_reviews, 0) > 100
)
SELECT language,
       CASE WHEN SUM(w) = 0 THEN 0.0 ELSE SUM(imdb_score * w) / SUM(w) END AS weighted_rating,
       CAST(SUM(w) AS BIGINT) AS reviews
FROM eligible
GROUP BY language
