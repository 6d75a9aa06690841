-- The ten languages with the highest mean rating among eligible movies.
WITH means AS (
  SELECT language, AVG(COALESCE(imdb_score, 0.0)) AS avg_rating
  FROM movie_metadata
  WHERE color = 'Color' AND COALESCE(num_critic_for_reviews, 0) > 100
  GROUP BY language
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY avg_rating DESC NULLS LAST, language ASC NULLS LAST) AS INTEGER) AS rank,
       language, avg_rating
FROM means
ORDER BY rank
LIMIT 10
