-- Mean rating per language over color movies with more than 100 critics.
SELECT language, AVG(COALESCE(imdb_score, 0.0)) AS avg_rating
FROM movie_metadata
WHERE color = 'Color' AND COALESCE(num_critic_for_reviews, 0) > 100
GROUP BY language
