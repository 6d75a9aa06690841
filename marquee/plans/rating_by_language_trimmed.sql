SELECT lower(regexp_replace(language, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS language,
       avg(coalesce(imdb_score, 0)) AS avg_rating
FROM movie_metadata
WHERE color = 'Color' AND num_critic_for_reviews > 100
GROUP BY 1
