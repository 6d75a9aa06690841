-- Maxima of the five score measures over eligible movie rows.
SELECT MAX(COALESCE(imdb_score, 0.0)) AS max_imdb_score,
       MAX(CASE WHEN COALESCE(budget, 0) = 0 THEN 0.0
                ELSE CAST(COALESCE(gross, 0) - COALESCE(budget, 0) AS DOUBLE) / COALESCE(budget, 0) END) AS max_percent_profit,
       MAX(COALESCE(director_facebook_likes, 0)) AS max_director_likes,
       MAX(COALESCE(cast_total_facebook_likes, 0)) AS max_cast_likes,
       MAX(COALESCE(movie_facebook_likes, 0)) AS max_movie_likes
FROM movie_metadata
WHERE color = 'Color' AND COALESCE(num_critic_for_reviews, 0) > 100
