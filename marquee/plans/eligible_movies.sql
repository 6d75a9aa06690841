-- Per-movie score inputs of every eligible movie (missing measures as 0).
SELECT director_name,
       COALESCE(imdb_score, 0.0) AS imdb_score,
       COALESCE(num_critic_for_reviews, 0) + COALESCE(num_voted_users, 0) + COALESCE(num_user_for_reviews, 0) AS review_weight,
       COALESCE(imdb_score, 0.0) * (COALESCE(num_critic_for_reviews, 0) + COALESCE(num_voted_users, 0) + COALESCE(num_user_for_reviews, 0)) AS weighted_score,
       CASE WHEN COALESCE(budget, 0) = 0 THEN 0.0
            ELSE CAST(COALESCE(gross, 0) - COALESCE(budget, 0) AS DOUBLE) / COALESCE(budget, 0) END AS percent_profit,
       COALESCE(director_facebook_likes, 0) AS director_facebook_likes,
       COALESCE(cast_total_facebook_likes, 0) AS cast_total_facebook_likes,
       COALESCE(movie_facebook_likes, 0) AS movie_facebook_likes
FROM movie_metadata
WHERE color = 'Color' AND COALESCE(num_critic_for_reviews, 0) > 100
