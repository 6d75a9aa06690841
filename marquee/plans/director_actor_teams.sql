-- Directors and actors with two or more eligible movies together.
WITH movies AS (
    SELECT ROW_NUMBER() OVER () AS id, COALESCE(imdb_score, 0) AS rating, *
    FROM (SELECT DISTINCT * FROM movie_metadata)
    WHERE color = 'Color' AND num_critic_for_reviews > 100 AND director_name IS NOT NULL
),
casts AS (
    SELECT DISTINCT id, director_name, rating, UNNEST([actor_1_name, actor_2_name, actor_3_name]) AS actor_name FROM movies
),
teams AS (
    SELECT director_name, actor_name, COUNT(*) AS movies, AVG(rating) AS avg_rating, LIST(id) AS ids
    FROM casts WHERE actor_name IS NOT NULL GROUP BY ALL HAVING COUNT(*) >= 2
)
SELECT t.director_name, t.actor_name, t.movies, t.avg_rating, AVG(m.rating) AS other_avg_rating
FROM teams t LEFT JOIN movies m ON m.director_name = t.director_name AND NOT LIST_CONTAINS(t.ids, m.id)
GROUP BY ALL
