WITH movies AS (SELECT DISTINCT * FROM movie_metadata WHERE color = 'Color' AND num_critic_for_reviews > 100),
numbered AS (SELECT *, row_number() OVER () AS movie FROM movies),
genres AS (
    SELECT DISTINCT unnest(string_split(genres, '|')) AS genre, movie, movie_title, movie_link,
           coalesce(imdb_score, 0) AS imdb_score, coalesce(num_voted_users, 0) AS num_voted_users
    FROM numbered
)
SELECT genre, rank() OVER (PARTITION BY genre ORDER BY imdb_score DESC, num_voted_users DESC) AS rank,
       movie_title, movie_link, imdb_score, num_voted_users
FROM genres
WHERE genre <> ''
QUALIFY rank <= 10
