-- Each genre's movies, share, takings and ratings by year.
WITH movies AS (SELECT ROW_NUMBER() OVER () AS id, * FROM (SELECT DISTINCT * FROM movie_metadata) WHERE title_year IS NOT NULL),
genres AS (
    SELECT DISTINCT id, title_year, COALESCE(gross, 0) AS gross, COALESCE(imdb_score, 0) AS rating,
           UNNEST(STRING_SPLIT(genres, '|')) AS genre
    FROM movies
),
years AS (
    SELECT genre, title_year, COUNT(*) AS movies, SUM(gross)::BIGINT AS total_gross, AVG(rating) AS avg_rating
    FROM genres WHERE genre <> '' GROUP BY ALL
)
SELECT y.genre, y.title_year, y.movies,
       y.movies / (SELECT COUNT(*) FROM movies m WHERE m.title_year = y.title_year) AS share,
       y.total_gross, y.avg_rating, AVG(g.rating) AS avg_rating_5_years
FROM years y JOIN genres g ON g.genre = y.genre AND g.title_year BETWEEN y.title_year - 4 AND y.title_year
GROUP BY ALL
