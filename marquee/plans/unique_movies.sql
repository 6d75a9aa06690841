SELECT *, count(*) AS copies FROM movie_metadata GROUP BY ALL
