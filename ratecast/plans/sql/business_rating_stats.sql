-- Reference result of business_rating_stats, in DuckDB SQL over the source tables as views.
WITH valid_ratings AS (SELECT * FROM ratings WHERE NOT (user_id = 'user_id' AND business_id = 'business_id') AND stars IS NOT NULL AND stars >= 1 AND stars <= 5)
SELECT business_id, count(*) AS n_ratings, avg(stars) AS mean_stars,
       count(*) FILTER (WHERE floor(stars) = 1) AS n_1, count(*) FILTER (WHERE floor(stars) = 2) AS n_2, count(*) FILTER (WHERE floor(stars) = 3) AS n_3, count(*) FILTER (WHERE floor(stars) = 4) AS n_4, count(*) FILTER (WHERE floor(stars) = 5) AS n_5
FROM valid_ratings GROUP BY business_id
