-- Reference result of load_training_ratings, in DuckDB SQL over the source tables as views.
WITH valid_ratings AS (SELECT * FROM ratings WHERE NOT (user_id = 'user_id' AND business_id = 'business_id') AND stars IS NOT NULL AND stars >= 1 AND stars <= 5)
SELECT user_id, business_id, stars FROM valid_ratings
