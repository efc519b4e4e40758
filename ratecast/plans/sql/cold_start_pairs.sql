-- Reference result of cold_start_pairs, in DuckDB SQL over the source tables as views.
WITH valid_ratings AS (SELECT * FROM ratings WHERE NOT (user_id = 'user_id' AND business_id = 'business_id') AND stars IS NOT NULL AND stars >= 1 AND stars <= 5),
holdout_rows AS (SELECT * FROM holdout WHERE NOT (user_id = 'user_id' AND business_id = 'business_id')),
pairs AS (SELECT DISTINCT user_id, business_id FROM holdout_rows),
flags AS (
  SELECT user_id, business_id,
         user_id IN (SELECT user_id FROM users) AS user_known,
         business_id IN (SELECT business_id FROM businesses) AS business_known,
         user_id IN (SELECT user_id FROM valid_ratings) AS user_rated,
         business_id IN (SELECT business_id FROM valid_ratings) AS business_rated
  FROM pairs)
SELECT * FROM flags WHERE NOT (user_known AND business_known AND user_rated AND business_rated)
