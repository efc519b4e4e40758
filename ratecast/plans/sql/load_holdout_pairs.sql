-- Reference result of load_holdout_pairs, in DuckDB SQL over the source tables as views.
WITH holdout_rows AS (SELECT * FROM holdout WHERE NOT (user_id = 'user_id' AND business_id = 'business_id'))
SELECT user_id, business_id, stars FROM holdout_rows
