-- Reference result of last_tip_business, in DuckDB SQL over the source tables as views.
WITH last_tip AS (SELECT user_id, arg_max(business_id, ingest_seq) AS business_id FROM tips GROUP BY user_id)
SELECT user_id, business_id FROM last_tip
