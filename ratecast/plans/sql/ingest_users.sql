-- Reference result of ingest_users, in DuckDB SQL over the source tables as views.
WITH latest_users AS (SELECT * FROM users QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ingest_seq DESC) = 1)
SELECT * FROM latest_users
