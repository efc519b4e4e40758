-- Reference result of user_review_count, in DuckDB SQL over the source tables as views.
SELECT user_id, count(DISTINCT review_id) AS user_review_count FROM reviews GROUP BY user_id
