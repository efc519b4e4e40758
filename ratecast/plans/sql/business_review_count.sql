-- Reference result of business_review_count, in DuckDB SQL over the source tables as views.
SELECT business_id, count(DISTINCT review_id) AS business_review_count FROM reviews GROUP BY business_id
