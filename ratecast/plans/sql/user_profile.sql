-- Reference result of user_profile, in DuckDB SQL over the source tables as views.
WITH latest_users AS (SELECT * FROM users QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ingest_seq DESC) = 1)
SELECT user_id, review_count::DOUBLE AS user_profile_reviews, useful::DOUBLE AS useful, fans::DOUBLE AS fans, funny::DOUBLE AS funny, cool::DOUBLE AS cool, average_stars::DOUBLE AS average_stars FROM latest_users
