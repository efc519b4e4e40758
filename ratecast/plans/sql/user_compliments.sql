-- Reference result of user_compliments, in DuckDB SQL over the source tables as views.
WITH latest_users AS (SELECT * FROM users QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ingest_seq DESC) = 1)
SELECT user_id, coalesce(compliment_hot::DOUBLE, 0.5) AS compliment_hot, coalesce(compliment_more::DOUBLE, 0.5) AS compliment_more, coalesce(compliment_profile::DOUBLE, 0.5) AS compliment_profile, coalesce(compliment_cute::DOUBLE, 0.5) AS compliment_cute, coalesce(compliment_list::DOUBLE, 0.5) AS compliment_list, coalesce(compliment_note::DOUBLE, 0.5) AS compliment_note, coalesce(compliment_plain::DOUBLE, 0.5) AS compliment_plain, coalesce(compliment_cool::DOUBLE, 0.5) AS compliment_cool, coalesce(compliment_funny::DOUBLE, 0.5) AS compliment_funny, coalesce(compliment_writer::DOUBLE, 0.5) AS compliment_writer, coalesce(compliment_photos::DOUBLE, 0.5) AS compliment_photos FROM latest_users
