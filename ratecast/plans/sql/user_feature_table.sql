-- Reference result of user_feature_table, in DuckDB SQL over the source tables as views.
WITH latest_users AS (SELECT * FROM users QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ingest_seq DESC) = 1),
unique_reviews AS (SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingest_seq) = 1),
last_tip AS (SELECT user_id, arg_max(business_id, ingest_seq) AS business_id FROM tips GROUP BY user_id),
entries AS (SELECT user_id, unnest(string_split(replace(coalesce(friends, 'None'), ' ', ''), ',')) AS friend_id FROM latest_users),
matched AS (
  SELECT e.user_id, count(*) AS n FROM entries e
  JOIN last_tip u ON u.user_id = e.user_id JOIN last_tip f ON f.user_id = e.friend_id
  WHERE u.business_id = f.business_id GROUP BY e.user_id),
overlap AS (SELECT l.user_id, coalesce(m.n, 0)::BIGINT AS friend_tip_overlap FROM latest_users l LEFT JOIN matched m USING (user_id)),
review AS (SELECT user_id, count(*) AS n FROM unique_reviews GROUP BY user_id),
user_features AS (
  SELECT l.user_id, l.review_count::DOUBLE AS user_profile_reviews, useful::DOUBLE AS useful, fans::DOUBLE AS fans, funny::DOUBLE AS funny, cool::DOUBLE AS cool, average_stars::DOUBLE AS average_stars,
         coalesce(compliment_hot::DOUBLE, 0.5) AS compliment_hot, coalesce(compliment_more::DOUBLE, 0.5) AS compliment_more, coalesce(compliment_profile::DOUBLE, 0.5) AS compliment_profile, coalesce(compliment_cute::DOUBLE, 0.5) AS compliment_cute, coalesce(compliment_list::DOUBLE, 0.5) AS compliment_list, coalesce(compliment_note::DOUBLE, 0.5) AS compliment_note, coalesce(compliment_plain::DOUBLE, 0.5) AS compliment_plain, coalesce(compliment_cool::DOUBLE, 0.5) AS compliment_cool, coalesce(compliment_funny::DOUBLE, 0.5) AS compliment_funny, coalesce(compliment_writer::DOUBLE, 0.5) AS compliment_writer, coalesce(compliment_photos::DOUBLE, 0.5) AS compliment_photos,
         coalesce(r.n, 0)::DOUBLE AS user_review_count, o.friend_tip_overlap::DOUBLE AS friend_tip_overlap
  FROM latest_users l LEFT JOIN review r ON r.user_id = l.user_id LEFT JOIN overlap o ON o.user_id = l.user_id)
SELECT * FROM user_features
