-- Reference result of friend_shared_business_count, in DuckDB SQL over the source tables as views.
WITH latest_users AS (SELECT * FROM users QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ingest_seq DESC) = 1),
entries AS (SELECT user_id, unnest(string_split(replace(coalesce(friends, 'None'), ' ', ''), ',')) AS friend_id FROM latest_users),
tipped AS (SELECT DISTINCT user_id, business_id FROM tips),
shared AS (
  SELECT DISTINCT e.user_id, e.friend_id FROM (SELECT DISTINCT user_id, friend_id FROM entries) e
  JOIN tipped a ON a.user_id = e.user_id JOIN tipped b ON b.user_id = e.friend_id AND b.business_id = a.business_id),
counted AS (SELECT e.user_id, count(*) AS n FROM entries e JOIN shared s ON s.user_id = e.user_id AND s.friend_id = e.friend_id GROUP BY e.user_id)
SELECT l.user_id, coalesce(c.n, 0)::BIGINT AS n FROM latest_users l LEFT JOIN counted c USING (user_id)
