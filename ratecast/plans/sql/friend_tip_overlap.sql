-- Reference result of friend_tip_overlap, in DuckDB SQL over the source tables as views.
WITH latest_users AS (SELECT * FROM users QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ingest_seq DESC) = 1),
last_tip AS (SELECT user_id, arg_max(business_id, ingest_seq) AS business_id FROM tips GROUP BY user_id),
entries AS (SELECT user_id, unnest(string_split(replace(coalesce(friends, 'None'), ' ', ''), ',')) AS friend_id FROM latest_users),
matched AS (
  SELECT e.user_id, count(*) AS n FROM entries e
  JOIN last_tip u ON u.user_id = e.user_id JOIN last_tip f ON f.user_id = e.friend_id
  WHERE u.business_id = f.business_id GROUP BY e.user_id),
overlap AS (SELECT l.user_id, coalesce(m.n, 0)::BIGINT AS friend_tip_overlap FROM latest_users l LEFT JOIN matched m USING (user_id))
SELECT user_id, friend_tip_overlap FROM overlap
