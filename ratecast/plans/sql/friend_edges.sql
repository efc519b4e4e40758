-- Reference result of friend_edges, in DuckDB SQL over the source tables as views.
WITH latest_users AS (SELECT * FROM users QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ingest_seq DESC) = 1),
entries AS (SELECT user_id, unnest(string_split(replace(coalesce(friends, 'None'), ' ', ''), ',')) AS friend_id FROM latest_users)
SELECT e.user_id, e.friend_id, count(*) AS n, e.friend_id = e.user_id AS is_self,
       e.friend_id IN (SELECT user_id FROM users) AS friend_known
FROM entries e WHERE e.friend_id <> 'None' AND e.friend_id <> '' GROUP BY e.user_id, e.friend_id
