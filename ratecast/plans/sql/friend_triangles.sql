WITH listed AS (
WITH latest_users AS (SELECT * FROM users QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ingest_seq DESC) = 1),
entries AS (SELECT user_id, unnest(string_split(replace(coalesce(friends, 'None'), ' ', ''), ',')) AS friend_id FROM latest_users)
SELECT e.user_id, e.friend_id, count(*) AS n, e.friend_id = e.user_id AS is_self,
       e.friend_id IN (SELECT user_id FROM users) AS friend_known
FROM entries e WHERE e.friend_id <> 'None' AND e.friend_id <> '' GROUP BY e.user_id, e.friend_id),
f AS (SELECT DISTINCT user_id AS a, friend_id AS b FROM listed WHERE friend_known AND NOT is_self),
both_ways AS (SELECT a, b FROM f UNION SELECT b, a FROM f),
n AS (SELECT a, count(*) AS n FROM both_ways GROUP BY a),
t AS (
  SELECT x.a, count(*) AS n FROM both_ways x JOIN both_ways y ON x.a = y.a AND x.b < y.b JOIN both_ways z ON z.a = x.b AND z.b = y.b
  GROUP BY x.a)
SELECT u.user_id, coalesce(n.n, 0) AS n_friends, coalesce(t.n, 0) AS n_triangles,
       CASE WHEN n.n > 1 THEN coalesce(t.n, 0) / (n.n * (n.n - 1) / 2) END AS closeness
FROM (SELECT DISTINCT user_id FROM users) u LEFT JOIN n ON n.a = u.user_id LEFT JOIN t ON t.a = u.user_id
