-- Reference result of item_cf_predict, in DuckDB SQL over the source tables as views.
WITH valid_ratings AS (SELECT * FROM ratings WHERE NOT (user_id = 'user_id' AND business_id = 'business_id') AND stars IS NOT NULL AND stars >= 1 AND stars <= 5),
r AS (SELECT user_id, business_id, avg(stars) AS r FROM valid_ratings GROUP BY user_id, business_id),
sums AS (
  SELECT a.business_id AS business_a, b.business_id AS business_b, count(*) AS n_corated,
         sum(a.r) AS sa, sum(b.r) AS sb, sum(a.r * a.r) AS saa, sum(b.r * b.r) AS sbb, sum(a.r * b.r) AS sab
  FROM r a JOIN r b ON a.user_id = b.user_id AND a.business_id < b.business_id
  GROUP BY a.business_id, b.business_id),
stats AS (SELECT *, saa - sa * sa / n_corated AS va, sbb - sb * sb / n_corated AS vb, CASE WHEN abs(sab - sa * sb / n_corated) <= abs(sab) * 1e-12 THEN 0.0 ELSE sab - sa * sb / n_corated END AS cv FROM sums),
similarity AS (
  SELECT business_a, business_b, n_corated, greatest(-1.0, least(1.0, cv / sqrt(va * vb)))::DOUBLE AS similarity
  FROM stats WHERE n_corated >= 2 AND va > saa * 1e-12 AND vb > sbb * 1e-12),
both_ways AS (
  SELECT business_a AS business_id, business_b AS neighbor_id, similarity FROM similarity
  UNION ALL SELECT business_b, business_a, similarity FROM similarity),
holdout_rows AS (SELECT * FROM holdout WHERE NOT (user_id = 'user_id' AND business_id = 'business_id')),
targets AS (SELECT DISTINCT user_id, business_id AS target FROM holdout_rows),
candidates AS (
  SELECT t.user_id, t.target, s.neighbor_id, s.similarity, r.r,
         row_number() OVER (PARTITION BY t.user_id, t.target ORDER BY round(s.similarity, 9) DESC, s.neighbor_id ASC) AS rk
  FROM targets t JOIN r ON r.user_id = t.user_id AND r.business_id <> t.target
  JOIN both_ways s ON s.business_id = t.target AND s.neighbor_id = r.business_id AND s.similarity > 0),
weighted AS (SELECT user_id, target, sum(similarity * r) / sum(similarity) AS cf, count(*) AS k FROM candidates WHERE rk <= 20 GROUP BY user_id, target),
bm AS (SELECT business_id, avg(r) AS m FROM r GROUP BY business_id),
um AS (SELECT user_id, avg(r) AS m FROM r GROUP BY user_id),
gm AS (SELECT avg(r) AS m FROM r)
SELECT t.user_id, t.target AS business_id, coalesce(w.cf, bm.m, um.m, gm.m)::DOUBLE AS prediction,
       CASE WHEN w.cf IS NOT NULL THEN 'neighbors' WHEN bm.m IS NOT NULL THEN 'business_mean'
            WHEN um.m IS NOT NULL THEN 'user_mean' ELSE 'global_mean' END AS source,
       coalesce(w.k, 0)::INTEGER AS n_neighbors
FROM targets t CROSS JOIN gm LEFT JOIN weighted w ON w.user_id = t.user_id AND w.target = t.target
LEFT JOIN bm ON bm.business_id = t.target LEFT JOIN um ON um.user_id = t.user_id
