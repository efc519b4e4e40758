-- Reference result of item_similarity, in DuckDB SQL over the source tables as views.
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
  UNION ALL SELECT business_b, business_a, similarity FROM similarity)
SELECT business_a, business_b, n_corated, similarity FROM similarity
