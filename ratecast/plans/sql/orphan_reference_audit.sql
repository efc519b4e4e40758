-- Reference result of orphan_reference_audit, in DuckDB SQL over the source tables as views.
SELECT 'ratings' AS source_table, 'user_id' AS source_column, count(*) AS n_rows,
       count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM users)) AS n_orphan_rows,
       count(DISTINCT user_id) FILTER (WHERE user_id NOT IN (SELECT user_id FROM users)) AS n_orphan_ids
FROM (SELECT * FROM ratings WHERE NOT (user_id = 'user_id' AND business_id = 'business_id')) x
UNION ALL
SELECT 'ratings' AS source_table, 'business_id' AS source_column, count(*) AS n_rows,
       count(*) FILTER (WHERE business_id NOT IN (SELECT business_id FROM businesses)) AS n_orphan_rows,
       count(DISTINCT business_id) FILTER (WHERE business_id NOT IN (SELECT business_id FROM businesses)) AS n_orphan_ids
FROM (SELECT * FROM ratings WHERE NOT (user_id = 'user_id' AND business_id = 'business_id')) x
UNION ALL
SELECT 'holdout' AS source_table, 'user_id' AS source_column, count(*) AS n_rows,
       count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM users)) AS n_orphan_rows,
       count(DISTINCT user_id) FILTER (WHERE user_id NOT IN (SELECT user_id FROM users)) AS n_orphan_ids
FROM (SELECT * FROM holdout WHERE NOT (user_id = 'user_id' AND business_id = 'business_id')) x
UNION ALL
SELECT 'holdout' AS source_table, 'business_id' AS source_column, count(*) AS n_rows,
       count(*) FILTER (WHERE business_id NOT IN (SELECT business_id FROM businesses)) AS n_orphan_rows,
       count(DISTINCT business_id) FILTER (WHERE business_id NOT IN (SELECT business_id FROM businesses)) AS n_orphan_ids
FROM (SELECT * FROM holdout WHERE NOT (user_id = 'user_id' AND business_id = 'business_id')) x
UNION ALL
SELECT 'reviews' AS source_table, 'user_id' AS source_column, count(*) AS n_rows,
       count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM users)) AS n_orphan_rows,
       count(DISTINCT user_id) FILTER (WHERE user_id NOT IN (SELECT user_id FROM users)) AS n_orphan_ids
FROM reviews x
UNION ALL
SELECT 'reviews' AS source_table, 'business_id' AS source_column, count(*) AS n_rows,
       count(*) FILTER (WHERE business_id NOT IN (SELECT business_id FROM businesses)) AS n_orphan_rows,
       count(DISTINCT business_id) FILTER (WHERE business_id NOT IN (SELECT business_id FROM businesses)) AS n_orphan_ids
FROM reviews x
UNION ALL
SELECT 'tips' AS source_table, 'user_id' AS source_column, count(*) AS n_rows,
       count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM users)) AS n_orphan_rows,
       count(DISTINCT user_id) FILTER (WHERE user_id NOT IN (SELECT user_id FROM users)) AS n_orphan_ids
FROM tips x
UNION ALL
SELECT 'tips' AS source_table, 'business_id' AS source_column, count(*) AS n_rows,
       count(*) FILTER (WHERE business_id NOT IN (SELECT business_id FROM businesses)) AS n_orphan_rows,
       count(DISTINCT business_id) FILTER (WHERE business_id NOT IN (SELECT business_id FROM businesses)) AS n_orphan_ids
FROM tips x
UNION ALL
SELECT 'photos' AS source_table, 'business_id' AS source_column, count(*) AS n_rows,
       count(*) FILTER (WHERE business_id NOT IN (SELECT business_id FROM businesses)) AS n_orphan_rows,
       count(DISTINCT business_id) FILTER (WHERE business_id NOT IN (SELECT business_id FROM businesses)) AS n_orphan_ids
FROM photos x
UNION ALL
SELECT 'checkins' AS source_table, 'business_id' AS source_column, count(*) AS n_rows,
       count(*) FILTER (WHERE business_id NOT IN (SELECT business_id FROM businesses)) AS n_orphan_rows,
       count(DISTINCT business_id) FILTER (WHERE business_id NOT IN (SELECT business_id FROM businesses)) AS n_orphan_ids
FROM checkins x
