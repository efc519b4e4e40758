-- Reference result of duplicate_record_audit, in DuckDB SQL over the source tables as views.
SELECT 'users' AS table_name, (SELECT count(*) FROM users) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM users)) AS n_distinct_rows,
       (SELECT count(*) FROM (SELECT DISTINCT user_id FROM users)) AS n_distinct_keys,
       (SELECT count(*) FROM (SELECT user_id FROM (SELECT DISTINCT * FROM users) GROUP BY user_id HAVING count(*) >= 2)) AS n_repeated_keys
UNION ALL
SELECT 'businesses' AS table_name, (SELECT count(*) FROM businesses) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * REPLACE (list_sort(map_entries(attributes)) AS attributes, list_sort(map_entries(hours)) AS hours) FROM businesses)) AS n_distinct_rows,
       (SELECT count(*) FROM (SELECT DISTINCT business_id FROM businesses)) AS n_distinct_keys,
       (SELECT count(*) FROM (SELECT business_id FROM (SELECT DISTINCT * REPLACE (list_sort(map_entries(attributes)) AS attributes, list_sort(map_entries(hours)) AS hours) FROM businesses) GROUP BY business_id HAVING count(*) >= 2)) AS n_repeated_keys
UNION ALL
SELECT 'reviews' AS table_name, (SELECT count(*) FROM reviews) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM reviews)) AS n_distinct_rows,
       (SELECT count(*) FROM (SELECT DISTINCT review_id FROM reviews)) AS n_distinct_keys,
       (SELECT count(*) FROM (SELECT review_id FROM (SELECT DISTINCT * FROM reviews) GROUP BY review_id HAVING count(*) >= 2)) AS n_repeated_keys
UNION ALL
SELECT 'tips' AS table_name, (SELECT count(*) FROM tips) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM tips)) AS n_distinct_rows,
       (SELECT count(*) FROM (SELECT DISTINCT user_id FROM tips)) AS n_distinct_keys,
       (SELECT count(*) FROM (SELECT user_id FROM (SELECT DISTINCT * FROM tips) GROUP BY user_id HAVING count(*) >= 2)) AS n_repeated_keys
UNION ALL
SELECT 'photos' AS table_name, (SELECT count(*) FROM photos) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM photos)) AS n_distinct_rows,
       (SELECT count(*) FROM (SELECT DISTINCT photo_id FROM photos)) AS n_distinct_keys,
       (SELECT count(*) FROM (SELECT photo_id FROM (SELECT DISTINCT * FROM photos) GROUP BY photo_id HAVING count(*) >= 2)) AS n_repeated_keys
UNION ALL
SELECT 'checkins' AS table_name, (SELECT count(*) FROM checkins) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * REPLACE (list_sort(map_entries(time)) AS time) FROM checkins)) AS n_distinct_rows,
       (SELECT count(*) FROM (SELECT DISTINCT business_id FROM checkins)) AS n_distinct_keys,
       (SELECT count(*) FROM (SELECT business_id FROM (SELECT DISTINCT * REPLACE (list_sort(map_entries(time)) AS time) FROM checkins) GROUP BY business_id HAVING count(*) >= 2)) AS n_repeated_keys
UNION ALL
SELECT 'ratings' AS table_name, (SELECT count(*) FROM ratings) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) AS n_distinct_rows,
       (SELECT count(*) FROM (SELECT DISTINCT user_id FROM ratings)) AS n_distinct_keys,
       (SELECT count(*) FROM (SELECT user_id FROM (SELECT DISTINCT * FROM ratings) GROUP BY user_id HAVING count(*) >= 2)) AS n_repeated_keys
UNION ALL
SELECT 'holdout' AS table_name, (SELECT count(*) FROM holdout) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM holdout)) AS n_distinct_rows,
       (SELECT count(*) FROM (SELECT DISTINCT user_id FROM holdout)) AS n_distinct_keys,
       (SELECT count(*) FROM (SELECT user_id FROM (SELECT DISTINCT * FROM holdout) GROUP BY user_id HAVING count(*) >= 2)) AS n_repeated_keys
UNION ALL
SELECT 'lexicon' AS table_name, (SELECT count(*) FROM lexicon) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM lexicon)) AS n_distinct_rows,
       (SELECT count(*) FROM (SELECT DISTINCT token FROM lexicon)) AS n_distinct_keys,
       (SELECT count(*) FROM (SELECT token FROM (SELECT DISTINCT * FROM lexicon) GROUP BY token HAVING count(*) >= 2)) AS n_repeated_keys
