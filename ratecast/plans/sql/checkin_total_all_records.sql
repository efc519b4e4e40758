-- Reference result of checkin_total_all_records, in DuckDB SQL over the source tables as views.
WITH records AS (
  SELECT business_id, ingest_seq, coalesce(list_sum(map_values(time)), 0) AS total
  FROM checkins QUALIFY row_number() OVER (PARTITION BY ingest_seq) = 1)
SELECT business_id, sum(total)::BIGINT AS total_all, count(*)::BIGINT AS n_records,
       arg_max(total, ingest_seq)::BIGINT AS total_latest
FROM records GROUP BY business_id
