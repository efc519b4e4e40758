-- Reference result of latest_tip_per_pair, in DuckDB SQL over the source tables as views.
WITH unique_tips AS (SELECT * FROM tips QUALIFY row_number() OVER (PARTITION BY ingest_seq) = 1),
ranked AS (SELECT *, row_number() OVER (PARTITION BY business_id, user_id ORDER BY ingest_seq DESC) AS rn,
                  count(*) OVER (PARTITION BY business_id, user_id) AS n_tips FROM unique_tips)
SELECT business_id, user_id, text, ingest_seq, n_tips::BIGINT AS n_tips FROM ranked WHERE rn = 1
