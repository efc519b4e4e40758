-- Reference result of state_frequency_encode, in DuckDB SQL over the source tables as views.
WITH latest_businesses AS (SELECT * FROM businesses QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY ingest_seq DESC) = 1),
counts AS (SELECT state, count(*) AS n FROM businesses GROUP BY state)
SELECT b.business_id, coalesce(c.n, 0)::BIGINT AS state_count
FROM latest_businesses b LEFT JOIN counts c ON c.state IS NOT DISTINCT FROM b.state
