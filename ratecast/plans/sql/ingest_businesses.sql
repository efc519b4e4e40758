-- Reference result of ingest_businesses, in DuckDB SQL over the source tables as views.
WITH latest_businesses AS (SELECT * FROM businesses QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY ingest_seq DESC) = 1)
SELECT * FROM latest_businesses
