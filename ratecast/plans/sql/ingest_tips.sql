-- Reference result of ingest_tips, in DuckDB SQL over the source tables as views.
WITH unique_tips AS (SELECT * FROM tips QUALIFY row_number() OVER (PARTITION BY ingest_seq) = 1)
SELECT * FROM unique_tips
