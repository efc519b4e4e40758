-- Reference result of ingest_reviews, in DuckDB SQL over the source tables as views.
WITH unique_reviews AS (SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingest_seq) = 1)
SELECT * FROM unique_reviews WHERE stars IS NOT NULL AND stars >= 1 AND stars <= 5
