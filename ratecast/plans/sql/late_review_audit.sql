-- Reference result of late_review_audit, in DuckDB SQL over the source tables as views.
WITH unique_reviews AS (SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingest_seq) = 1),
marked AS (
  SELECT review_id, business_id, date, ingest_seq,
         max(date) OVER (ORDER BY ingest_seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
  FROM unique_reviews)
SELECT review_id, business_id, date, watermark, ingest_seq,
       floor((epoch_us(watermark) - epoch_us(date)) / 1000000)::BIGINT AS lag_seconds
FROM marked WHERE epoch_us(watermark) - epoch_us(date) > 86400000000
