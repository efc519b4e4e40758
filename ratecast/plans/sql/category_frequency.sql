-- Reference result of category_frequency, in DuckDB SQL over the source tables as views.
WITH latest_businesses AS (SELECT * FROM businesses QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY ingest_seq DESC) = 1),
category_tokens AS (SELECT business_id, unnest(string_split(replace(coalesce(categories, 'None'), ' ', ''), ',')) AS category FROM latest_businesses),
category_frequency AS (SELECT category, count(*) AS n FROM category_tokens GROUP BY category),
category_score AS (
  SELECT t.business_id, (max(f.n) / count(*))::DOUBLE AS category_score,
         first(t.category ORDER BY f.n DESC, t.category ASC) AS top_category
  FROM category_tokens t JOIN category_frequency f USING (category) GROUP BY t.business_id)
SELECT category, n FROM category_frequency
