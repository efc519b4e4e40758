-- Reference result of business_profile, in DuckDB SQL over the source tables as views.
WITH latest_businesses AS (SELECT * FROM businesses QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY ingest_seq DESC) = 1)
SELECT business_id, stars::DOUBLE AS business_stars, review_count::DOUBLE AS business_profile_reviews, coalesce(try_cast(nullif(regexp_extract(attributes['RestaurantsPriceRange2'], '^\s*([0-9]+)\s*$', 1), '') AS INTEGER), 0) AS price_range FROM latest_businesses
