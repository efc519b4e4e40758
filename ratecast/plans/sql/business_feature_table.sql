-- Reference result of business_feature_table, in DuckDB SQL over the source tables as views.
WITH latest_businesses AS (SELECT * FROM businesses QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY ingest_seq DESC) = 1),
latest_checkins AS (SELECT * FROM checkins QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY ingest_seq DESC) = 1),
unique_reviews AS (SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingest_seq) = 1),
category_tokens AS (SELECT business_id, unnest(string_split(replace(coalesce(categories, 'None'), ' ', ''), ',')) AS category FROM latest_businesses),
category_frequency AS (SELECT category, count(*) AS n FROM category_tokens GROUP BY category),
category_score AS (
  SELECT t.business_id, (max(f.n) / count(*))::DOUBLE AS category_score,
         first(t.category ORDER BY f.n DESC, t.category ASC) AS top_category
  FROM category_tokens t JOIN category_frequency f USING (category) GROUP BY t.business_id),
city AS (SELECT city, count(*) AS n FROM businesses GROUP BY city),
state AS (SELECT state, count(*) AS n FROM businesses GROUP BY state),
photo AS (SELECT business_id, count(DISTINCT photo_id) AS n FROM photos GROUP BY business_id),
checkin AS (SELECT business_id, coalesce(list_sum(map_values(time)), 0) AS n FROM latest_checkins),
review AS (SELECT business_id, count(*) AS n FROM unique_reviews GROUP BY business_id),
business_features AS (
  SELECT b.business_id, b.stars::DOUBLE AS business_stars, b.review_count::DOUBLE AS business_profile_reviews,
         coalesce(try_cast(nullif(regexp_extract(b.attributes['RestaurantsPriceRange2'], '^\s*([0-9]+)\s*$', 1), '') AS INTEGER), 0)::DOUBLE AS price_range,
         coalesce(p.n, 0)::DOUBLE AS photo_count,
         CASE WHEN coalesce(map_contains(b.attributes, 'Caters'), false) THEN CASE WHEN b.attributes['Caters'] = 'True' THEN 1.0 ELSE 0.0 END ELSE 0.5 END::DOUBLE AS Caters, CASE WHEN coalesce(map_contains(b.attributes, 'HasTV'), false) THEN CASE WHEN b.attributes['HasTV'] = 'True' THEN 1.0 ELSE 0.0 END ELSE 0.5 END::DOUBLE AS HasTV, CASE WHEN coalesce(map_contains(b.attributes, 'DogsAllowed'), false) THEN CASE WHEN b.attributes['DogsAllowed'] = 'True' THEN 1.0 ELSE 0.0 END ELSE 0.5 END::DOUBLE AS DogsAllowed, CASE WHEN coalesce(map_contains(b.attributes, 'GoodForKids'), false) THEN CASE WHEN b.attributes['GoodForKids'] = 'True' THEN 1.0 ELSE 0.0 END ELSE 0.5 END::DOUBLE AS GoodForKids, CASE WHEN coalesce(map_contains(b.attributes, 'RestaurantsDelivery'), false) THEN CASE WHEN b.attributes['RestaurantsDelivery'] = 'True' THEN 1.0 ELSE 0.0 END ELSE 0.5 END::DOUBLE AS RestaurantsDelivery, CASE WHEN coalesce(map_contains(b.attributes, 'BikeParking'), false) THEN CASE WHEN b.attributes['BikeParking'] = 'True' THEN 1.0 ELSE 0.0 END ELSE 0.5 END::DOUBLE AS BikeParking, CASE WHEN coalesce(map_contains(b.attributes, 'OutdoorSeating'), false) THEN CASE WHEN b.attributes['OutdoorSeating'] = 'True' THEN 1.0 ELSE 0.0 END ELSE 0.5 END::DOUBLE AS OutdoorSeating, CASE WHEN coalesce(map_contains(b.attributes, 'BusinessAcceptsCreditCards'), false) THEN CASE WHEN b.attributes['BusinessAcceptsCreditCards'] = 'True' THEN 1.0 ELSE 0.0 END ELSE 0.5 END::DOUBLE AS BusinessAcceptsCreditCards, CASE WHEN coalesce(map_contains(b.attributes, 'RestaurantsGoodForGroups'), false) THEN CASE WHEN b.attributes['RestaurantsGoodForGroups'] = 'True' THEN 1.0 ELSE 0.0 END ELSE 0.5 END::DOUBLE AS RestaurantsGoodForGroups, CASE WHEN coalesce(map_contains(b.attributes, 'RestaurantsReservations'), false) THEN CASE WHEN b.attributes['RestaurantsReservations'] = 'True' THEN 1.0 ELSE 0.0 END ELSE 0.5 END::DOUBLE AS RestaurantsReservations, CASE WHEN coalesce(map_contains(b.attributes, 'RestaurantsTakeOut'), false) THEN CASE WHEN b.attributes['RestaurantsTakeOut'] = 'True' THEN 1.0 ELSE 0.0 END ELSE 0.5 END::DOUBLE AS RestaurantsTakeOut,
         coalesce(ch.n, 0)::DOUBLE AS checkin_total, coalesce(ci.n, 0)::DOUBLE AS city_count,
         coalesce(st.n, 0)::DOUBLE AS state_count, coalesce(r.n, 0)::DOUBLE AS business_review_count,
         coalesce(cs.category_score, 0)::DOUBLE AS category_score
  FROM latest_businesses b
  LEFT JOIN photo p ON p.business_id = b.business_id
  LEFT JOIN checkin ch ON ch.business_id = b.business_id
  LEFT JOIN city ci ON ci.city IS NOT DISTINCT FROM b.city
  LEFT JOIN state st ON st.state IS NOT DISTINCT FROM b.state
  LEFT JOIN review r ON r.business_id = b.business_id
  LEFT JOIN category_score cs ON cs.business_id = b.business_id)
SELECT * FROM business_features
